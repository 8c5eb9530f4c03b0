import random
from collections import Counter

import pytest

from tableferry.llm import jobs
from tableferry.llm.mixing import MixPlan, named_weights
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_df,
    uses_python_udf,
    with_conflicting_columns,
)


def compute_expected_targets(sizes: dict, budget: float) -> dict:
    """Allocate the budget by weights 3, 1, 2, redistributing any excess over two epochs."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)
    }, {}
    while weights:
        scale = (budget - sum(targets.values())) / sum(weights.values())
        capped = {x: 2 * sizes[x] for x in weights if scale * weights[x] > 2 * sizes[x]}
        targets |= capped or {x: scale * weight for x, weight in weights.items()}
        weights = {x: weight for x, weight in weights.items() if x not in targets}
    return targets


def assert_near_targets(report, texts):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in report:
        assert (
            row["size"] == len((texts[row[0]] or "").encode().split())
            and 0 <= row.copies <= 2
        )
        sizes[row.source] += row["size"]
        sampled_sizes[row.source] += row["size"] * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row["size"])
    targets = compute_expected_targets(sizes, 1.5 * sizes.total())
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(17)
    sources = (
        ["hot"] * 9000 + [None] * 2500 + ["😀"] * 4000 + ["Z", "a", "", "\uffff"] * 30
    )
    generated = [
        (n, "w\t" * rng.randint(1, 30), "en", source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, None, "wordless"),
        (-2, " \n", None, "wordless"),
        (-3, "a\xa0b", None, "a"),
    ]
    return [
        *generated,
        *edge_cases,
        (None, "no id", None, "Z"),
        (-4, "w " * 50_000, None, "long"),
    ]


def test_sampled_sizes_are_within_half_a_document_of_targets(spark, rows, scattered):
    report = (
        jobs.plan_training_mix(create_df(spark, rows, DOCUMENTS_SCHEMA))
        .report()
        .collect()
    )
    assert len(report) == len(rows)
    assert_near_targets(report, {row[0]: row[1] for row in rows})


def test_rows_match_report_regardless_of_partitioning(spark, rows):
    report = (
        jobs.plan_training_mix(create_df(spark, rows, DOCUMENTS_SCHEMA))
        .report()
        .collect()
    )
    docs = with_conflicting_columns(create_df(spark, rows[::-1], DOCUMENTS_SCHEMA, 7))
    mixed_df = jobs.plan_training_mix(docs).rows()
    assert mixed_df.columns == docs.columns and not uses_python_udf(mixed_df)
    expected_copies = Counter({row.id: row.copies for row in report})
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_upsampling_is_capped_at_max_epochs(spark):
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (2, "c", None, None),
        (3, "d", None, "y"),
    ]
    mix = MixPlan.plan(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        named_weights({"x": 1, None: 9}),
        share=99,
        max_epochs=3,
    )
    assert Counter(row.doc_id for row in mix.rows().collect()) == {1: 6, 2: 3}


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weight"):
        MixPlan.plan(
            create_df(spark, [(1, "a", None, "x")], DOCUMENTS_SCHEMA),
            named_weights({"x": -1}),
        )


def test_empty_input_returns_empty_mix(spark):
    mix = jobs.plan_training_mix(create_df(spark, [], DOCUMENTS_SCHEMA))
    assert mix.report().collect() == mix.rows().collect() == []


def test_job_meets_source_targets(spark, corpus_dir, documents):
    report = jobs.source_mix(spark, corpus_dir).collect()
    assert len(report) == len(documents) and all(
        x.taken == x["size"] * x.copies for x in report
    )
    assert_near_targets(report, {doc_id: doc.text for doc_id, doc in documents.items()})
