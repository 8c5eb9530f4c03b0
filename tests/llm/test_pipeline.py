import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tableferry.llm import stages
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    create_df,
    generate_text,
    with_conflicting_columns,
)

# Fake credential used only for testing.
LEAKED_SECRET = 'token = "9f2c41d7be03a8566e1fd0c4b7a29358"'


def run_stages(spark, docs, work_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(work_dir)).write.parquet(str(work_dir / name))
        output_df = spark.read.parquet(str(work_dir / name))
        assert name == "packing" or output_df.dtypes == docs.dtypes
        docs, results[name] = output_df, output_df.collect()
    return results


def ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(24)
    clean = [
        (n, generate_text(rng, 80, x), x, f"s{n % 3}", 0)
        for n, x in enumerate([*SYLLABLES] * 15)
    ]
    long_text = generate_text(rng, 30_000)
    rejected = [
        (100, None, "en", "s0", None),
        (101, "", None, None, 0),
        (102, "1 + 2", "de", "s1", 5),
    ]
    duplicates = [
        clean[0],
        (103, *clean[1][1:]),
        (111, f"{long_text} more", "en", "s0", 0),
    ]
    edge_cases = [
        (110, long_text, "en", "s0", 0),
        (None, generate_text(rng, 50), "en", "s1", 0),
        (112, f"{generate_text(rng, 90, 'fr')} {LEAKED_SECRET}", None, None, 0),
    ]
    docs = with_conflicting_columns(
        create_df(spark, clean + rejected + duplicates + edge_cases, DOCUMENTS_SCHEMA)
    )
    identified, deduplicated, redacted, mixed, packed = run_stages(
        spark, docs, tmp_path
    ).values()

    assert ids(identified) == ids(clean + duplicates + edge_cases)
    assert ids(deduplicated) == ids(redacted) == ids(clean + edge_cases)
    (changed,) = set(redacted) - set(deduplicated)
    assert (changed.doc_id, changed.lang, changed.n_chars) == (
        112,
        "fr",
        len(changed.text),
    )
    assert changed.text.endswith(' [REDACTED]"') and changed.secrets == "own"
    assert set(mixed) <= set(redacted) and max(ids(mixed).values()) == 2
    assert ids(chunk for chunk in packed if chunk.start == 0) == ids(mixed)


def test_every_stage_handles_empty_input(spark, tmp_path):
    assert not any(
        run_stages(spark, create_df(spark, [], DOCUMENTS_SCHEMA), tmp_path).values()
    )


def test_language_filter_keeps_all_documents_without_training_labels(spark):
    docs = create_df(spark, [(1, "some words", None, "s", 10)], DOCUMENTS_SCHEMA)
    assert stages.keep_identified_languages(spark, docs, "").collect() == docs.collect()


def test_deduplication_keeps_one_row_for_skewed_id(spark, scattered):
    expected = [
        ("a b", 1, "en", "x", 3),
        ("e f", 4, "en", "x", 3),
        *[("a b", None, "en", "x", 3)] * 2,
    ]
    duplicates = [("a b", 1, "en", "y", 3), ("c d", 1, "en", "x", 3)] * 300 + [
        ("A B", 2, "en", "x", 3)
    ] * 2
    schema = "text string, doc_id int, lang string, source string, n_chars long"
    deduplicated_df = stages.drop_near_duplicates(
        spark, create_df(spark, duplicates + expected, schema), ""
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(expected)


@pytest.fixture(scope="module")
def manifest(spark, corpus_dir):
    return corpus_pipeline.run(spark, corpus_dir).collect()


def test_pipeline_packs_most_documents_without_duplicate_texts(manifest, documents):
    packed_ids = {row.doc_id for row in manifest}
    assert (
        len({documents[doc_id].text for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(documents)
    )


def test_cli_writes_token_ids_matching_manifest(spark, corpus_dir, manifest, tmp_path):
    output_path = str(tmp_path / "sequences")
    corpus_pipeline.main([corpus_dir, output_path], spark)
    token_ids = dict(
        spark.read.parquet(output_path).select("sequence_id", "ids").collect()
    )
    for chunk in manifest:
        chunk_bytes = token_ids[chunk.sequence_id][4 * chunk.offset :][
            : 4 * chunk.length
        ]
        assert zlib.crc32(chunk_bytes) == chunk.ids_crc32
    assert sum(map(len, token_ids.values())) == 4 * sum(
        chunk.length for chunk in manifest
    )
