"""The insults here are nonsense words made up for the tests."""

import random

import numpy as np
import pytest

from tableferry.llm import jobs
from tableferry.llm.linear import SparseExamples
from tableferry.llm.toxicity import ToxicityModel, risk_gradient
from tests.llm.corpora import collect_by_id, create_df, generate_text, create_texts_df

INSULTS = ["grobnik", "zlorf", "kvetchling", "muxxo"]


def generate_sample_text(rng, is_toxic: bool, num_words: int = 100) -> str:
    return " ".join(
        [
            generate_text(rng, num_words),
            *rng.choices(INSULTS, k=is_toxic * (2 + num_words // 50)),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(19)
    toxic_df = create_texts_df(
        spark, [generate_sample_text(rng, True) for _ in range(60)] + [None]
    )
    unlabelled_df = create_texts_df(
        spark, [generate_sample_text(rng, n % 10 < 3) for n in range(500)] + [None, ""]
    )
    return ToxicityModel.fit(toxic_df, unlabelled_df, prior=0.3)


def test_unlabelled_toxic_texts_are_not_treated_as_negatives(model):
    rng = random.Random(20)
    assert (
        min(model.probability(generate_sample_text(rng, True)) for _ in range(200))
        >= 0.7
    )
    assert (
        max(model.probability(generate_sample_text(rng, False)) for _ in range(200))
        < 0.5
    )


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(21)
    texts = [
        None,
        "",
        generate_sample_text(rng, False, 50_000),
        generate_sample_text(rng, True, 50_000),
        *["ZLORF! muxxo"] * 2,
    ]
    docs = create_texts_df(spark, texts)
    scores = dict(model.score(docs).select("doc_id", "toxicity").collect())
    assert 0 <= scores[0] == scores[1] <= scores[2] < 0.5
    assert scores[3] > 0.7 and 0.7 < scores[4] == scores[5] <= 1
    assert model.score(docs.limit(0)).collect() == []


def test_long_near_duplicates_do_not_displace_insults_from_vocabulary(spark):
    rng = random.Random(22)
    long_text = generate_text(rng, 1_500, "fr")
    near_duplicates = [f"{long_text} {n}" for n in range(400)]
    toxic = [generate_sample_text(rng, True) for _ in range(120)] + near_duplicates[
        :240
    ]
    unlabelled = [
        generate_sample_text(rng, n % 10 < 1) for n in range(2_000)
    ] + near_duplicates
    model = ToxicityModel.fit(
        create_texts_df(spark, toxic), create_texts_df(spark, unlabelled), prior=0.25
    )
    assert (
        sum(
            model.probability(generate_sample_text(rng, True)) >= 0.7
            for _ in range(200)
        )
        >= 190
    )
    assert (
        max(model.probability(generate_sample_text(rng, False)) for _ in range(200))
        < 0.5
    )
    assert set(INSULTS) <= set(model.vocabulary.terms)


def test_gradient_reverses_when_risk_is_negative():
    toxic = SparseExamples(1, np.array([0]), np.array([0]), np.array([1.0]))
    unlabelled = SparseExamples(9, np.array([0]), np.array([1]), np.array([1.0]))
    assert risk_gradient(np.array([0.0, 0.0, 0.0]), toxic, unlabelled, 0.2)[0] < 0
    assert risk_gradient(np.array([9.0, 0.0, -3.0]), toxic, unlabelled, 0.2)[0] > 0


def test_predicts_prior_without_positive_examples(spark):
    model = ToxicityModel.fit(
        create_texts_df(spark, []), create_texts_df(spark, ["text"]), prior=0.1
    )
    assert model.probability("anything") == pytest.approx(0.1)


def test_predicts_prior_without_informative_terms(spark):
    model = ToxicityModel.fit(
        create_texts_df(spark, ["a"]), create_texts_df(spark, ["b", "c"]), prior=0.1
    )
    assert model.probability("a") == pytest.approx(0.1, abs=0.01)


def test_job_is_accurate_on_held_out_documents(spark, data_root):
    labels = collect_by_id(spark.read.parquet(str(data_root / "sf0.1/labels.parquet")))
    predictions = collect_by_id(jobs.toxicity_scores(spark, str(data_root / "sf0.1")))
    pairs = [
        (predictions[x].predicted, row.toxic)
        for x, row in labels.items()
        if predictions[x].held_out
    ]
    true_positives, false_positives, false_negatives = map(
        pairs.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 0.9 * (true_positives + false_positives)
    assert true_positives >= 0.85 * (true_positives + false_negatives)


def test_heavily_duplicated_clean_text_does_not_lower_toxicity_scores(spark, tmp_path):
    rng = random.Random(23)
    examples = [
        (generate_sample_text(rng, n % 5 == 0), int(n % 5 == 0)) for n in range(1_000)
    ]
    examples += [(generate_sample_text(rng, False), 0)] * 500
    df = create_df(
        spark,
        [(n, *example) for n, example in enumerate(examples)],
        "doc_id long, text string, toxic int",
    )
    df.drop("toxic").write.parquet(str(tmp_path / "documents.parquet"))
    df.drop("text").filter("doc_id % 7 < 3").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    predictions = (
        jobs.toxicity_scores(spark, str(tmp_path)).filter("held_out").collect()
    )
    assert np.mean([row.score for row in predictions if examples[row.doc_id][1]]) > 0.9
    assert [row.predicted for row in predictions] == [
        examples[row.doc_id][1] for row in predictions
    ]
