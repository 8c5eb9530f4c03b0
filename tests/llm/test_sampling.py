"""Test that duplicate texts do not reduce the classifiers' training sample sizes."""

import random

import pytest

from tableferry.llm import language, toxicity
from tableferry.llm.sampling import sample_per_label
from tests.llm.corpora import create_df, generate_text


@pytest.fixture
def drawn(monkeypatch) -> dict:
    """Record the row count per label in a classifier's training sample."""
    label_counts = {}

    def sample_and_count(*args):
        sample_df = sample_per_label(*args)
        label_counts.update(sample_df.groupBy("label").count().collect())
        return sample_df

    for module in (language, toxicity):
        monkeypatch.setattr(module, "sample_per_label", sample_and_count)
    return label_counts


@pytest.fixture
def docs(spark):
    rng = random.Random(24)
    rows = [
        (generate_text(rng, 20, lang), lang)
        for lang in ("en", "es")
        for _ in range(200)
    ]
    return create_df(spark, rows + [rows[-1]] * 3_000, "text string, lang string")


def test_duplicates_do_not_reduce_language_sample_size(docs, drawn):
    language.LanguageModel.fit(docs, sample_rows=100)
    assert drawn == {"en": 50, "es": 50}


def test_duplicates_do_not_reduce_toxicity_sample_size(docs, drawn):
    toxic_df = docs.filter("lang = 'es'")
    toxicity.ToxicityModel.fit(
        toxic_df, docs, prior=0.5, toxic_rows=50, unlabelled_rows=100
    )
    assert drawn == {"toxic": 50, "unlabelled": 100}
