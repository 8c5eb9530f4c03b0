import random

import pytest

from tableferry.llm import jobs
from tableferry.llm.language import LanguageModel
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_by_id,
    create_df,
    generate_text,
    create_texts_df,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [
        (0, generate_text(rng, rng.randint(5, 80), lang), lang)
        for lang in [*SYLLABLES] * 40
    ]
    rows += [(1, None, "xx"), (2, "123", "yy"), (3, "unlabelled", None), *rows[:1] * 80]
    return LanguageModel.fit(create_df(spark, rows, DOCUMENTS_SCHEMA))


def test_related_languages_share_family_and_pairwise_classifier(model):
    assert model.families == [("de", "en"), ("es", "fr")]
    assert [len(weights) for weights in model.pair_weights] == [1, 1]


def test_distinguishes_related_languages_in_short_unseen_texts(model):
    rng = random.Random(5)
    cases = [(generate_text(rng, 6, lang), lang) for lang in [*SYLLABLES] * 100]
    assert sum(model.classify(text)[0] == lang for text, lang in cases) >= 392


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(6)
    mostly_french = f"{generate_text(rng, 5_000)} {generate_text(rng, 100_000, 'fr')}"
    texts = [
        None,
        "",
        " 12 + 3 _ ²",
        mostly_french,
        *[generate_text(rng, 30, "de").upper()] * 2,
        "漢字",
    ]
    docs = create_texts_df(spark, texts)
    actual = collect_by_id(model.predict(docs).select("doc_id", "language.*"))
    assert [actual[n].code for n in range(6)] == ["und", "und", "und", "fr", "de", "de"]
    assert actual[0].score == 0 and 0.9 < actual[4].score == actual[5].score <= 1
    assert actual[6].code in SYLLABLES and actual[6].score < 0.5
    assert model.predict(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "abc", "tlh")], ("tlh", 1.0))]
)
def test_fits_with_fewer_than_two_languages(spark, rows, expected):
    assert (
        LanguageModel.fit(create_df(spark, rows, DOCUMENTS_SCHEMA)).classify("text")
        == expected
    )


def test_classifies_three_language_family_and_unlisted_language(spark):
    rng = random.Random(7)
    codes = {"en": "da", "de": "nb-NO", "fr": "sv", "es": "tlh"}
    rows = [(0, generate_text(rng, 40, lang), codes[lang]) for lang in [*codes] * 20]
    model = LanguageModel.fit(create_df(spark, rows, DOCUMENTS_SCHEMA), sample_rows=40)
    assert model.families == [("da", "nb-NO", "sv"), ("tlh",)]
    assert {
        lang: model.classify(generate_text(rng, 40, lang))[0] for lang in codes
    } == codes


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir, documents):
    actual = collect_by_id(jobs.identified_languages(spark, corpus_dir))
    correct = [
        row.lang_pred == documents[n].lang for n, row in actual.items() if row.held_out
    ]
    assert actual.keys() == documents.keys() and sum(correct) >= 0.99 * len(correct) > 0
