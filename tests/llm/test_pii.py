"""All names, numbers and addresses here are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableferry.llm import jobs
from tableferry.llm.pii import PiiModel, LabelModel
from tableferry.llm.pii_patterns import find_high_confidence_spans
from tableferry.llm.spans import redact_spans
from tests.llm.corpora import collect_by_id, generate_text, create_texts_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(x) for x in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(
                x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    mentions = [
        *(
            "call (212) 555-0187",
            "order 100-2000-3000",
            "ssn 123-45-6789",
            "part 000-12-3456",
        ),
        *("Dear Mary Smith", "John Miller", "Apache License", "Green Tea", "Black Tea"),
        *("visa 4111 1111 1111 1111", "tracking 12345678901234", "lives 12 Elm Street"),
    ]
    texts = [
        f"{generate_text(rng, 5)} {mention} {generate_text(rng, 5)}"
        for mention in mentions * 15
    ]
    return PiiModel.fit(create_texts_df(spark, texts))


def test_high_confidence_spans_match_reference_on_random_texts():
    rng = random.Random(9)
    parts = [*"..@@+- ()aé😀", "1", "25", "007", "256", "a@b.c", "1.2.3"]
    parts += ["4111111111111111", "+49 30"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert find_high_confidence_spans(text) == list(
            find_reference_spans(text)
        ), text


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < accuracy, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    label_model = LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert [label_model.share, *label_model.accuracy] == pytest.approx(
        [0.3, *accuracy], abs=0.02
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("please call 646-555-0143 now", [("phone", "646-555-0143")]),
        ("her ssn is 219-09-9999.", [("national_id", "219-09-9999")]),
        ("we met Petra Schmidt there", [("name", "Petra Schmidt")]),
        ("card 4111 1111 1111 1112 (mistyped)", [("card", "4111 1111 1111 1112")]),
        ("iban DE89 3704 0044 0532 0130 00", [("iban", "DE89 3704 0044 0532 0130 00")]),
        ("mail jo [at] example [dot] org", [("email", "jo [at] example [dot] org")]),
        ("from 2001:db8::8a2e:7334 at 12:30:45", [("ip", "2001:db8::8a2e:7334")]),
        ("go to 221 Baker Street today", [("address", "221 Baker Street")]),
        ("order 100-2500-3100 under the General Public License", []),
        ("pi is 3.1415926535897931", []),
    ],
)
def test_classifier_resolves_ambiguous_spans(model, text, expected):
    actual = [
        (kind, text[start:end])
        for kind, start, end, certain in model.spans(text)
        if not certain
    ]
    assert actual == expected


def test_handles_edge_case_texts(spark, model):
    adversarial_text = (
        "a" * 300_000 + " @ " + "0" * 300_000 + ".1.2.3 " + "1 " * 100_000
    )
    docs = create_texts_df(
        spark, [None, "", adversarial_text, *["😀 x@y.org, 10.0.0.1"] * 2]
    )
    actual = collect_by_id(
        model.find(docs).withColumn("text", redact_spans(F.col("text"), F.col("spans")))
    )
    assert [actual[n].text for n in (0, 1, 3)] == [
        None,
        "",
        "😀 [REDACTED], [REDACTED]",
    ]
    assert [tuple(x) for x in actual[2].spans] == [("ip", 300_003, 600_009, True)]
    assert [tuple(x) for x in actual[4].spans] == [
        ("email", 2, 9, True),
        ("ip", 11, 19, True),
    ]


def test_empty_training_set_falls_back_to_majority_vote(spark):
    docs = create_texts_df(spark, [])
    model = PiiModel.fit(docs)
    assert model.find(docs).collect() == []
    assert model.spans("Red Wine for Anna Weber") == [("name", 13, 23, False)]


def test_job_reports_all_high_confidence_spans_and_ignores_prose(
    spark, corpus_dir, documents
):
    actual = collect_by_id(jobs.personal_data(spark, corpus_dir))
    for doc_id, doc in documents.items():
        spans = sorted(find_reference_spans(doc.text), key=lambda span: span[1])
        serialized = [":".join(map(str, span)) for span in spans]
        row = actual[doc_id]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(x[0] == kind for x in spans) for kind in REFERENCE_PATTERNS
        ]
        assert set(serialized) <= set(row.spans.split(","))
        assert row.spans == "" or re.search("[0-9]", doc.text)
