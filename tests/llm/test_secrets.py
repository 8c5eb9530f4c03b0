"""All credentials here are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tableferry.llm import jobs
from tableferry.llm.randomness import ENCODINGS, run_randomness_tests
from tableferry.llm.secrets import compute_score_thresholds, find_secrets
from tableferry.llm.spans import redact_spans
from tests.llm.corpora import (
    collect_by_id,
    create_df,
    generate_text,
    uses_python_udf,
    create_texts_df,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_keys(rng, keys_per_encoding):
    alphabets = [*ENCODINGS.values()] * keys_per_encoding
    return [
        "".join(rng.choices(alphabet, k=rng.randint(20, 64))) for alphabet in alphabets
    ]


def generate_long_words(rng, count):
    return [
        generate_text(rng, 20).replace(" ", "")[: rng.randint(20, 40)]
        for _ in range(count)
    ]


def test_pattern_spans_match_reference_rules(spark):
    rng = random.Random(13)
    parts = [*"=: \"'😀é\n", "Token", "api_key=", "PASSWD: ", "ſecret="]
    parts += ["AKIA", "ABCDEFG7", "0123abcdef99"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += [
        None,
        "",
        "AKIA" * 5,
        "a" * 200_000,
        f"é {'0123abcd' * 3} " * 5_000,
        texts[0],
    ]
    secrets_df = find_secrets(create_texts_df(spark, texts))
    assert not uses_python_udf(secrets_df)
    for doc_id, row in collect_by_id(secrets_df).items():
        assert [
            tuple(x) for x in row.spans if x.kind != "random"
        ] == find_reference_spans(texts[doc_id])


def test_detects_random_keys_and_ignores_long_words(spark):
    rng = random.Random(14)
    keys = generate_random_keys(rng, 60)
    non_secrets = generate_long_words(rng, 400) + [
        *(
            "AbstractSingletonProxyFactoryBean",
            "usr/local/share/applications",
            "-" * 40,
        ),
        *(
            "ENVIRONMENT_VARIABLE_NAME",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
            "Xy1" * 12,
        ),
    ]
    actual = collect_by_id(
        find_secrets(
            create_texts_df(spark, [f"see {x} here" for x in keys + non_secrets])
        )
    )
    assert sum(bool(actual[n].spans) for n in range(len(keys))) >= 0.98 * len(keys)
    assert [x for n, x in enumerate(non_secrets, len(keys)) if actual[n].spans] == []


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    results_df = create_texts_df(
        spark, generate_random_keys(random.Random(15), 400)
    ).select(run_randomness_tests(F.col("text")))
    results = [row[0] for row in results_df.collect()]
    assert Counter(x.encoding for x in results).keys() == ENCODINGS.keys()
    for alpha in (0.01, 0.1, 0.5):
        assert (
            0.4 * alpha < sum(x.p < alpha for x in results) / len(results) < 1.8 * alpha
        )


def test_thresholds_match_benjamini_hochberg_per_stratum(spark):
    rng = random.Random(16)
    strata = defaultdict(list)
    expected = {}
    docs = create_texts_df(
        spark, generate_random_keys(rng, 40) + generate_long_words(rng, 200)
    )
    for ((encoding, length, p),) in docs.select(
        run_randomness_tests(F.col("text"))
    ).collect():
        score = min(math.floor(-20 * math.log10(p)), 400)
        strata[f"{encoding}/{math.floor(2 * math.log2(length))}"].append(score)
    for stratum, scores in strata.items():
        for rank, score in enumerate(sorted(scores, reverse=True), 1):
            if 10 ** (-score / 20) <= 0.2 * rank / len(scores):
                expected[stratum] = score
    assert (
        compute_score_thresholds(docs, "text", 0.2) == expected
        and len(set(expected.values())) > 1
    )


def test_redaction_masks_overlapping_spans_once(spark):
    cases = {
        "a😀cdefgh": ([(2, 5), (3, 4), (4, 6)], "a😀#gh"),
        "abcd": ([(0, 1), (1, 2), (3, 4), (3, 4)], "#c#"),
        "\ufeffa\ufeffb": ([(1, 2)], "\ufeff#\ufeffb"),
        "clean": ([], "clean"),
        None: ([], None),
    }
    schema = "text string, spans array<struct<start: int, end: int>>"
    df = create_df(spark, [(text, spans) for text, (spans, _) in cases.items()], schema)
    actual = df.select(
        "text", redact_spans(F.col("text"), F.col("spans"), "#")
    ).collect()
    assert dict(actual) == {text: redacted for text, (_, redacted) in cases.items()}


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(create_texts_df(spark, [])).collect() == []


def test_job_reports_pattern_matches_and_ignores_prose(spark, corpus_dir, documents):
    actual = collect_by_id(jobs.leaked_secrets(spark, corpus_dir))
    for doc_id, doc in documents.items():
        spans, row = find_reference_spans(doc.text), actual[doc_id]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(x[0] == rule[0] for x in spans) for rule in REFERENCE_RULES
        ]
        assert row.spans == serialized
