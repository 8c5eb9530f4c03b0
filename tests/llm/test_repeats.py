import hashlib
import random
import re

import numpy as np
import pytest

from tableferry.llm import jobs
from tableferry.llm.repeats import remove_duplicate_substrings
from tableferry.llm.suffixes import mark_first_occurrences, build_suffix_array
from tests.llm.corpora import collect_by_id, create_df, generate_text, create_texts_df


def remove_repeats_brute_force(texts, length):
    """Yield each text's removed spans and remaining bytes, tracking windows across all texts."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                removal_mask[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        remaining = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        yield [match.span() for match in re.finditer(b"\1+", removal_mask)], remaining


@pytest.mark.parametrize("alphabet", [b"\0", b"\0\1", b"ab\xff", bytes(range(256))])
def test_suffix_array_and_first_occurrences_match_brute_force(alphabet):
    rng = random.Random(10)
    for size in (1, 7, 8, 30, 500, 2_000):
        data = bytes(rng.choices(alphabet, k=size)) * 2
        text = np.frombuffer(data, np.uint8)
        expected_suffix_array = sorted(range(2 * size), key=lambda x: data[x:])
        assert build_suffix_array(text, 2 * size).tolist() == expected_suffix_array
        for length in {1, min(size, 8), min(size, 21)}:
            starts = range(len(data) - length + 1)
            expected = [data.find(data[i : i + length]) == i for i in starts]
            assert (
                mark_first_occurrences(text, np.array(starts), length).tolist()
                == expected
            )


@pytest.mark.parametrize(("length", "bucket_rows"), [(100, 4096), (100, 3), (9, 2)])
def test_substring_removal_matches_brute_force(spark, length, bucket_rows):
    rng = random.Random(11)
    passage = generate_text(rng, 60, "fr")
    long_text = generate_text(rng, 12_000 if length > 9 else 300)
    texts = [
        f"{generate_text(rng, rng.randint(0, 30))} {passage} {generate_text(rng, 9)}"
        for _ in range(25)
    ]
    texts += [
        None,
        "",
        "x" * (length - 1),
        "y" * length,
        "z" * (length + 1),
        "ab" * 400,
        "😀" * 90,
    ]
    texts += [
        long_text,
        long_text[:900] + "!" + long_text[900:],
        long_text[5 : 4 + length],
    ]
    # The two halves would form a duplicate only if matches crossed document boundaries.
    boundary_text = "".join(rng.choices("0123456789", k=length))
    texts += [
        boundary_text[: length // 2],
        boundary_text[length // 2 :],
        boundary_text,
        *texts[:3],
    ]
    actual = collect_by_id(
        remove_duplicate_substrings(
            create_texts_df(spark, texts), min_bytes=length, bucket_rows=bucket_rows
        )
    )
    for doc_id, expected in enumerate(remove_repeats_brute_force(texts, length)):
        assert (
            list(map(tuple, actual[doc_id].removed)),
            actual[doc_id].kept,
        ) == expected, doc_id


def test_duplicate_rows_get_same_result_and_null_ids_sort_last(spark, scattered):
    text = generate_text(random.Random(12), 300)
    df = create_df(
        spark,
        [(None, text), (7, text), (-3, text), (-3, text)],
        "doc_id long, text string",
    )
    actual = sorted(
        (str(row.doc_id), row.kept) for row in remove_duplicate_substrings(df).collect()
    )
    assert actual == [
        ("-3", text.encode()),
        ("-3", text.encode()),
        ("7", b""),
        ("None", b""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_texts_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, corpus_dir, documents):
    actual = collect_by_id(jobs.repeated_passages(spark, corpus_dir))
    ids = sorted(documents)
    for doc_id, (spans, remaining) in zip(
        ids, remove_repeats_brute_force([documents[x].text for x in ids], 100)
    ):
        size = len(documents[doc_id].text.encode())
        digest = hashlib.sha256(remaining).hexdigest()
        assert tuple(actual[doc_id]) == (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            digest,
        )
