import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tableferry.llm import jobs
from tableferry.llm.pigeonhole import SearchPlan, allocate_thresholds
from tableferry.llm.simhash import duplicate_groups
from tests.llm.corpora import (
    create_df,
    generate_text,
    smallest_reachable,
    create_texts_df,
)


def compute_reference_fingerprint(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * x.count("1") > len(hashes)] for x in zip(*hashes)), 2
    )


def cluster_brute_force(texts: dict, max_distance: int) -> dict:
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts.items()
    }
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return {
        x: (fingerprints[x], component_id)
        for x, component_id in smallest_reachable(fingerprints, edges).items()
    }


@pytest.mark.parametrize(("distance", "partitions"), [(4, 3), (3, 2), (6, 5), (0, 3)])
def test_groups_match_brute_force(spark, distance, partitions):
    rng = random.Random(18)
    words = generate_text(rng, 300).split()
    texts = [generate_text(rng, rng.randint(1, 9), "fr") for _ in range(40)]
    for _ in range(150):
        words[rng.randrange(300)] = generate_text(rng, 1)
        texts.append(" ".join(words))
    texts += [None, "", " \t", "One  TWO", "one\x0btwo", "É", "é"]
    texts += [generate_text(rng, 70_000), *texts[50:51] * 40]
    rng.shuffle(texts)
    docs = create_texts_df(spark, texts)
    groups_df = duplicate_groups(
        docs, max_distance=distance, partitions=partitions, block_rows=4
    )
    groups = {
        row.doc_id: (row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    }
    assert groups == cluster_brute_force(dict(enumerate(texts)), distance)


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(4).random((50, 3, 6)).cumsum(axis=2)
    valid_allocations = [x for x in product(range(6), repeat=3) if sum(x) == 5]
    for cost_table, thresholds in zip(costs, allocate_thresholds(costs)):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda x: cost_table[range(3), x].sum()
        )


def test_correlated_bits_are_grouped_and_their_partition_is_not_searched(spark):
    rng = np.random.default_rng(5)
    correlated_bits = list(range(0, 64, 3))
    bits = rng.integers(2, size=(200_000, 64), dtype=np.uint8)
    bits[:, correlated_bits] = bits[:, :1]
    fingerprints = np.packbits(bits, bitorder="little").view(np.int64)
    plan = SearchPlan.measure(
        create_df(spark, zip(fingerprints.tolist()), "fingerprint long"), 4, 3
    )
    thresholds = plan.thresholds(fingerprints[:100])
    assert sorted(plan.partitions[0]) == correlated_bits
    assert (thresholds[:, 0] == -1).all() and (thresholds.sum(axis=1) == 2).all()


def test_handles_duplicate_rows_and_null_ids(spark, scattered):
    rows = [(5, "a b"), (5, "a b"), (2, "A B"), (None, "a b"), (None, "other")]
    groups_df = duplicate_groups(
        create_df(spark, rows, "doc_id long, text string")
    ).drop("fingerprint")
    expected = [(2, 2), (5, 2), (5, 2), (None, 2), (None, None)]
    assert sorted(map(tuple, groups_df.collect()), key=str) == expected


def test_empty_input_returns_no_groups(spark):
    assert duplicate_groups(create_texts_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, corpus_dir, documents):
    expected = cluster_brute_force(
        {doc_id: doc.text for doc_id, doc in documents.items()}, 4
    )
    actual = sorted(map(tuple, jobs.simhash_duplicates(spark, corpus_dir).collect()))
    assert actual == sorted(
        (x, f"{fingerprint:016x}", component_id)
        for x, (fingerprint, component_id) in expected.items()
    )
