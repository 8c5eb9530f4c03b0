import numpy as np
import pytest

from tableferry.llm.embedding_dedup import PStableLSH, find_duplicate_groups
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    create_df,
    smallest_reachable,
    with_conflicting_columns,
)


@pytest.mark.parametrize(("hot_rows", "block_rows"), [(70, 16), (700, 4096)])
def test_groups_match_brute_force_for_cluster_and_chain(spark, hot_rows, block_rows):
    rng = np.random.default_rng(2)
    background = rng.standard_normal((60, 16))
    cluster = background[0] + 0.12 * rng.standard_normal((hot_rows, 16))
    angles = 0.17 * np.arange(25)[:, None]
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]
    vectors = np.vstack(
        [background, cluster, chain, 3 * cluster[:5], cluster[[7] * 20], cluster[:10]]
    )
    labels = np.arange(len(vectors)) >= len(vectors) - 10
    ids = rng.permutation(len(vectors))
    df = create_df(
        spark,
        zip(ids.tolist(), vectors.tolist(), labels.astype(int).tolist()),
        EMBEDDINGS_SCHEMA,
    )

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = smallest_reachable(ids, ids[np.argwhere(adjacency)])
    expected = [
        (x, n, component_ids[x], component_ids[x] == x)
        for x, n in zip(ids, adjacency.sum(axis=1))
    ]
    actual = find_duplicate_groups(df, within="label", block_rows=16).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_lsh_meets_configured_miss_rate_at_threshold():
    rng = np.random.default_rng(3)
    lsh = PStableLSH(miss_rate=0.05)
    similar_collisions = orthogonal_collisions = 0
    for _ in range(1000):
        anchor, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        similar = 0.98 * anchor + np.sqrt(1 - 0.98**2) * orthogonal
        similar_collisions += (lsh.cells(anchor) == lsh.cells(similar)).any()
        orthogonal_collisions += (lsh.cells(anchor) == lsh.cells(orthogonal)).any()
    assert similar_collisions >= 920 and orthogonal_collisions <= 5


def test_handles_edge_case_rows(spark, scattered):
    singletons = [(n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2, 10)]
    singletons += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 1),
    ]
    duplicates = [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300] * 2, 1),
    ]
    df = with_conflicting_columns(
        create_df(
            spark, [*singletons, *duplicates, (None, [1.0, 1.0], 1)], EMBEDDINGS_SCHEMA
        )
    )
    expected = [(n, 0, n, True) for n, *_ in singletons] + [
        (n, 3, 1, n == 1) for n, *_ in duplicates
    ]
    actual = map(tuple, find_duplicate_groups(df, within="label").collect())
    assert sorted(actual, key=str) == sorted(
        [*expected, (None, 0, None, True)], key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        find_duplicate_groups(create_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        PStableLSH(min_cosine=1.5)
