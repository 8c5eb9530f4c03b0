"""Group near-duplicate embeddings using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, cosine similarity c corresponds to Euclidean distance sqrt(2 - 2c). Each hash
table projects a vector onto several Gaussian directions and quantizes the results into a bucket
(grid cell). Vectors that share a bucket in any table are then compared exactly.

Candidate pairs are never shuffled. Identical vectors are deduplicated first, large buckets are
split into tiles, and each tile emits only edge counts and a spanning forest. Each pair is counted
exactly once, in the first table where it collides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.llm.batches import (
    Columns,
    to_numpy_arrays,
    map_groups,
    apply_row_udf,
    mark_run_starts,
)
from tableferry.llm.components import find_connected_components, to_star_edges
from tableferry.llm.tiles import TILE_COLUMNS, assign_tiles
from tableferry.llm.vectors import as_matrix, is_finite_nonzero, l2_normalize
from tableferry.storage import Materializer, scratch_tables, materialize_result

_BUCKET_KEYS = ("scope", "dimensions", "table", "cell")
_CELL_WIDTH_IN_RADII = 6
_CHUNK_ROWS = 256
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PStableLSH:
    """LSH with enough tables to keep the false negative rate at the threshold within `miss_rate`.

    The rate is much lower for closer pairs. Each additional projection cuts the unrelated vectors
    in a bucket to about a third and requires about a sixth more tables.
    """

    min_cosine: float = 0.98
    projections: int = 10
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (
            -1 < self.min_cosine < 1 and 0 < self.miss_rate < 1 and self.projections > 0
        ):
            raise ValueError(f"impossible settings: {self}")

    @property
    def tables(self) -> int:
        width = _CELL_WIDTH_IN_RADII
        boundary_term = math.sqrt(2 / math.pi) / width * (1 - math.exp(-(width**2) / 2))
        collision_prob = (
            math.erf(width / math.sqrt(2)) - boundary_term
        ) ** self.projections
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    def cells(self, vector: list[float]) -> np.ndarray:
        """Return the vector's bucket hash for each table."""
        directions, offsets, multipliers = _generate_projections(self, len(vector))
        coords = np.floor(directions @ l2_normalize(np.array(vector, float)) + offsets)
        return (
            (coords.astype(np.int64) * multipliers)
            .reshape(-1, self.projections)
            .sum(axis=1)
        )


@lru_cache(maxsize=8)
def _generate_projections(
    hashing: PStableLSH, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(hashing.seed)
    count = hashing.tables * hashing.projections
    width = _CELL_WIDTH_IN_RADII * math.sqrt(2 - 2 * hashing.min_cosine)
    directions = rng.standard_normal((count, dimensions)) / width
    return directions, rng.random(count), rng.integers(1 << 62, size=count)


def find_duplicate_groups(
    df: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    *,
    min_cosine: float = 0.98,
    miss_rate: float = 1e-6,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (the component's minimum id) and `kept`.

    Two rows match if their double-precision cosine similarity is at least `min_cosine` and they
    have the same value in the `within` column. A row never matches if its id or `within` value is
    null, or if its vector is null, empty, zero or contains a null or non-finite element. Vectors
    of different lengths never match. Duplicate rows are all returned and match each other. Other
    columns are ignored, and empty input produces an empty result.

    A match is missed with probability at most `miss_rate`, regardless of input size. Buckets get
    finer as the input grows, so that each contains few unrelated vectors.
    """
    projections = max(PStableLSH.projections, math.ceil(math.log(df.count() + 1, 3)))
    lsh = PStableLSH(min_cosine, projections, miss_rate)
    vectors_df = df.select(
        column(id_column).cast("long").alias("id"),
        (column(within) if within else F.lit("")).cast("string").alias("scope"),
        column(vector).alias("vector"),
    )
    is_valid = F.col("id").isNotNull() & is_finite_nonzero(F.col("vector"))
    vectors_df = vectors_df.withColumn("scope", F.when(is_valid, F.col("scope")))
    with scratch_tables(df.sparkSession, "embedding-links") as materialize:
        by_vector = vectors_df.dropna(subset="scope").groupBy("scope", "vector")
        distinct_df = materialize(
            by_vector.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
            .withColumn(
                "cells", apply_row_udf(lsh.cells, "array<long>", F.col("vector"))
            )
            .withColumn("serial", F.monotonically_increasing_id())
        )
        edges_df = materialize(
            _compare_within_cells(distinct_df, lsh.min_cosine, block_rows, materialize)
        )
        degrees_df = edges_df.groupBy("serial").agg(F.sum("links").alias("links"))
        nodes_df = distinct_df.join(degrees_df, "serial", "left")
        groups_df = nodes_df.join(
            find_connected_components(edges_df, materialize), "node", "left"
        ).select(
            "scope",
            "vector",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("parent", "node").alias("component_id"),
        )
        groups_df = materialize_result(groups_df, "embedding-groups")
    component_id = F.coalesce("component_id", "id")
    return vectors_df.join(groups_df, ["scope", "vector"], "left").select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _compare_within_cells(
    distinct_df: DataFrame,
    min_cosine: float,
    block_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Compare vectors per bucket, bucketing by `serial` and joining in only those that collide."""
    buckets_df = distinct_df.select(
        "serial",
        "scope",
        F.size("vector").alias("dimensions"),
        F.posexplode("cells").alias("table", "cell"),
    )
    tiles_df = assign_tiles(buckets_df, _BUCKET_KEYS, "serial", block_rows, materialize)
    tiles_df = tiles_df.join(distinct_df.drop("scope"), "serial")
    return map_groups(
        tiles_df.withColumn("cells", F.slice("cells", 1, F.col("table"))),
        [*_BUCKET_KEYS, *TILE_COLUMNS],
        partial(_compare_tiles, min_cosine=min_cosine),
        "serial long, links long, node long, parent long",
    )


def _compare_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, min_cosine: float
) -> Iterator[Columns]:
    serial, node, copies, block, low, high = to_numpy_arrays(
        batch, "serial", "node", "copies", "block", *TILE_COLUMNS
    )
    vectors, buckets = batch["vector"], batch["cells"]
    degrees = np.zeros_like(copies)
    parent = node.copy()
    for start, end in _filter_candidate_tiles(batch, bounds, min_cosine):
        tile, forest = slice(start, end), np.empty((2, 0), int)
        sides = (np.flatnonzero(block[tile] == side[start]) for side in (low, high))
        for left, right, adjacency in _find_new_edges(
            vectors[tile], buckets[tile], *sides, min_cosine
        ):
            degrees[tile][left] += adjacency @ copies[tile][right]
            degrees[tile][right] += copies[tile][left] @ adjacency
            forest = to_star_edges(
                *np.hstack([forest, *_sparsify_edges(left, right, adjacency)])
            )
        parent[tile][forest[0]] = node[tile][forest[1]]
    result = {"serial": serial, "links": degrees, "node": node, "parent": parent}
    yield {name: values[degrees > 0] for name, values in result.items()}


def _filter_candidate_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Prune tiles of just two dissimilar vectors (the common case); return the others' bounds."""
    starts = bounds[:-1]
    is_candidate = np.diff(bounds) > 2
    dimensions = np.where(
        np.diff(bounds) == 2, np.asarray(batch["dimensions"])[starts], 0
    )
    for length in np.unique(dimensions[dimensions > 0]):
        pair_mask = dimensions == length
        left, right = (
            as_matrix(batch["vector"].take(starts[pair_mask] + i)) for i in (0, 1)
        )
        cosines = (l2_normalize(left) * l2_normalize(right)).sum(axis=1)
        is_candidate[pair_mask] = cosines >= min_cosine - _ROUNDING_TOLERANCE
    return np.column_stack([starts, bounds[1:]])[is_candidate]


def _find_new_edges(
    vectors: pa.Array,
    buckets: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield edges between two blocks in chunks, skipping pairs that collided in earlier tables."""
    prior_buckets = np.asarray(buckets.flatten()).reshape(len(buckets), -1).T
    normalized = None
    pair_filter = np.less if np.array_equal(left, right) else np.not_equal
    for offset in range(0, len(left), _CHUNK_ROWS):
        chunk = left[offset : offset + _CHUNK_ROWS]
        edge_mask = pair_filter(chunk[:, None], right)
        for bucket in prior_buckets:
            edge_mask &= bucket[chunk, None] != bucket[right]
            if not edge_mask.any():
                break
        else:
            normalized = (
                l2_normalize(as_matrix(vectors)) if normalized is None else normalized
            )
            edge_mask &= normalized[chunk] @ normalized[right].T >= min_cosine
            if edge_mask.any():
                yield chunk, right, edge_mask


def _sparsify_edges(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> list[np.ndarray]:
    """Return a much smaller edge set with the same connected components.

    Each left row keeps only the edge to its first neighbour; its other edges move to that
    neighbour.
    """
    rows = np.flatnonzero(adjacency.any(axis=1))
    rows = rows[np.argsort(adjacency[rows].argmax(axis=1))]
    first = right[adjacency[rows].argmax(axis=1)]
    starts = np.flatnonzero(mark_run_starts(first))
    group_idx, right_idx = np.nonzero(np.logical_or.reduceat(adjacency[rows], starts))
    return [
        np.stack([left[rows], first]),
        np.stack([first[starts][group_idx], right[right_idx]]),
    ]
