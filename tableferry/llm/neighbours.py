"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Rows are hash-partitioned on id and vector, so a frequent id or vector does not skew the shards.
The index is an ordinary DataFrame with one row of flat arrays per shard, so it can be written to
Parquet and reused across searches. Queries are grouped into blocks and replicated to every shard,
and the per-shard results are merged for each query.

Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or
non-finite component. Only vectors of the same dimension are compared. Identical rows are
deduplicated. Different vectors with the same id are all indexed, and as queries they share one
ranking. Other columns are ignored, and an empty index or query set gives an empty result.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.llm.batches import Columns, map_batches, map_groups, ranges
from tableferry.llm.hnsw import EMPTY, HnswGraph
from tableferry.llm.vectors import as_matrix, is_finite_nonzero, l2_normalize

# Node i represents ids[id_starts[i]:id_starts[i + 1]], which all have the same vector.
INDEX_SCHEMA = """shard long, dimensions int, ids array<long>, id_starts array<int>,
    vectors array<double>, layer_sizes array<int>, neighbours array<array<int>>"""
_QUERY_BATCH_SIZE = 256

CandidateSearch = Callable[[HnswGraph, np.ndarray], np.ndarray]


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    shard_rows: int = 8192,
    links: int = 16,
    width: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Build an HNSW index with about `shard_rows` rows per shard, selecting `links` neighbours per node."""
    if links < 2 or width < links:
        raise ValueError("links must be at least 2, and width at least links")

    def index_shards(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        for start, end in pairwise(bounds):
            yield _build_shard_index(batch[start:end].sort_by("id"), links, width, seed)

    sharded_df = _select_valid_vectors(df, id_column, vector_column).withColumn(
        "shard", _hash_bucket_id(df, shard_rows)
    )
    return map_groups(sharded_df, ["shard", "dimensions"], index_shards, INDEX_SCHEMA)


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    width: int = 160,
    block_rows: int = 4096,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's `k` nearest rows, excluding its own id.

    The score is the inner product of the original vectors in double precision, and ties go to
    the smaller id. A larger beam `width` improves recall; see `compute_recall`. The index is
    read twice, so pass a materialised DataFrame.
    """
    beam_search = partial(HnswGraph.search, width=max(width, k + 1))
    return _find_top_k(
        index_df,
        _build_query_blocks(queries_df, id_column, vector_column, block_rows),
        k,
        beam_search,
    )


def compute_recall(
    results_df: DataFrame,
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return the recall@k of `results_df`, using a brute-force search as ground truth."""

    def brute_force_search(graph: HnswGraph, query_vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(query_vectors @ graph.points.T), axis=1)[:, : 4 * (k + 1)]

    exact_df = _find_top_k(
        index_df,
        _build_query_blocks(queries_df, id_column, vector_column, 4096),
        k,
        brute_force_search,
    )
    hits_df = results_df.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    recall_row = (
        exact_df.join(hits_df, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.zeroifnull("hit")))
        .first()
    )
    return 1.0 if recall_row[0] is None else recall_row[0]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    valid_df = vectors_df.filter(
        F.col("id").isNotNull() & is_finite_nonzero(F.col("vector"))
    )
    return valid_df.distinct().withColumn("dimensions", F.size("vector"))


def _hash_bucket_id(df: DataFrame, rows_per_bucket: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(df.count() // rows_per_bucket + 1))


def _build_query_blocks(
    queries_df: DataFrame, id_column: str, vector_column: str, block_rows: int
) -> DataFrame:
    valid_df = _select_valid_vectors(queries_df, id_column, vector_column).withColumn(
        "block", _hash_bucket_id(queries_df, block_rows)
    )
    sorted_queries = F.array_sort(F.collect_list(F.struct("id", "vector")))
    return valid_df.groupBy("block", "dimensions").agg(sorted_queries.alias("queries"))


def _find_top_k(
    index_df: DataFrame, blocks_df: DataFrame, k: int, find_candidates: CandidateSearch
) -> DataFrame:
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for joined_row in batch.to_struct_array():
                yield from _search_shard(joined_row, k, find_candidates)

    max_shard_id = index_df.agg(F.max("shard")).first()[0] or 0
    replicated_df = blocks_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(max_shard_id)))
    )
    candidates_df = map_batches(
        replicated_df.join(index_df, ["shard", "dimensions"]),
        search_shards,
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def _build_shard_index(
    batch: pa.RecordBatch, links: int, width: int, seed: int
) -> Columns:
    """Index one shard. Duplicate vectors share a node, or many copies would link only to each other."""
    rng = np.random.default_rng([seed, batch["shard"][0].as_py()])
    vectors, inverse_indices = np.unique(
        as_matrix(batch["vector"]), axis=0, return_inverse=True
    )
    order = rng.permutation(len(vectors))
    vectors = vectors[order]
    nodes = np.argsort(order)[inverse_indices]
    graph = HnswGraph.build(_scale_to_float32(vectors), links, width, rng)
    return {
        "shard": batch["shard"][:1],
        "dimensions": batch["dimensions"][:1],
        "ids": [np.asarray(batch["id"])[np.argsort(nodes, kind="stable")]],
        "id_starts": [np.append(0, np.cumsum(np.bincount(nodes))).astype(np.int32)],
        "vectors": [vectors.ravel()],
        "layer_sizes": [[len(layer) for layer in graph.layers]],
        "neighbours": [[layer.ravel() for layer in graph.layers]],
    }


def _search_shard(
    joined_row: pa.StructScalar, k: int, find_candidates: CandidateSearch
) -> Iterator[Columns]:
    """Search one shard for a query block, keeping k + 1 nodes per query to allow for a self-match."""
    ids, id_starts, vectors, layer_sizes = (
        np.asarray(joined_row[name].values)
        for name in ("ids", "id_starts", "vectors", "layer_sizes")
    )
    vectors = vectors.reshape(layer_sizes[-1], -1)
    layers = [
        np.asarray(x.values).reshape(n, -1)
        for x, n in zip(joined_row["neighbours"], layer_sizes)
    ]
    graph = HnswGraph(_scale_to_float32(vectors), layers)
    block = joined_row["queries"].values
    for offset in range(0, len(block), _QUERY_BATCH_SIZE):
        query_batch = block[offset : offset + _QUERY_BATCH_SIZE]
        query_vectors = as_matrix(query_batch.field("vector"))
        nodes = find_candidates(graph, l2_normalize(query_vectors).astype(np.float32))
        scores = np.column_stack(
            [(vectors[node_ids] * query_vectors).sum(axis=1) for node_ids in nodes.T]
        )
        top_indices = np.lexsort((ids[id_starts[:-1]][nodes], -scores, nodes == EMPTY))[
            :, : k + 1
        ]
        nodes, scores = (np.take_along_axis(x, top_indices, 1) for x in (nodes, scores))
        id_counts = np.where(
            nodes == EMPTY, 0, np.minimum(np.diff(id_starts)[nodes], k + 1)
        )
        query_ids = np.repeat(
            np.asarray(query_batch.field("id")), id_counts.sum(axis=1)
        )
        neighbour_ids = ids[ranges(id_starts[nodes.ravel()], id_counts.ravel())]
        non_self_mask = query_ids != neighbour_ids
        yield {
            "query_id": query_ids[non_self_mask],
            "vec_id": neighbour_ids[non_self_mask],
            "score": np.repeat(scores.ravel(), id_counts.ravel())[non_self_mask],
        }


def _scale_to_float32(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.abs(vectors).max()).astype(np.float32)
