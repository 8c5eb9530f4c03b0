"""Distributed connected components for edge lists too large for a single machine.

Edges are rewritten, preserving connectivity, until each node points directly to the smallest
node in its component. Each iteration contracts every batch of edges into stars, then applies one
step of pointer jumping. This is the alternating star algorithm of Kiveris et al. (2014) with
a stronger local step. The number of edges never grows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.batches import Columns, to_numpy_arrays, map_batches
from tableferry.storage import Materializer

EDGE_SCHEMA = "node long, parent long"
_EDGE_BATCH_SIZE = 500_000


def find_connected_components(
    edges_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return (node, parent) for each non-root node, where parent is its component's smallest node.

    `edges_df` must match `EDGE_SCHEMA`. Edges are undirected; duplicates and self-loops are fine.
    """
    # Stars depend on batch boundaries. Materialize them before any shuffle so that a retried
    # task cannot give downstream readers inconsistent results.
    edges_df = materialize(_contract_partitions(edges_df))
    while True:
        edges_df = materialize(
            _contract_partitions(
                edges_df.repartition("node").sortWithinPartitions("node")
            )
        )
        if _find_unconverged_nodes(edges_df).isEmpty():
            return edges_df
        edges_df = _jump_to_grandparents(edges_df, materialize)


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    root = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def _contract_partitions(edges_df: DataFrame) -> DataFrame:
    def contract_batches(buffer: list[pa.RecordBatch]) -> Columns:
        node, parent = to_star_edges(
            *to_numpy_arrays(pa.concat_batches(buffer), "node", "parent")
        )
        return {"node": node, "parent": parent}

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
                yield contract_batches(buffer)
                buffer = []
        if buffer:
            yield contract_batches(buffer)

    return map_batches(
        edges_df.select("node", "parent"), contract_partition, EDGE_SCHEMA
    )


def _jump_to_grandparents(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    # Materialize first so that Spark can split skewed join partitions (parents with many children).
    grandparents_df = materialize(
        edges_df.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
    )
    joined_df = edges_df.join(grandparents_df, "parent", "left")
    return joined_df.select("node", F.coalesce("above", "parent").alias("parent"))


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the nodes with multiple parents, or with both a parent and a child."""
    endpoints_df = edges_df.select("node", F.lit(1).alias("parents")).union(
        edges_df.select("parent", F.lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.count("*").alias("n")
    )
    return degrees_df.filter((F.col("parents") > 0) & (F.col("n") > 1))
