"""Graph algorithms built on iterative joins, supporting cycles and paths of any length.

Pointer jumping traverses a chain of n edges in about log2(n) iterations. The edge count never
grows, and no iteration collects all neighbours of a high-degree node in one task. Each iteration
is checkpointed to shared scratch storage, so losing an executor costs at most one iteration.
Convergence is checked using metrics observed during that write.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tableferry.operators.skew import lookup_join
from tableferry.storage import RunFolder, materialize, scratch_folder

# Path lengths in a cycle double indefinitely, so cap them to prevent overflow.
_INFINITE_LENGTH = 2**60


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each unique `node` by following its `parent` pointers.

    Returns `node`, `status`, `top` and `depth`. The status is `rooted` if the chain ends at a node
    with no parent, `orphaned` if it ends at one whose parent is unknown, and `loop` if it reaches
    a cycle, in which case `top` and `depth` are null.
    """

    def jump_pointers(state: DataFrame) -> DataFrame:
        """Extend each unresolved chain with the path found so far from its `next` node."""
        is_unresolved = F.col("status").isNull()
        ancestors = state.select(
            F.col("node").alias("next"),
            F.struct("status", "top", "depth", "next").alias("above"),
        )
        ancestor = F.col("above")
        status = F.when(ancestor.isNull(), "orphaned").otherwise(ancestor["status"])
        updated_df = lookup_join(
            state.filter(is_unresolved), ancestors, ["next"], "left"
        ).select(
            "node",
            status.alias("status"),
            F.coalesce(ancestor["top"], "top").alias("top"),
            (F.col("depth") + F.coalesce(ancestor["depth"] + 1, F.lit(0))).alias(
                "depth"
            ),
            ancestor["next"].alias("next"),
            status.isNotNull().alias("progress"),
        )
        return updated_df.unionByName(
            state.filter(~is_unresolved).withColumn("progress", F.lit(False))
        )

    # Depths are contiguous, so if an iteration resolves no chain, all remaining ones reach a cycle.
    initial_state = nodes.select(
        "node",
        F.when(F.col("parent").isNull(), "rooted").alias("status"),
        F.col("node").alias("top"),
        F.lit(0).cast("long").alias("depth"),
        F.col("parent").alias("next"),
    )
    is_resolved = F.col("status").isNotNull()
    return _iterate_until_converged(jump_pointers, initial_state).select(
        "node",
        F.coalesce("status", F.lit("loop")).alias("status"),
        F.when(is_resolved, F.col("top")).alias("top"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
    )


def find_longest_paths(edges: DataFrame) -> DataFrame:
    """Return the `length` of the longest path from each `node` in the graph.

    `edges` has `node`, `to` and a positive `length`. Nodes that can reach a cycle are omitted.
    """
    initial_paths = edges.select(
        F.col("to").alias("node"), F.lit(0).alias("length"), F.lit(0).alias("goal")
    )
    return _compute_optimal_paths(edges, initial_paths, longest=True).drop("goal")


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest target (`goal`) and path `length` for each `node` that can reach one.

    `edges` has `node`, `to` and a positive `length`; `targets` has `node`. Ties go to the smallest
    target, and each target is nearest to itself.
    """
    target_paths = targets.select(
        "node", F.lit(0).alias("length"), F.col("node").alias("goal")
    )
    dst_nodes = edges.select(F.col("to").alias("node"))
    initial_paths = target_paths.unionByName(dst_nodes, allowMissingColumns=True)
    return _compute_optimal_paths(edges, initial_paths, longest=False).filter(
        F.col("length").isNotNull()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `group`, the smallest node in its connected component.

    `edges` has `node` and `to` and is undirected. Each component's smallest node is omitted.
    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which rewires the edges until every component is a star.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")

    def get_min_neighbours(state: DataFrame, key_column: str) -> DataFrame:
        return state.groupBy(high.alias(key_column)).agg(F.min(low).alias("least"))

    def rewire_edges(state: DataFrame) -> DataFrame:
        # Large-star: replace each edge's lower endpoint with that endpoint's minimum neighbour.
        large_star_edges = lookup_join(
            state, get_min_neighbours(state, "low"), ["low"], "left"
        ).select(
            high,
            F.coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("progress"),
        )
        # Small-star: connect each node and all its lower neighbours to its minimum neighbour.
        return (
            lookup_join(
                large_star_edges, get_min_neighbours(large_star_edges, "high"), ["high"]
            )
            .groupBy(
                F.when(low == min_neighbour, high).otherwise(low).alias("high"),
                min_neighbour.alias("low"),
            )
            .agg(
                F.bool_or(F.col("progress") | (low != min_neighbour)).alias("progress")
            )
        )

    initial_state = edges.filter(F.col("node") != F.col("to")).select(
        F.greatest("node", "to").alias("high"), F.least("node", "to").alias("low")
    )
    return _iterate_until_converged(rewire_edges, initial_state).select(
        high.alias("node"), low.alias("group")
    )


def _compute_optimal_paths(
    edges: DataFrame, initial_paths: DataFrame, longest: bool
) -> DataFrame:
    """Extend `initial_paths` to each node's longest or shortest path, as (node, length, goal).

    The state holds only unfinished nodes: their pending edges and their best path so far, which has
    a null `to`. Each iteration writes finished nodes to a separate partition and deletes the
    previous state.
    """
    spark = edges.sparkSession
    scratch = scratch_folder(edges.sparkSession, "graph")
    finished_dirs = []
    previous_folder = RunFolder(scratch, "step")
    lower_bound = 0
    state = edges.unionByName(initial_paths, allowMissingColumns=True)
    state = materialize(
        state.withColumn("length", F.col("length").cast("long")), previous_folder
    )
    is_pending_path = ~F.col("finished") & F.col("to").isNull()
    while lower_bound is not None:
        folder = RunFolder(scratch, "step")
        n_finished, n_pending, min_pending_length = _write_with_metrics(
            _advance_frontier(state, None if longest else lower_bound),
            folder,
            F.count_if("finished"),
            F.count_if(~F.col("finished")),
            F.min(F.when(is_pending_path, F.col("length"))),
            split_by=["finished"],
        )
        if finished_dirs:
            previous_folder.remove_child("finished=false")
        else:
            previous_folder.remove()
        if n_finished:
            finished_dirs.append((folder / "finished=true").path)
        previous_folder = folder
        # If no node finished, every pending edge leads to another, and therefore to a cycle.
        if not (n_finished and n_pending):
            break
        state = spark.read.schema(state.schema).parquet(
            (folder / "finished=false").path
        )
        lower_bound = 0 if longest else min_pending_length
    previous_folder.remove_child("finished=false")
    return spark.read.schema(state.schema).parquet(*finished_dirs).drop("to")


def _advance_frontier(state: DataFrame, lower_bound: int | None) -> DataFrame:
    """Contract the frontier: the nodes with at most one pending outgoing edge.

    An edge into such a node inherits its path and its outgoing edge, if any; other edges are
    unchanged. Finds longest paths if `lower_bound` is None. Otherwise it finds shortest paths, and
    `lower_bound` is the minimum length of any path not yet propagated. A shortest path is final
    once none of the node's pending edges could match it.
    """
    dst = F.col("to")
    agg_func = F.max if lower_bound is None else F.min
    route = F.struct("to", "length", "goal")
    nodes = state.groupBy("node").agg(
        agg_func(F.when(dst.isNull() & F.col("length").isNotNull(), route)).alias(
            "path"
        ),
        F.min_by(route, F.when(dst.isNotNull(), F.col("length"))).alias("link"),
        F.count(dst).alias("n_links"),
    )
    is_finished = F.col("n_links") == 0
    if lower_bound is not None:
        is_finished |= (
            F.col("path.length") < F.col("link.length") + lower_bound
        ).eqNullSafe(True)
    nodes = nodes.withColumn("finished", is_finished)
    edges = state.filter(dst.isNotNull())
    if lower_bound is not None:
        edges = lookup_join(edges, nodes.filter("finished"), ["node"], "anti")
    # Order matters: no edge may be left pointing to a node that is removed from the state.
    edges = _contract_nodes(
        edges, nodes.filter("NOT finished AND n_links = 1"), "path", "link"
    )
    edges = _contract_nodes(edges, nodes.filter("finished"), "path")
    best_routes = edges.groupBy("node", "to").agg(agg_func(route).alias("way"))
    updated_df = best_routes.select("node", "way.*", F.lit(False).alias("finished"))
    return updated_df.unionByName(nodes.select("node", "path.*", "finished"))


def _contract_nodes(
    edges: DataFrame, nodes: DataFrame, *route_columns: str
) -> DataFrame:
    """Replace each edge into `nodes` with that node's `route_columns`, adding the edge's length."""
    outgoing_routes = nodes.select(
        F.col("node").alias("to"),
        F.array_compact(F.array(*route_columns)).alias("ways"),
    )
    extended_routes = F.transform(
        "ways",
        lambda route: route.withField(
            "length", F.least(route.length + F.col("length"), F.lit(_INFINITE_LENGTH))
        ),
    )
    original_edge = F.array(F.struct("to", "length", "goal"))
    joined_df = lookup_join(edges, outgoing_routes, ["to"], "left")
    return joined_df.select(
        "node", F.inline(F.coalesce(extended_routes, original_edge))
    )


def _iterate_until_converged(
    step: Callable[[DataFrame], DataFrame], state: DataFrame
) -> DataFrame:
    """Apply `step` repeatedly until no row of its result has `progress` set to true."""
    spark = state.sparkSession
    scratch = scratch_folder(state.sparkSession, "graph")
    folder = RunFolder(scratch, "step")
    state = materialize(state, folder)
    while True:
        previous_folder = folder
        folder = RunFolder(scratch, "step")
        result = step(state)
        (n_changes,) = _write_with_metrics(result, folder, F.count_if("progress"))
        previous_folder.remove()
        state = spark.read.schema(result.schema).parquet(folder.path).drop("progress")
        if not n_changes:
            return state


def _write_with_metrics(
    df: DataFrame, folder: RunFolder, *metrics: Column, split_by=()
) -> list:
    """Write `df` as Parquet and return the aggregate metrics observed during the write."""
    observation = Observation()
    aliased_metrics = (metric.alias(f"measure_{i}") for i, metric in enumerate(metrics))
    df.observe(observation, *aliased_metrics).write.partitionBy(list(split_by)).parquet(
        folder.path
    )
    return [observation.get[f"measure_{i}"] for i in range(len(metrics))]
