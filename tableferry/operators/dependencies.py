"""Derive migration order and cutover groups from dependencies between tables and views.

An object depends on every other object whose `schema.table` name appears in its `depends_on`,
ignoring case. Names need not be unique. Connecting m dependents directly to k objects with the
same name would take m * k edges, so they are connected through a single hub node instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.graphs import (
    find_connected_components,
    find_longest_paths,
    find_nearest_targets,
)
from tableferry.operators.skew import lookup_join
from tableferry.storage import materialize, scratch_folder

# Node kinds. A hub uses the smallest id among the objects that share its name.
_OBJECT_NODE = 0
_ALL_SAME_NAME_NODE = 1
_OTHER_SAME_NAME_NODE = 2

# Length of an edge into or out of a hub.
_HALF_EDGE_LENGTH = 1


class DependencyGraph:
    """The dependency graph of an exported catalog.

    Names and references are resolved once, at construction, and materialized to scratch storage.
    """

    def __init__(self, objects: DataFrame, schemas: DataFrame):
        scratch = scratch_folder(objects.sparkSession, "dependencies")
        self._objects = objects
        self._named = _with_qualified_names(objects, schemas)
        self._names = materialize(_count_names(self._named), scratch / "names")
        self._references = materialize(
            _resolve_references(self._named, self._names), scratch / "references"
        )

    def waves(self) -> DataFrame:
        """Return each object's `n_depends` and `wave`, the length of its longest dependency chain.

        The wave is null for an object that is part of a cycle or depends on one.
        """
        dependency_counts = self._references.groupBy("table_id").agg(
            F.sum("n_others").alias("n_depends")
        )
        longest_paths = _filter_object_nodes(find_longest_paths(self._links()))
        has_no_dependencies = F.col("n_depends").isNull()
        return (
            self._objects.select("table_id")
            .join(dependency_counts, "table_id", "left")
            .join(longest_paths, "table_id", "left")
            .select(
                "table_id",
                F.coalesce("n_depends", F.lit(0)).alias("n_depends"),
                F.when(has_no_dependencies, 0)
                .otherwise(F.col("length").cast("int"))
                .alias("wave"),
            )
        )

    def blocked_by(self, failed_objects: DataFrame) -> DataFrame:
        """Return failed objects and their transitive dependents, each with its nearest failure."""
        targets = failed_objects.select(_make_node("table_id").alias("node"))
        return _filter_object_nodes(
            find_nearest_targets(self._links(), targets)
        ).select(
            "table_id",
            F.col("length").cast("int").alias("distance"),
            F.col("goal.id").alias("failed_table_id"),
        )

    def cutover_groups(self) -> DataFrame:
        """Return each object's `group_id`, `group_size` and `group_bytes`.

        Each group is a connected component of the graph, ignoring edge direction.
        """
        dependents = self._references.select("table_id", "first_id")
        referenced_hubs = (
            self._references.filter(F.col("n_objects") > 1)
            .select("first_id")
            .distinct()
        )
        hub_members = lookup_join(
            self._namesakes(), referenced_hubs, ["first_id"], "semi"
        )
        edges = dependents.union(hub_members.select("table_id", "first_id")).toDF(
            "node", "to"
        )
        members = self._objects.join(
            find_connected_components(edges).toDF("table_id", "group_id"),
            "table_id",
            "left",
        ).withColumn("group_id", F.coalesce("group_id", "table_id"))
        group_totals = members.groupBy("group_id").agg(
            F.count("*").alias("group_size"),
            F.sum(F.greatest("stat_bytes", F.lit(0))).alias("group_bytes"),
        )
        return lookup_join(
            members.select("table_id", "group_id"), group_totals, ["group_id"]
        )

    def _namesakes(self) -> DataFrame:
        """Return the objects whose qualified name is not unique."""
        return lookup_join(
            self._named, self._names.filter(F.col("n_objects") > 1), ["name"]
        )

    def _links(self) -> DataFrame:
        """Return the graph's edges. A path through a hub has the same length as a direct edge.

        If only one of the objects sharing a name references that name, it gets a separate hub that
        excludes it, to avoid a false cycle. Two that do so depend on each other, a real cycle.
        """
        has_single_self_reference = F.col("n_naming_itself") == 1
        kind = (
            F.when(F.col("n_objects") == 1, _OBJECT_NODE)
            .when(F.col("is_own") & has_single_self_reference, _OTHER_SAME_NAME_NODE)
            .otherwise(_ALL_SAME_NAME_NODE)
        )
        length = F.when(kind == _OBJECT_NODE, 2 * _HALF_EDGE_LENGTH).otherwise(
            _HALF_EDGE_LENGTH
        )
        reference_edges = self._references.select(
            _make_node("table_id"), _make_node("first_id", kind), length
        )
        hub_kinds = F.when(
            has_single_self_reference & ~F.col("names_itself"),
            F.lit([_ALL_SAME_NAME_NODE, _OTHER_SAME_NAME_NODE]),
        ).otherwise(F.lit([_ALL_SAME_NAME_NODE]))
        hub_edges = (
            self._namesakes()
            .withColumn("hub", F.explode(hub_kinds))
            .select(
                _make_node("first_id", F.col("hub")),
                _make_node("table_id"),
                F.lit(_HALF_EDGE_LENGTH),
            )
        )
        return reference_edges.union(hub_edges).toDF("node", "to", "length")


def _with_qualified_names(objects: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return each object's qualified `name` and its dependency names (`wanted`), lowercased."""
    qualified_name = F.lower(F.concat("schema_name", F.lit("."), "table_name"))
    dependency_names = F.array_distinct(
        F.transform("depends_on", lambda entry: F.lower(entry))
    )
    return (
        objects.join(schemas, "schema_id", "left")
        .select(
            "table_id", qualified_name.alias("name"), dependency_names.alias("wanted")
        )
        .withColumn(
            "names_itself", F.array_contains("wanted", F.col("name")).eqNullSafe(True)
        )
    )


def _count_names(named_objects: DataFrame) -> DataFrame:
    return named_objects.groupBy("name").agg(
        F.count("*").alias("n_objects"),
        F.min("table_id").alias("first_id"),
        F.count_if("names_itself").alias("n_naming_itself"),
    )


def _resolve_references(named_objects: DataFrame, name_counts: DataFrame) -> DataFrame:
    """Return one row per object and dependency name that matches `n_others` > 0 other objects."""
    references = named_objects.select(
        "table_id", F.col("name").alias("own_name"), F.explode("wanted").alias("name")
    )
    return (
        lookup_join(references, name_counts, ["name"])
        .withColumn("is_own", F.col("name").eqNullSafe(F.col("own_name")))
        .withColumn("n_others", F.col("n_objects") - F.col("is_own").cast("int"))
        .filter(F.col("n_others") > 0)
        .drop("name", "own_name")
    )


def _make_node(id_column: str, kind: Column | int = _OBJECT_NODE) -> Column:
    return F.struct(F.col(id_column).alias("id"), F.lit(kind).alias("kind"))


def _filter_object_nodes(nodes: DataFrame) -> DataFrame:
    object_nodes = nodes.filter(F.col("node.kind") == _OBJECT_NODE)
    hop_count = F.col("length") / (2 * _HALF_EDGE_LENGTH)
    return object_nodes.withColumns(
        {"table_id": F.col("node.id"), "length": hop_count}
    ).drop("node")
