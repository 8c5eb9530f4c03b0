"""Compute statistics for a target from the contents of its data files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import column, columns
from tableferry.operators.frames import union_with_label
from tableferry.sinks.target import Target
from tableferry.sinks.versions import Version


def compute_target_totals(target: Target, amount_cols: Sequence[str] = ()) -> DataFrame:
    """Summarize the current version in one row: row, partition and null key counts, and totals.

    The partition count excludes the null partition.
    """
    version = target.current()
    partition_key = version.layout.partition_field
    return target.read(version).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(column(partition_key) if partition_key else F.lit(None)).alias(
            "n_partitions"
        ),
        F.count_if(
            column(partition_key).isNull() if partition_key else F.lit(False)
        ).alias("n_null_keys"),
        *(F.sum(column(name)).alias(f"total_{name}") for name in amount_cols),
    )


def build_partition_manifest(target: Target, amount_col: str) -> DataFrame:
    """Return each partition's row count, leading clustering column range, total and file count.

    `n_unsorted` counts the rows that sort before the previous row in the same file. The check is
    windowed per file, and the layout caps file size.
    """
    version = target.current()
    layout = version.layout
    if not (layout.partition_field and layout.cluster_fields):
        raise ValueError("a manifest needs a partitioned and clustered target")
    partition_col = column(layout.partition_field)
    leading_field = layout.cluster_fields[0]
    stored_df = target.read_stored(version).select(
        partition_col,
        column(amount_col).alias("_amount"),
        F.struct(columns(layout.cluster_fields)).alias("_cluster"),
        F.xxhash64("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_position"),
    )
    file_window = Window.partitionBy(partition_col, "_file").orderBy("_position")
    cluster_key = F.col("_cluster")
    previous_key = F.col("_previous")
    return (
        stored_df.withColumn("_previous", F.lag(cluster_key).over(file_window))
        .groupBy(partition_col)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(cluster_key[leading_field]).alias(f"min_{leading_field}"),
            F.max(cluster_key[leading_field]).alias(f"max_{leading_field}"),
            F.sum("_amount").alias(f"total_{amount_col}"),
            F.count_if(cluster_key < previous_key).alias("n_unsorted"),
            F.count_if(previous_key.isNull()).alias("n_files"),
        )
    )


def compare_loads(target: Target, before: Version, after: Version) -> DataFrame:
    """Return each partition's row count and distinct load count in both versions."""
    partition_col = column(after.layout.partition_field)
    # A file's path ends in <load>/<partition>/<name>.
    load_id = F.element_at(F.split("file", "/"), -3)

    def count_rows_per_file(version: Version) -> DataFrame:
        stored_df = target.read_stored(version).withColumn(
            "file", F.col("_metadata.file_path")
        )
        return stored_df.groupBy(partition_col, "file").count()

    counts_by_side = {
        "before": count_rows_per_file(before),
        "after": count_rows_per_file(after),
    }
    side_conditions = {side: F.col("side") == side for side in counts_by_side}
    row_counts = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(f"rows_{side}")
        for side, condition in side_conditions.items()
    ]
    load_counts = [
        F.count_distinct(F.when(condition, load_id)).alias(f"loads_{side}")
        for side, condition in side_conditions.items()
    ]
    return (
        union_with_label(counts_by_side, "side")
        .groupBy(partition_col)
        .agg(*row_counts, *load_counts)
    )
