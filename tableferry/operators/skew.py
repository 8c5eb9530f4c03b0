"""Skew-resistant joins and ranking that stay parallel when a few keys dominate the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import columns, make_unique_column_name
from tableferry.storage import materialize_result

# Spark pushes a per-group limit below a window's shuffle only up to this threshold.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with unique join keys.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small at runtime, and otherwise
    splits the skewed partitions of `df`. AQE skips the split when the join shares its shuffle with
    an upstream or downstream aggregation, such as one on the same keys. Prepending a hash of the
    join keys gives the join its own shuffle, so skewed partitions can always be split.
    """
    if [df.schema[key].dataType.simpleString() for key in join_keys] != [
        lookup_df.schema[key].dataType.simpleString() for key in join_keys
    ]:
        raise TypeError(
            f"the keys {list(join_keys)} must have the same types on both sides"
        )
    key_hash = F.xxhash64(*columns(join_keys))
    hash_col = make_unique_column_name([*df.columns, *lookup_df.columns], "_key_hash")
    joined_df = df.withColumn(hash_col, key_hash).join(
        lookup_df.withColumn(hash_col, key_hash), [hash_col, *join_keys], how
    )
    left_cols = df.columns
    return joined_df.select(
        columns(
            left_cols
            + [name for name in joined_df.columns[1:] if name not in left_cols]
        )
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in a new column `rank_col`.

    The limit is applied within each task first, so each task contributes at most `n` rows to a
    group's final ranking, regardless of group size. Unlike `max_by` over a struct, this allows
    column pruning in the scan.
    """
    if n < 1:
        raise ValueError("count must be at least 1")

    def rank_and_limit(candidates_df: DataFrame, *extra_cols: str) -> DataFrame:
        window = Window.partitionBy(columns([*group_cols, *extra_cols])).orderBy(
            *order_by
        )
        ranked_df = candidates_df.withColumn(rank_col, F.row_number().over(window))
        return ranked_df.filter(F.col(rank_col) <= n)

    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        df = rank_and_limit(df.withColumn(rank_col, F.spark_partition_id()), rank_col)
    return rank_and_limit(df)


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    rank_col = make_unique_column_name(df.columns, "_position")
    return top_n_per_group(df, group_cols, order_by, 1, rank_col).drop(rank_col)


def with_global_row_index(
    df: DataFrame, order_by: Sequence[Column], index_col: str
) -> DataFrame:
    """Add a zero-based, globally ordered row index without moving all rows to one partition.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the
    per-partition row counts go through a single task, to compute each partition's offset.
    """
    sorted_df = df.orderBy(*order_by).select(
        "*",
        F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().alias("_id"),
    )
    # Range bounds come from a random sample, so materialize to keep both uses below consistent.
    sorted_df = materialize_result(sorted_df, "positions")
    preceding_count = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    offsets_df = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("_size"), F.min("_id").alias("_first_id"))
        .select("_range", (preceding_count - F.col("_first_id")).alias("_shift"))
    )
    return sorted_df.join(offsets_df, "_range").select(
        *columns(df.columns), (F.col("_id") + F.col("_shift")).alias(index_col)
    )
