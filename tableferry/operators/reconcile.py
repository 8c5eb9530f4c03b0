"""Reconcile source and target tables by totals, checksums, rows and columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.cloud_columns import NUMERIC_MAX_SCALE
from tableferry.functions.columns import column, columns
from tableferry.functions.decimals import exact_sum, exceeds_scale
from tableferry.functions.fingerprints import digest_sum, row_digest, row_hashes
from tableferry.operators.frames import aggregate_per_column, union_with_label
from tableferry.operators.skew import top_n_per_group


def compare_totals(
    source_df: DataFrame, target_df: DataFrame, partition_col: str, amount_col: str
) -> DataFrame:
    """Return each partition's source and target row counts and totals, with a `verdict`.

    The verdict is source_only, target_only, match or differs.
    """
    in_source = F.col("_in_source")
    totals_df = (
        _union_source_and_target(source_df, target_df, [partition_col, amount_col])
        .groupBy(column(partition_col))
        .agg(
            F.count_if(in_source).alias("source_rows"),
            F.count_if(~in_source).alias("target_rows"),
            F.sum(F.when(in_source, column(amount_col))).alias("source_amount"),
            F.sum(F.when(~in_source, column(amount_col))).alias("target_amount"),
        )
    )
    counts_match = F.col("source_rows") == F.col("target_rows")
    amounts_match = F.col("source_amount").eqNullSafe(F.col("target_amount"))
    return totals_df.withColumn(
        "verdict",
        F.when(F.col("target_rows") == 0, "source_only")
        .when(F.col("source_rows") == 0, "target_only")
        .when(counts_match & amounts_match, "match")
        .otherwise("differs"),
    )


def compare_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each distinct row whose occurrence counts, `n_source` and `n_target`, differ.

    Only common columns are compared. No key or join is needed: both sides go through a single
    aggregation, which combines duplicates before the shuffle.
    """
    common_cols = [name for name in target_df.columns if name in source_df.columns]
    in_source = F.col("_in_source")
    return (
        _union_source_and_target(source_df, target_df, common_cols)
        .groupBy(columns(common_cols))
        .agg(
            F.count_if(in_source).alias("n_source"),
            F.count_if(~in_source).alias("n_target"),
        )
        .filter(F.col("n_source") != F.col("n_target"))
    )


def compare_columns(source_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Join the rows whose key is unique on both sides, and count the mismatches per column.

    `first_<key>` is the smallest key with a mismatch in that column.
    """
    value_cols = [
        name for name in target_df.columns if name != key and name in source_df.columns
    ]

    def select_unique_key_rows(df: DataFrame, side: str) -> DataFrame:
        return (
            df.groupBy(column(key))
            .agg(
                F.count("*").alias("_n"),
                F.first(F.struct(columns(value_cols))).alias(side),
            )
            .filter(F.col("_n") == 1)
            .drop("_n")
        )

    def build_diff_metrics(name: str) -> list[Column]:
        source_value = F.col("_source")[name]
        target_value = F.col("_target")[name]
        return [
            F.count("*").alias("n_pairs"),
            F.count_if(source_value.isNull() & target_value.isNotNull()).alias(
                "n_source_null"
            ),
            F.count_if(source_value.isNotNull() & target_value.isNull()).alias(
                "n_target_null"
            ),
            F.count_if(source_value != target_value).alias("n_unequal"),
            F.min(F.when(~source_value.eqNullSafe(target_value), column(key))).alias(
                f"first_{key}"
            ),
        ]

    joined_df = select_unique_key_rows(source_df, "_source").join(
        select_unique_key_rows(target_df, "_target"), key
    )
    return aggregate_per_column(
        joined_df, {name: build_diff_metrics(name) for name in value_cols}
    )


def fingerprint_partitions(
    df: DataFrame, partition_col: str, hash_cols: Sequence[str]
) -> DataFrame:
    """Return each partition's `n_rows` and `fingerprint`, a sum over its rows' MD5 checksums."""
    digest = row_digest(df.schema[name] for name in hash_cols)
    return (
        df.select(column(partition_col), digest.alias("_digest"))
        .groupBy(column(partition_col))
        .agg(
            F.count("*").alias("n_rows"),
            digest_sum(F.col("_digest")).alias("fingerprint"),
        )
    )


def compare_partitions(
    source_df: DataFrame, target_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each partition's `source_rows`, `target_rows` and an `is_equal` flag for its content.

    `by` lists the partition columns; if empty, the result is one row for the whole table. Content
    is compared on the target's columns by summing 128-bit row hashes, so each side is scanned once
    and each task shuffles only one row per partition.
    """
    in_source = F.col("_in_source")
    hash_names = ["_first_hash", "_second_hash"]
    hash_exprs = dict(zip(hash_names, row_hashes(target_df.schema), strict=True))
    # Subtract target hashes from source hashes, so identical content sums to zero.
    sign = F.when(in_source, 1).otherwise(-1).cast("decimal(1,0)")
    first_diff, second_diff = (
        F.sum(F.col(name).cast("decimal(20,0)") * sign) for name in hash_names
    )
    return (
        _union_source_and_target(source_df, target_df, target_df.columns)
        .withColumns(hash_exprs)
        .groupBy(columns(by))
        .agg(
            F.count_if(in_source).alias("source_rows"),
            F.count_if(~in_source).alias("target_rows"),
            F.coalesce((first_diff == 0) & (second_diff == 0), F.lit(True)).alias(
                "is_equal"
            ),
        )
    )


def sample_partitions(
    df: DataFrame, partition_col: str, key: str, size: int
) -> DataFrame:
    """Deterministically sample `size` rows from each partition, numbered in `sample_no`.

    Rows are ordered by the MD5 of their key, so two systems independently select the same sample.
    """
    order_by = [F.md5(column(key).cast("string")), column(key)]
    return top_n_per_group(df, [partition_col], order_by, size, "sample_no")


def compute_decimal_totals(df: DataFrame, group_col: str, amount_col: str) -> DataFrame:
    """Return exact control totals of a decimal column per group.

    `n_fine` counts the values that the warehouse's standard decimal type would round.
    `exact_total` is a string because it may need more than 38 digits.
    """
    value = column(amount_col)
    scale = df.schema[amount_col].dataType.scale
    return df.groupBy(column(group_col)).agg(
        F.count(value).alias("n_values"),
        F.count_if(exceeds_scale(value, scale, NUMERIC_MAX_SCALE)).alias("n_fine"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        exact_sum(value, scale).alias("exact_total"),
    )


def _union_source_and_target(
    source_df: DataFrame, target_df: DataFrame, col_names: Sequence[str]
) -> DataFrame:
    labeled_dfs = {
        True: source_df.select(columns(col_names)),
        False: target_df.select(columns(col_names)),
    }
    return union_with_label(labeled_dfs, "_in_source")
