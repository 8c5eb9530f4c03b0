"""Analyze the distribution of a table's rows across time partitions.

Every report first aggregates to one row per period, so the input to its window functions is
bounded by the number of calendar periods, regardless of table size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import column, columns
from tableferry.functions.instants import (
    GRANULARITIES,
    truncate_date,
    truncate_timestamp,
    utc_date,
)
from tableferry.functions.keys import key_date
from tableferry.operators.snapshots import ChangeLog

_MONTHS_PER_PERIOD = {"MONTH": 1, "YEAR": 12}


def find_gaps(df: DataFrame, key: str, granularity: str) -> DataFrame:
    """Return the start, end and length of each gap between existing periods."""
    periods_df = (
        df.select(column(key))
        .distinct()
        .select(truncate_date(key_date(column(key)), granularity).alias("period"))
        .distinct()
        .withColumn("before", F.lag("period").over(Window.orderBy("period")))
    )
    period = F.col("period")
    prev_period = F.col("before")
    if granularity == "DAY":
        gap_start = F.date_add(prev_period, 1)
        gap_end = F.date_sub(period, 1)
        period_diff = F.datediff(period, prev_period)
    else:
        months = _MONTHS_PER_PERIOD[granularity]
        gap_start = F.add_months(prev_period, months)
        gap_end = F.add_months(period, -months)
        period_diff = (_month_number(period) - _month_number(prev_period)) / months
    return periods_df.filter(period_diff > 1).select(
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (period_diff - 1).cast("long").alias("n_periods"),
    )


def compare_granularities(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return the partition count and sizes that each granularity would produce.

    Rows are counted once, by hour; days, months and years are rolled up from those counts. The
    median is the lower middle value. `n_undated` counts the rows with a null timestamp.
    """
    hourly_counts = df.groupBy(
        truncate_timestamp(column(timestamp_col), "HOUR").alias("hour")
    ).agg(F.count("*").alias("n"))
    # Add a zero-count row with a null hour so all four granularities appear even for an empty table.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(None), F.lit(0)
    )
    hour = F.col("hour")
    period_structs = [
        F.struct(
            F.lit(name).alias("granularity"),
            truncate_timestamp(hour, name).alias("period"),
        )
        for name in GRANULARITIES
    ]
    has_period = F.col("period").isNotNull()
    partition_size = F.when(has_period, F.col("n"))
    return (
        hourly_counts.union(placeholder_df)
        .select(F.inline(F.array(*period_structs)), "n")
        .groupBy("granularity", "period")
        .agg(F.sum("n").alias("n"))
        .withColumn("size", partition_size)
        .groupBy("granularity")
        .agg(
            F.count("size").alias("n_partitions"),
            F.min("size").alias("min_rows"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY size)")
            .cast("long")
            .alias("median_rows"),
            F.max("size").alias("max_rows"),
            F.sum(F.when(~has_period, F.col("n"))).alias("n_undated"),
        )
    )


def measure_skew(df: DataFrame, partition_col: str, cluster_col: str) -> DataFrame:
    """Return each partition's row count, its ratio to the median, and its most frequent cluster value.

    Ties go to the smallest value. Null is never the `top_value`.
    """
    value = column(cluster_col)
    row_count = F.col("_n")
    return (
        df.groupBy(column(partition_col), value)
        .agg(F.count("*").alias("_n"))
        .groupBy(column(partition_col))
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.min_by(
                value, F.when(value.isNotNull(), F.struct(-row_count, value))
            ).alias("top_value"),
            F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias("top_rows"),
        )
        .select(
            column(partition_col),
            "n_rows",
            (F.col("n_rows") / F.median("n_rows").over(Window.partitionBy())).alias(
                "ratio_to_median"
            ),
            "top_value",
            "top_rows",
        )
    )


def measure_lag(changes_df: DataFrame, change_log: ChangeLog, key: str) -> DataFrame:
    """Count changes by `lag_days`, the delay between their partition date and commit date.

    `covered_share` is the fraction captured by a refresh with a lookback window of that many days.
    """
    lag_days = F.datediff(
        utc_date(column(change_log.committed_at)), key_date(column(key))
    )
    cumulative_window = Window.orderBy("lag_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        changes_df.select(*columns(change_log.identity), lag_days.alias("lag_days"))
        .distinct()
        .groupBy("lag_days")
        .agg(F.count("lag_days").alias("n_changes"))
        .filter(F.col("n_changes") > 0)
        .withColumn(
            "covered_share",
            F.sum("n_changes").over(cumulative_window)
            / F.sum("n_changes").over(total_window),
        )
    )


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)
