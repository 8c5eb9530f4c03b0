"""Single-pass approximate statistics. Each task emits one fixed-size sketch for any input."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.operators.frames import aggregate_per_column

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG2_REGISTERS = 14
# This KLL size gives a rank error of about 0.2%.
_KLL_SIZE = 2_048


def estimate_cardinality(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return each given column's exact non-null count `n_values` and approximate `est_distinct`."""

    def build_metrics(name: str) -> list[Column]:
        # Hash first to support all data types and empty strings, which the sketch would skip.
        hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        sketch = F.hll_sketch_agg(hashed, _HLL_LOG2_REGISTERS)
        return [
            F.count(column(name)).alias("n_values"),
            F.hll_sketch_estimate(sketch).alias("est_distinct"),
        ]

    return aggregate_per_column(df, {name: build_metrics(name) for name in col_names})


def estimate_split_bounds(df: DataFrame, col_name: str, n_ranges: int) -> DataFrame:
    """Return the bounds that split an integer column into `n_ranges` with similar row counts.

    A KLL sketch preserves 64-bit values exactly; `percentile_approx` would round them to doubles.
    """
    if n_ranges < 2:
        raise ValueError("at least two ranges are needed to have a bound")
    quantiles = F.lit([i / n_ranges for i in range(1, n_ranges)])
    sketch = F.kll_sketch_agg_bigint(column(col_name), _KLL_SIZE)
    return (
        df.filter(column(col_name).isNotNull())
        .agg(F.count("*").alias("n_values"), sketch.alias("sketch"))
        .filter(F.col("n_values") > 0)
        .select(
            F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", quantiles)),
            "n_values",
        )
        .select(
            (F.col("pos") + 1).alias("bound_no"),
            F.col("col").alias("bound_value"),
            "n_values",
        )
    )


def estimate_hot_values(df: DataFrame, col_name: str, min_fraction: float) -> DataFrame:
    """Return the values that occur in at least `min_fraction` of non-null rows, with `est_rows`.

    There are no false negatives, and no value below half the threshold is reported: the
    frequent-items sketch is sized to keep its worst-case error below a tenth of the threshold.
    """
    most_frequent = F.call_function(
        "approx_top_k",
        column(col_name),
        F.lit(ceil(2 / min_fraction)),
        F.lit(ceil(40 / min_fraction)),
    )
    return (
        df.filter(column(col_name).isNotNull())
        .agg(F.count("*").alias("n_values"), most_frequent.alias("candidates"))
        .select(F.inline("candidates"), "n_values")
        .filter(F.col("count") >= F.col("n_values") * (0.75 * min_fraction))
        .select(F.col("item").alias(col_name), F.col("count").alias("est_rows"))
    )
