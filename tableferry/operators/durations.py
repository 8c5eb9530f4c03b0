"""Estimate copy duration from table size, using a model fitted to previous runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.operators.progress import TABLE, parse_events, seconds_between
from tableferry.operators.skew import lookup_join


def compute_attempt_durations(log_lines: DataFrame) -> DataFrame:
    """Return the duration in `seconds` of each attempt that started once and later succeeded once."""

    def get_unique_event_time(state: str) -> Column:
        """Return the timestamp of the `state` event, or null unless there is exactly one.

        Comparing the min and max line numbers treats duplicate rows as a single event.
        """
        line_no = F.when(F.col("state") == state, F.col("line_no"))
        logged_at = F.when(F.col("state") == state, F.col("logged_at"))
        return F.when(F.min(line_no) == F.max(line_no), F.min(logged_at))

    return (
        parse_events(log_lines)
        .groupBy("run_id", *TABLE)
        .agg(
            seconds_between(
                get_unique_event_time("running"), get_unique_event_time("success")
            ).alias("seconds")
        )
        .filter(F.col("seconds") > 0)
    )


def fit_durations(tables: DataFrame, attempts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(seconds) on ln(bytes) per `source_kind`.

    Returns `slope`, `intercept` and `n_examples`; the coefficients are null with fewer than two
    distinct sizes. Each (table, attempt) pair matched by name is a training example. To avoid a
    many-to-many join, attempts are pre-aggregated to their mean and weighted by their count.
    """
    attempt_stats = attempts.groupBy(TABLE).agg(
        F.count("*").alias("weight"), F.avg(F.ln("seconds")).alias("y")
    )
    # Spark's moment aggregates are numerically stable but unweighted, so compute them per weight
    # and then pool them. N attempts produce at most sqrt(2N) distinct weights.
    moments_by_weight = (
        lookup_join(_sized(tables), attempt_stats, TABLE)
        .withColumn("x", F.ln("stat_bytes"))
        .groupBy("source_kind", "weight")
        .agg(
            F.sum("weight").alias("n"),
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.var_pop("x").alias("xx"),
            F.covar_pop("x", "y").alias("xy"),
            F.min("stat_bytes").alias("smallest"),
            F.max("stat_bytes").alias("largest"),
        )
    )
    n = F.col("n")
    window = Window.partitionBy("source_kind")
    moments_with_means = moments_by_weight.withColumns(
        {
            f"mean_{axis}": F.sum(n * F.col(axis)).over(window) / F.sum(n).over(window)
            for axis in "xy"
        }
    )
    dx = F.col("x") - F.col("mean_x")
    dy = F.col("y") - F.col("mean_y")
    slope = F.when(
        F.min("smallest") < F.max("largest"),
        F.try_divide(
            F.sum(n * (F.col("xy") + dx * dy)), F.sum(n * (F.col("xx") + dx * dx))
        ),
    )
    return moments_with_means.groupBy("source_kind").agg(
        slope.alias("slope"),
        (F.first("mean_y") - slope * F.first("mean_x")).alias("intercept"),
        F.sum(n).alias("n_examples"),
    )


def predict_durations(tables: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_seconds` and `n_examples` to each table of known size."""
    predicted_seconds = F.exp(F.col("intercept") + F.col("slope") * F.ln("stat_bytes"))
    return (
        lookup_join(_sized(tables), model, ["source_kind"], "left")
        .withColumn("predicted_seconds", predicted_seconds)
        .fillna({"n_examples": 0})
        .drop("slope", "intercept")
    )


def _sized(tables: DataFrame) -> DataFrame:
    return tables.filter(F.col("stat_bytes") > 0)
