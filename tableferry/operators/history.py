"""Build row version history with validity intervals (SCD Type 2) from a change log."""

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import column, columns, make_unique_column_name
from tableferry.operators.skew import first_row_per_group, lookup_join
from tableferry.operators.snapshots import ChangeLog
from tableferry.storage import materialize_result

# Expected number of sampled rows per span when detecting hot keys (keys with long histories).
# The sample affects only how work is partitioned, never the result.
_SAMPLES_PER_SPAN = 10
# Limits the list of split points sent to every task. Beyond this limit, spans get larger instead.
_MAX_SPANS = 10_000


def build_version_history(
    changes: DataFrame, log: ChangeLog, rows_per_span: int = 20_000
) -> DataFrame:
    """Return every row version that was ever visible, with `valid_from` and `valid_to`.

    Only the last statement of each write is visible. A version ends when the next visible
    change commits, including a delete; the current version has a null `valid_to`.

    Regular keys need one shuffle. A hot key's history is split into spans of about
    `rows_per_span` changes, so no single task has to hold all of it.
    """
    keys, write_id = list(log.keys), column(log.write)
    value_columns = [
        name for name in changes.columns if name not in keys + log.bookkeeping
    ]
    span_column, lag_column = (
        make_unique_column_name(changes.columns, name)
        for name in ("_span", "_previous")
    )
    span_window = Window.partitionBy(*columns(keys), span_column).orderBy(
        *_visible_first_order(log)
    )
    return (
        _assign_spans(changes, log, span_column, rows_per_span)
        .withColumn(lag_column, F.lag(write_id).over(span_window))
        .filter(~write_id.eqNullSafe(F.col(lag_column)))
        .withColumn("valid_to", F.lead(column(log.committed_at)).over(span_window))
        .filter(~log.is_delete())
        .select(
            *columns(keys),
            write_id,
            column(log.committed_at).alias("valid_from"),
            "valid_to",
            *columns(value_columns),
        )
    )


def _visible_first_order(log: ChangeLog) -> list[Column]:
    """Order changes by write, with the visible (last) statement first within each write."""
    return [column(log.write), column(log.statement).desc()]


def _assign_spans(
    changes: DataFrame, log: ChangeLog, span_column: str, rows_per_span: int
) -> DataFrame:
    """Add `span_column` so that intervals can be computed independently per key and span."""
    keys = list(log.keys)
    hot_keys = (
        changes.select(columns(keys))
        .sample(min(1.0, _SAMPLES_PER_SPAN / rows_per_span), seed=0)
        .groupBy(columns(keys))
        .agg(F.count("*").alias("_draws"))
        .filter(F.col("_draws") >= _SAMPLES_PER_SPAN)
    )
    (n_samples,) = hot_keys.agg(F.sum("_draws")).first()
    n_spans = min((n_samples or 0) // _SAMPLES_PER_SPAN, _MAX_SPANS)
    if n_spans < 2:
        return changes.withColumn(span_column, F.lit(0))
    # Materialize so that both joins and any retried tasks see the same sample.
    hot_keys = materialize_result(hot_keys, "long_histories")
    regular_df = lookup_join(changes, hot_keys, keys, "anti").withColumn(
        span_column, F.lit(0)
    )
    skewed_df = lookup_join(changes, hot_keys, keys, "semi")
    return regular_df.unionByName(
        _split_into_spans(skewed_df, log, span_column, n_spans)
    )


def _split_into_spans(
    changes: DataFrame, log: ChangeLog, span_column: str, n_spans: int
) -> DataFrame:
    """Return the visible changes, split into spans at quantiles of their write ids.

    Each span is closed by a synthetic delete (tombstone) with the commit time of the first change
    in the key's next span. Like any delete, it ends the previous version and emits no row itself.
    """
    keys = list(log.keys)
    position_column = make_unique_column_name(changes.columns, "_place")
    input_df = changes.withColumn(position_column, column(log.write).cast("double"))
    discretizer = QuantileDiscretizer(
        numBuckets=n_spans,
        relativeError=0.25 / n_spans,
        inputCol=position_column,
        outputCol=span_column,
    )
    bucketed_df = discretizer.fit(input_df).transform(input_df).drop(position_column)

    def get_first_change_per(group_column: str) -> DataFrame:
        return first_row_per_group(
            bucketed_df, [*keys, group_column], _visible_first_order(log)
        )

    previous_span = F.lag(span_column).over(
        Window.partitionBy(columns(keys)).orderBy(span_column)
    )
    tombstones = get_first_change_per(span_column).select(
        *columns([*log.identity, log.committed_at]),
        F.lit(log.delete_code).alias(log.operation),
        previous_span.alias(span_column),
    )
    return get_first_change_per(log.write).unionByName(
        tombstones, allowMissingColumns=True
    )
