"""Publish DataFrames to time-partitioned target tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame

from tableferry.errors import TableRejectedError
from tableferry.functions.columns import column, resolve_column_name
from tableferry.functions.instants import truncate_timestamp
from tableferry.operators.keys import (
    KeyStats,
    convert_key,
    split_bad_keys,
    collect_key_stats,
)
from tableferry.sinks.cloud import CloudTable
from tableferry.sinks.layout import Layout
from tableferry.sinks.target import Target

PARTITION_START = "partition_start"


def publish_by_key(
    rows: DataFrame,
    target: Target | CloudTable,
    key: str | None,
    cluster: Sequence[str] = (),
    kept: Column | None = None,
    *,
    needs_valid_key: bool = True,
    refuse_bad_keys: bool = False,
) -> KeyStats:
    """Overwrite a target with the rows matching `kept`, partitioned by the date in `key` if given.

    The input is scanned twice: once for statistics on the key and cutoff columns, then in full for
    the write, which is validated against them. Stage expensive or nondeterministic inputs first.
    """
    key_stats = collect_key_stats(rows, key, kept, needs_valid_key)
    if refuse_bad_keys and key_stats.n_bad_keys:
        raise TableRejectedError(
            f"{key_stats.n_bad_keys} values of the partition key {key} are no date"
        )
    if kept is not None:
        rows = rows.filter(kept)
    if key:
        rows = convert_key(rows, key)
    target.overwrite(
        rows,
        _build_layout(rows, key, cluster, key_stats),
        expected_rows=key_stats.n_rows,
    )
    return key_stats


def publish_with_quarantine(
    rows: DataFrame,
    target: Target | CloudTable,
    quarantine: Target | CloudTable,
    key: str,
    cluster: Sequence[str] = (),
    kept: Column | None = None,
    *,
    needs_valid_key: bool = False,
) -> KeyStats:
    """Publish like `publish_by_key`, but quarantine rows whose key is set but not a valid date.

    Both writes are validated against the same statistics, so together they contain each row
    matching `kept` exactly once. The quarantine is written first, so a failure between the writes
    loses no rows. The returned `n_rows` counts only the target's rows.
    """
    key_stats = collect_key_stats(rows, key, kept, needs_valid_key)
    valid_df, invalid_df = split_bad_keys(
        rows if kept is None else rows.filter(kept), key
    )
    quarantine.overwrite(invalid_df, expected_rows=key_stats.n_bad_keys)
    n_valid = key_stats.n_rows - key_stats.n_bad_keys
    target.overwrite(
        valid_df, _build_layout(rows, key, cluster, key_stats), expected_rows=n_valid
    )
    return replace(key_stats, n_rows=n_valid)


def publish_by_period(
    rows: DataFrame,
    target: Target,
    timestamp_col: str,
    granularity: str,
    cluster: Sequence[str] = (),
) -> None:
    """Overwrite a target with one partition per UTC hour, day, month or year of a timestamp.

    The timestamp column is unchanged; `partition_start` is added as the partition column.
    """
    period_start = truncate_timestamp(column(timestamp_col), granularity)
    layout = Layout(PARTITION_START, granularity, tuple(cluster))
    target.overwrite(rows.select("*", period_start.alias(PARTITION_START)), layout)


def _build_layout(
    rows: DataFrame, key: str | None, cluster: Sequence[str], key_stats: KeyStats
) -> Layout:
    """Build the target layout, resolving column names against the input schema."""
    partition_field = resolve_column_name(rows, key) if key else None
    cluster_fields = tuple(resolve_column_name(rows, name) for name in cluster)
    return Layout(partition_field, key_stats.granularity, cluster_fields)
