"""Incrementally update a published target without a full reload.

Each function publishes at most one version and is idempotent: rerunning it changes no rows.
"""

from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from tableferry.errors import RowCountMismatchError
from tableferry.functions.columns import column, columns, resolve_column_name
from tableferry.functions.instants import utc_date
from tableferry.operators.keys import convert_key
from tableferry.operators.offsets import CUTOFF_COLUMN
from tableferry.operators.reconcile import compare_partitions
from tableferry.operators.skew import lookup_join
from tableferry.sinks.layout import Partition, partition_in
from tableferry.sinks.release import Release
from tableferry.sinks.target import Target
from tableferry.sinks.versions import IdempotencyKey, Version
from tableferry.storage import materialize_result

# An overwrite clears all idempotency keys, so deferred rows are appended once per bulk load.
_CATCH_UP_RECEIPT = IdempotencyKey("catch_up", 1)


def append_deferred_rows(
    target: Target, source_df: DataFrame, bulk_filter: Column
) -> Version:
    """Append the source rows that `bulk_filter` excluded from the bulk load.

    This includes rows where the filter evaluates to null, which no later offset would pick up.
    """
    base = target.current()
    deferred_df = source_df.filter(~bulk_filter | bulk_filter.isNull())
    if partition_key := base.layout.partition_field:
        deferred_df = convert_key(deferred_df, partition_key)
    return target.append(deferred_df, receipt=_CATCH_UP_RECEIPT, base=base)


def append_new_ids(
    target: Target,
    incoming_df: DataFrame,
    key: str,
    required_cols: list[str] | None = None,
) -> Version:
    """Append rows whose `key` is not in the target, adding and relaxing schema fields as needed."""
    base = target.current()
    existing_keys_df = target.read(base).select(column(key)).distinct()
    return target.append(
        lookup_join(incoming_df, existing_keys_df, [key], "anti"),
        required_cols,
        base=base,
    )


def upsert_newer(
    target: Target, source_df: DataFrame, key: str, cutoff_col: str = CUTOFF_COLUMN
) -> DataFrame:
    """Upsert the source rows that are newer than the target's high watermark.

    For each changed key, the distinct rows with the highest `cutoff_col` value replace all existing
    rows. Returns the target's rows with `row_action`: inserted, updated or kept.
    """
    base = target.current()
    target_df = target.read(base)
    cutoff_col = resolve_column_name(target_df, cutoff_col)
    is_newer = _above_high_watermark(target_df, cutoff_col)
    incoming_df = source_df.select(columns(target_df.columns)).filter(is_newer)
    changed_keys_df = incoming_df.groupBy(column(key)).agg(
        F.max(column(cutoff_col)).alias(cutoff_col)
    )
    changed_keys_df = materialize_result(changed_keys_df, "changed_ids")
    upserts_df = lookup_join(incoming_df, changed_keys_df, [key, cutoff_col], "semi")
    outdated_df = lookup_join(target_df, changed_keys_df, [key], "semi")

    published_version = base
    if affected_partitions := base.layout.partitions_of(
        upserts_df.unionByName(outdated_df)
    ):
        unchanged_df = lookup_join(
            base.layout.rows_in(target_df, affected_partitions),
            changed_keys_df,
            [key],
            "anti",
        )
        merged_df = unchanged_df.unionByName(upserts_df.distinct())
        published_version = target.replace_partitions(
            merged_df, affected_partitions, base=base
        )

    updated_keys_df = outdated_df.select(
        column(key), F.lit("updated").alias("row_action")
    ).distinct()
    return lookup_join(
        target.read(published_version), updated_keys_df, [key], "left"
    ).withColumn(
        "row_action",
        F.coalesce("row_action", F.when(is_newer, "inserted").otherwise("kept")),
    )


def refresh_partitions(target: Target, source_df: DataFrame) -> DataFrame:
    """Sync a target with its source by rewriting only the partitions that differ.

    The partition key of `source_df` must already be converted. Returns each partition's
    `refresh_action` (added, dropped, replaced or kept) with `rows_before` and `rows_after`.
    """
    base = target.current()
    target_df = target.read(base)
    partition_key = _partition_field(base)
    source_df = source_df.select(columns(target_df.columns))
    action = (
        F.when(F.col("target_rows") == 0, "added")
        .when(F.col("source_rows") == 0, "dropped")
        .when(F.col("is_equal"), "kept")
        .otherwise("replaced")
    )
    plan_df = compare_partitions(source_df, target_df, [partition_key]).select(
        column(partition_key),
        action.alias("refresh_action"),
        F.col("target_rows").alias("rows_before"),
        F.col("source_rows").alias("rows_after"),
    )
    plan_df = materialize_result(plan_df, "refresh_plan")
    if stale_partitions := base.layout.partitions_of(
        plan_df.filter(F.col("refresh_action") != "kept")
    ):
        target.replace_partitions(
            base.layout.rows_in(source_df, stale_partitions),
            stale_partitions,
            base=base,
        )
    return plan_df


def backfill(
    target: Target, source_df: DataFrame, start_date: date, end_date: date
) -> Version:
    """Reload the partitions from `start_date` to `end_date`, inclusive.

    The partition key of `source_df` must already be converted. Partitions in the range that are
    missing from the source are dropped.
    """
    if end_date < start_date:
        raise ValueError(f"the range from {start_date} to {end_date} is empty")
    base = target.current()
    partition_key = _partition_field(base)
    if not isinstance(base.schema[partition_key].dataType, DateType):
        raise ValueError(f"the target's partition field {partition_key} is not a date")
    backfill_df = source_df.filter(
        column(partition_key).between(start_date.isoformat(), end_date.isoformat())
    )
    backfill_df = backfill_df.select(columns(base.schema.names))
    return target.replace_partitions(
        backfill_df, _DateRange(start_date, end_date), base=base
    )


def reprocess_quarantine(
    target: Target, quarantine: Target, timestamp_col: str
) -> Version:
    """Move quarantined rows to the target, using the UTC date of `timestamp_col` as partition key.

    Rows with a null timestamp stay quarantined with their raw keys. Both tables are updated in one
    atomic release, and only if their combined row count is unchanged, so an interruption cannot
    lose or duplicate rows.
    """
    base = target.current()
    quarantine_base = quarantine.current()
    quarantined_df = quarantine.read(quarantine_base)
    timestamp = column(timestamp_col)
    *_, reason_col = quarantined_df.columns
    repaired_df = quarantined_df.filter(timestamp.isNotNull()).drop(reason_col)
    if repaired_df.isEmpty():
        return base
    repaired_df = repaired_df.withColumn(_partition_field(base), utc_date(timestamp))
    with Release(target.folder) as release:
        target_version = release.hold(target).append(repaired_df, base=base)
        unrepaired_df = quarantined_df.filter(timestamp.isNull())
        quarantine_version = release.hold(quarantine).replace_partitions(
            unrepaired_df, {None}, base=quarantine_base
        )
        n_after = (
            target.read_added(target_version).count()
            + quarantine.read(quarantine_version).count()
        )
        if n_after != (n_before := quarantined_df.count()):
            raise RowCountMismatchError(
                f"{n_before} quarantined rows would become {n_after}"
            )
    return target.version(target_version.number)


def compact(target: Target, max_loads: int = 1) -> Version:
    """Compact each partition fragmented across more than `max_loads` loads into a single load.

    Every append adds small files and degrades clustering. Rows, tombstones and idempotency keys
    are preserved, so a stream can continue after compaction.
    """
    base = target.current()
    load_counts = Counter(map(partition_in, base.folders))
    fragmented = {
        partition for partition, count in load_counts.items() if count > max_loads
    }
    if not fragmented:
        return base
    return target.replace_partitions(
        target.read_stored(base, fragmented), fragmented, base=base
    )


@dataclass(frozen=True)
class _DateRange:
    first: date
    last: date

    def __contains__(self, partition: Partition) -> bool:
        return (
            partition is not None
            and self.first <= date.fromisoformat(partition) <= self.last
        )


def _partition_field(version: Version) -> str:
    if version.layout.partition_field is None:
        raise ValueError("the target is not partitioned")
    return version.layout.partition_field


def _above_high_watermark(target_df: DataFrame, cutoff_col: str) -> Column:
    """Return a filter for rows whose `cutoff_col` exceeds the maximum in `target_df`."""
    value = column(cutoff_col)
    # Collect timestamps as epoch microseconds; Python would convert them to the local time zone.
    is_timestamp = isinstance(target_df.schema[cutoff_col].dataType, TimestampType)
    (watermark,) = target_df.agg(
        F.max(F.unix_micros(value) if is_timestamp else value)
    ).first()
    if watermark is None:
        return value.isNotNull()
    return value > (
        F.timestamp_micros(F.lit(watermark)) if is_timestamp else F.lit(watermark)
    )
