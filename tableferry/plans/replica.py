"""Replicate a transactional table by merging batches of CDC records into a target."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import LoadRejectedError
from tableferry.functions.columns import (
    column,
    columns,
    find_column_name,
    quoted,
    make_unique_column_name,
)
from tableferry.functions.instants import truncate_timestamp, utc_date, utc_midnight
from tableferry.operators.keys import convert_key
from tableferry.operators.snapshots import ChangeLog, get_latest_changes
from tableferry.sinks.deltas import RowVersions
from tableferry.sinks.layout import Layout
from tableferry.sinks.target import Target
from tableferry.sinks.versions import IdempotencyKey, Version


class Replica:
    """Maintains the latest change per key in a merge-on-read target.

    Rows are versioned, and deletes are stored as tombstones hidden from readers. This makes
    duplicate, late and out-of-order changes safe: an older change never overwrites a newer one or
    restores a deleted row. Each batch is stored as a small delta and merged on read until
    `compact` merges it into the base partitions.
    """

    def __init__(self, target: Target, change_log: ChangeLog, layout: Layout):
        self.target = target
        self.log = change_log
        self.layout = layout

    def merge(
        self, changes_df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> Version:
        """Atomically apply a batch of changes whose partition keys are not yet converted.

        The batch is read once and written once. No existing rows are read or rewritten.
        """
        base = self.target.current()
        if base.has_taken(idempotency_key):
            return base
        row_versions = self._row_versions(base, changes_df)
        incoming_df = get_latest_changes(changes_df, self.log)
        if self.layout.partition_field:
            incoming_df = convert_key(incoming_df, self.layout.partition_field)
        incoming_df = incoming_df.withColumn(
            row_versions.tombstone, self.log.is_delete()
        )
        incoming_df = incoming_df.drop(self.log.operation, self.log.committed_at)
        if not base.is_published:
            return self.target.overwrite(
                incoming_df,
                self.layout,
                receipt=idempotency_key,
                row_versions=row_versions,
            )
        if not base.loads:
            return self.target.append(incoming_df, receipt=idempotency_key, base=base)
        return self.target.add_delta(incoming_df, idempotency_key, base)

    def merge_by_month(self, changes_df: DataFrame) -> None:
        """Apply a backlog of changes in one batch per UTC commit month.

        A month is skipped if the same set of changes was already applied. An interrupted run thus
        resumes at the first unfinished month, and a month with new changes is reapplied.
        """
        committed_at = column(self.log.committed_at)
        month_start = F.col("start")
        month_end = utc_midnight(F.add_months(utc_date(month_start), 1))
        checksum = F.sum(F.xxhash64(*columns(self.log.identity)).cast("decimal(28, 0)"))
        months_df = (
            changes_df.groupBy(truncate_timestamp(committed_at, "MONTH").alias("start"))
            .agg(F.concat_ws(":", F.count("*"), checksum).alias("content"))
            .select(F.unix_seconds(month_start), F.unix_seconds(month_end), "content")
        )
        for start_seconds, end_seconds, fingerprint in sorted(months_df.collect()):
            batch_df = changes_df.filter(
                (committed_at >= F.timestamp_seconds(F.lit(start_seconds)))
                & (committed_at < F.timestamp_seconds(F.lit(end_seconds)))
            )
            self.merge(
                batch_df, IdempotencyKey(f"month {start_seconds} with {fingerprint}", 0)
            )

    def compact(self, max_deltas: int = 0) -> Version:
        """Merge the deltas into the base partitions if there are more than `max_deltas`.

        Only partitions containing the old or new version of a changed row are rewritten.
        """
        base = self.target.current()
        if len(base.deltas) <= max_deltas:
            return base
        deltas_df = self.target.read_deltas(base).alias("new")
        join_condition = [
            F.expr(f"old.{key} <=> new.{key}") for key in map(quoted, self.log.keys)
        ]
        matched_df = (
            self.target.read_stored(base)
            .alias("old")
            .join(deltas_df, join_condition, "semi")
        )
        affected_partitions = base.layout.partitions_of(
            deltas_df.unionByName(matched_df)
        )
        merged_df = get_latest_changes(
            self.target.read_stored(base, affected_partitions).unionByName(deltas_df),
            self.log,
        )
        return self.target.replace_partitions(
            merged_df, affected_partitions, base=replace(base, deltas=())
        )

    def actions_since(self, baseline: Version) -> DataFrame:
        """Return the active rows with `row_action`: inserted, updated or kept since `baseline`."""
        keys = list(self.log.keys)
        version = self.log.version()
        current_df = self.target.read()
        old_version_col = make_unique_column_name(current_df.columns, "_before")
        baseline_df = self.target.read(baseline).select(
            *columns(keys), version.alias(old_version_col)
        )
        action = F.when(F.col(old_version_col).isNull(), "inserted").when(
            F.col(old_version_col) == version, "kept"
        )
        joined_df = current_df.join(baseline_df, keys, "left")
        return joined_df.withColumn("row_action", action.otherwise("updated")).drop(
            old_version_col
        )

    def _row_versions(self, base: Version, changes_df: DataFrame) -> RowVersions:
        if not base.is_published:
            version_cols = (self.log.write, self.log.statement)
            return RowVersions(
                self.log.keys,
                version_cols,
                make_unique_column_name(changes_df.columns, "_deleted"),
            )
        if base.row_versions is None:
            raise LoadRejectedError(
                f"{self.target.folder.path} was not published as a replica"
            )
        if conflicting_col := find_column_name(
            changes_df.columns, base.row_versions.tombstone
        ):
            raise LoadRejectedError(
                f"the new field {conflicting_col} has the name of the replica's tombstones"
            )
        return base.row_versions
