"""Incremental jobs that keep the operator's targets in sync after the initial load."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.jobs import sql_parts as sql
from tableferry.jobs.tables import (
    INVOICES_BY_MONTH,
    USAGE_BY_DAY,
    USAGE_CHANGE_LOG,
    read_invoice_snapshots,
    read_table,
    read_tables,
)
from tableferry.jobs.workspace import create_scratch_target
from tableferry.operators.keys import convert_key
from tableferry.operators.offsets import find_offsets, is_kept_by_migration
from tableferry.plans.replica import Replica
from tableferry.plans.upkeep import (
    backfill,
    append_deferred_rows,
    compact,
    refresh_partitions,
    upsert_newer,
)
from tableferry.sinks.manifest import compare_loads
from tableferry.sinks.target import Target

REPLICA_START = datetime(2024, 3, 1, tzinfo=UTC)
BACKFILL_FIRST = date(2023, 10, 1)
BACKFILL_LAST = date(2023, 12, 31)

INVOICES_BY_LOAD_PHASE_SQL = f"""
    SELECT *, if({sql.is_within_cutoff("invoices", "id")}, 'bulk', 'catch_up') AS load_phase
    FROM {sql.DATED_INVOICES}
"""


def _build_catch_up_target(spark: SparkSession, data_dir: str) -> Target:
    invoices, control = read_tables(spark, data_dir, "invoices", "ctl_offsets")
    in_bulk_load = is_kept_by_migration(
        invoices, find_offsets(control, ["invoices"]).get("invoices")
    )
    bulk_df = convert_key(invoices.filter(in_bulk_load), "month_key")
    target = create_scratch_target(spark, "invoices")
    target.overwrite(bulk_df.withColumn("load_phase", F.lit("bulk")), INVOICES_BY_MONTH)
    append_deferred_rows(
        target, invoices.withColumn("load_phase", F.lit("catch_up")), in_bulk_load
    )
    return target


def catch_up_after_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load invoices up to their offset, then append the rest, loading each exactly once."""
    return _build_catch_up_target(spark, data_dir).read()


LOADS_PER_MONTH_SQL = f"""
    SELECT month_key, count(*) AS rows_before, count(*) AS rows_after,
        count(DISTINCT load_phase) AS loads_before, 1::BIGINT AS loads_after
    FROM ({INVOICES_BY_LOAD_PHASE_SQL}) GROUP BY month_key
"""


def compact_appended_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact monthly partitions split across bulk and catch-up loads to restore clustering.

    Returns each month's row and load counts before and after, based on the data files.
    """
    target = _build_catch_up_target(spark, data_dir)
    previous_version = target.current()
    return compare_loads(target, previous_version, compact(target))


_USAGE_AT_START = sql.usage_snapshot(f"committed_at < TIMESTAMPTZ '{REPLICA_START}'")
MERGED_USAGE_SQL = f"""
    SELECT latest.*,
        CASE WHEN held.usage_id IS NULL THEN 'inserted'
            WHEN (held.write_id, held.stmt_id) = (latest.write_id, latest.stmt_id) THEN 'kept'
            ELSE 'updated' END AS row_action
    FROM {sql.with_date_key(sql.usage_snapshot(), "day_key")} latest
    LEFT JOIN {_USAGE_AT_START} held ON held.usage_id = latest.usage_id
"""


def merge_changes_into_target(
    spark: SparkSession, data_dir: str, start: datetime = REPLICA_START
) -> DataFrame:
    """Publish a snapshot of usage just before `start`, then merge later changes month by month.

    Each month is stored as a delta containing only its changes. The deltas are compacted into
    the daily partitions at the end.
    """
    changes = read_table(spark, data_dir, "usage_changes")
    is_before_start = USAGE_CHANGE_LOG.committed_by(start - datetime.resolution)
    replica = Replica(
        create_scratch_target(spark, "usage"), USAGE_CHANGE_LOG, USAGE_BY_DAY
    )
    initial_version = replica.merge(changes.filter(is_before_start))
    replica.merge_by_month(changes.filter(~is_before_start))
    replica.compact()
    return replica.actions_since(initial_version)


UPSERTED_INVOICES_SQL = f"""
    WITH incoming AS (
        SELECT DISTINCT {sql.PRIOR_COLUMNS} FROM invoices
        WHERE coalesce(
            ctl_last_source_update > (SELECT max(ctl_last_source_update) FROM invoices_prior),
            ctl_last_source_update IS NOT NULL)
        QUALIFY rank() OVER (PARTITION BY invoice_id ORDER BY ctl_last_source_update DESC) = 1
    )
    SELECT *, 'kept' AS row_action FROM invoices_prior ANTI JOIN incoming USING (invoice_id)
    UNION ALL
    SELECT *, if(invoice_id IN (SELECT invoice_id FROM invoices_prior), 'updated', 'inserted')
    FROM incoming
"""


def upsert_newer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the prior invoice snapshot by upserting only the rows from later loads."""
    current_df, prior_df = read_tables(spark, data_dir, "invoices", "invoices_prior")
    target = create_scratch_target(spark, "invoices")
    target.overwrite(prior_df)
    return upsert_newer(target, current_df, "invoice_id")


REFRESH_ACTIONS_SQL = f"""
    WITH copies AS (
        SELECT {sql.PRIOR_COLUMNS}, count(held) AS before, count(*) - count(held) AS after
        FROM (
            SELECT *, true AS held FROM {sql.DATED_PRIOR_INVOICES}
            UNION ALL BY NAME SELECT * FROM {sql.DATED_INVOICES}
        ) GROUP BY ALL
    )
    SELECT month_key,
        CASE WHEN sum(before) = 0 THEN 'added' WHEN sum(after) = 0 THEN 'dropped'
            WHEN bool_and(before = after) THEN 'kept' ELSE 'replaced' END AS refresh_action,
        sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after
    FROM copies GROUP BY month_key
"""


def refresh_changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite only the monthly invoice partitions that changed, and report the action per month.

    Unlike an upsert, this also detects deletes and updates that did not get a new load ID.
    """
    current_df, prior_df = read_invoice_snapshots(spark, data_dir)
    target = create_scratch_target(spark, "invoices")
    target.overwrite(prior_df, INVOICES_BY_MONTH)
    return refresh_partitions(target, current_df)


_IN_BACKFILL = f"(month_key BETWEEN DATE '{BACKFILL_FIRST}' AND DATE '{BACKFILL_LAST}')"
BACKFILLED_INVOICES_SQL = f"""
    SELECT * FROM {sql.DATED_PRIOR_INVOICES} WHERE {_IN_BACKFILL} IS NOT TRUE
    UNION ALL BY NAME
    SELECT {sql.PRIOR_COLUMNS} FROM {sql.DATED_INVOICES} WHERE {_IN_BACKFILL}
"""


def backfill_partition_range(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
) -> DataFrame:
    """Backfill only months `first` to `last` of the prior invoices from the current snapshot."""
    current_df, prior_df = read_invoice_snapshots(spark, data_dir)
    target = create_scratch_target(spark, "invoices")
    target.overwrite(prior_df, INVOICES_BY_MONTH)
    return target.read(backfill(target, current_df, first, last))
