"""Streaming jobs that process the currently available files and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs import sql_parts as sql
from tableferry.jobs.tables import (
    INVOICES_BY_MONTH,
    USAGE_BY_DAY,
    USAGE_CHANGE_LOG,
    stream_table,
)
from tableferry.jobs.workspace import create_scratch_dataset, create_scratch_target
from tableferry.plans.replica import Replica
from tableferry.storage import scratch_folder
from tableferry.streaming.monitor import RunMonitor
from tableferry.streaming.replication import append_stream, replicate
from tableferry.streaming.totals import ChangeTotals


def _create_checkpoint_dir(spark: SparkSession) -> str:
    return scratch_folder(spark, "checkpoint").path


REPLICATED_USAGE_SQL = (
    f"SELECT * FROM {sql.with_date_key(sql.usage_snapshot(), 'day_key')}"
)


def stream_replicate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate incoming usage changes to a target partitioned by day, until cutover."""
    replica = Replica(
        create_scratch_target(spark, "usage"), USAGE_CHANGE_LOG, USAGE_BY_DAY
    )
    changes_df = stream_table(spark, data_dir, "usage_changes")
    replicate(changes_df, replica, _create_checkpoint_dir(spark)).awaitTermination()
    return replica.target.read()


LANDED_INVOICES_SQL = f"SELECT * FROM {sql.DATED_INVOICES}"


def stream_append_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming invoices exactly once to a target partitioned by month."""
    target = create_scratch_target(spark, "invoices")
    invoices_df = stream_table(spark, data_dir, "invoices")
    append_stream(
        invoices_df, target, INVOICES_BY_MONTH, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return target.read()


DAILY_CHANGE_TOTALS_SQL = f"""
    SELECT {sql.to_utc("committed_at")}::DATE AS commit_day, op, count(*) AS n_changes,
        sum(charge)::DECIMAL(28,4) AS total_charge, max(write_id) AS max_write_id
    FROM (SELECT DISTINCT * FROM usage_changes) GROUP BY ALL
"""


def stream_change_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily control totals of usage changes to reconcile an ongoing replication."""
    aggregator = ChangeTotals(
        create_scratch_dataset(spark, "change_totals"), USAGE_CHANGE_LOG, "charge"
    )
    changes_df = stream_table(spark, data_dir, "usage_changes")
    aggregator.start(changes_df, _create_checkpoint_dir(spark)).awaitTermination()
    return aggregator.totals()


RUN_STATUS_SQL = f"""
    SELECT run_id, count(*) FILTER (state = 'success') AS n_success,
        count(*) FILTER (state = 'Failed') AS n_failed,
        count(*) FILTER (state = 'running') AS n_running,
        CASE WHEN n_failed > 0 THEN 'failed' WHEN n_running > 0 THEN 'running'
            ELSE 'success' END AS run_status,
        max(last_at) AS last_event_at
    FROM (
        SELECT run_id, arg_max(word, line_no) AS state, max(logged_at) AS last_at
        FROM {sql.EVENTS} GROUP BY run_id, table_name
    ) GROUP BY run_id
"""


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the progress logs and keep each run's status up to date."""
    monitor = RunMonitor(create_scratch_dataset(spark, "monitor"))
    logs_df = stream_table(spark, data_dir, "run_lines")
    monitor.start(logs_df, _create_checkpoint_dir(spark)).awaitTermination()
    return monitor.status()
