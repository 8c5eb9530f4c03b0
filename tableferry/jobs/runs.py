"""Analyze the progress logs of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs import sql_parts as sql
from tableferry.jobs.tables import read_table, read_tables
from tableferry.operators import progress
from tableferry.operators.durations import (
    fit_durations,
    predict_durations,
    compute_attempt_durations,
)
from tableferry.operators.inventory import list_migratable_tables

ATTEMPT_OUTCOMES_SQL = f"""
    SELECT run_id, schema_id, table_name, if(word = 'running', 'stopped', lower(word)) AS status,
        min(logged_at) FILTER (word = 'running') OVER attempt AS started_at,
        if(word = 'running', NULL, (epoch_us(logged_at) - epoch_us(started_at)) / 1e6)
            AS elapsed_seconds,
        if(word = 'Failed', message, NULL) AS error_text
    FROM {sql.EVENTS}
    WINDOW attempt AS (PARTITION BY run_id, schema_id, table_name)
    QUALIFY line_no = max(line_no) OVER attempt
"""


def run_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse progress logs into the status, duration and error of each table attempt."""
    return progress.summarize_attempts(read_table(spark, data_dir, "run_lines"))


UNFINISHED_TABLES_SQL = f"""
    SELECT table_id, schema_name, table_name,
        CASE word WHEN 'Failed' THEN 'failed' WHEN 'running' THEN 'stopped'
            ELSE 'never_run' END AS reason,
        coalesce(n_failures, 0) AS n_failures, logged_at AS last_event_at
    FROM {sql.LISTED_TABLES} LEFT JOIN {sql.LATEST_EVENTS} USING (schema_id, table_name)
    WHERE word IS DISTINCT FROM 'success'
"""


def pending_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that still need a run: failed, interrupted or never attempted."""
    tables_df, schemas_df, logs_df = read_tables(
        spark, data_dir, "sys_tables", "sys_schemas", "run_lines"
    )
    return progress.find_pending_tables(
        list_migratable_tables(tables_df, schemas_df), logs_df
    ).select(
        "table_id", "schema_name", "table_name", "reason", "n_failures", "last_event_at"
    )


STATES_PER_SCHEMA_SQL = f"""
    SELECT schema_id, schema_name, count(*) FILTER (word = 'success') AS n_done,
        count(*) FILTER (word = 'Failed') AS n_failed,
        count(*) FILTER (word = 'running') AS n_stopped, count(*) - count(word) AS n_never_run,
        sum(if(word = 'success' AND stat_bytes > 0, stat_bytes, 0))::DECIMAL(38,0) AS done_bytes,
        (sum(if(stat_bytes > 0, stat_bytes, 0)) - done_bytes)::DECIMAL(38,0) AS open_bytes
    FROM {sql.LISTED_TABLES} LEFT JOIN {sql.LATEST_EVENTS} USING (schema_id, table_name)
    GROUP BY schema_id, schema_name
"""


def schema_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report migration progress per schema, in tables and bytes, to assess cutover readiness."""
    tables_df, schemas_df, logs_df = read_tables(
        spark, data_dir, "sys_tables", "sys_schemas", "run_lines"
    )
    return progress.progress_by_schema(
        list_migratable_tables(tables_df, schemas_df), logs_df
    )


FAILURES_BY_CAUSE_SQL = f"""
    SELECT
        regexp_replace(
            replace(split_part(coalesce(message, ''), chr(10), 1), table_name, '<table>'),
            '[0-9]+', '#', 'g'
        ) AS cause,
        count(*) AS n_failures, count(DISTINCT (schema_id, table_name)) AS n_tables,
        min(logged_at) AS first_at, max(logged_at) AS last_at
    FROM {sql.EVENTS} WHERE word = 'Failed' GROUP BY cause
"""


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures across all runs by cause, to show which fix would unblock the most tables."""
    return progress.group_failures(read_table(spark, data_dir, "run_lines"))


PREDICTED_DURATIONS_SQL = f"""
    WITH sized AS (
        FROM sys_tables JOIN sys_schemas USING (schema_id) WHERE stat_bytes > 0
    ), attempts AS (
        SELECT schema_id, table_name,
            sum(if(word = 'success', 1, -1) * epoch_us(logged_at)) / 1e6 AS seconds
        FROM {sql.EVENTS} WHERE word <> 'Failed' GROUP BY run_id, schema_id, table_name
        HAVING count(*) = 2 AND count(DISTINCT word) = 2 AND seconds > 0
    ), model AS (
        SELECT source_kind, count(*) AS n, count(DISTINCT stat_bytes) > 1 AS is_fitted,
            regr_slope(ln(seconds), ln(stat_bytes)) AS slope,
            regr_intercept(ln(seconds), ln(stat_bytes)) AS intercept
        FROM sized JOIN attempts USING (schema_id, table_name) GROUP BY source_kind
    )
    SELECT table_id, source_kind,
        if(is_fitted, exp(intercept + slope * ln(stat_bytes)), NULL) AS predicted_seconds,
        coalesce(n, 0) AS n_examples
    FROM sized LEFT JOIN model USING (source_kind)
"""


def learn_table_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each table's copy duration from its size, fitting one model per source kind."""
    sys_tables_df, schemas_df, logs_df = read_tables(
        spark, data_dir, "sys_tables", "sys_schemas", "run_lines"
    )
    tables_df = sys_tables_df.join(schemas_df, "schema_id")
    return predict_durations(
        tables_df, fit_durations(tables_df, compute_attempt_durations(logs_df))
    ).select("table_id", "source_kind", "predicted_seconds", "n_examples")
