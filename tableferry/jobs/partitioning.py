"""Analyze the operator's partition keys and partitions before they are written."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.instants import GRANULARITIES
from tableferry.jobs import sql_parts as sql
from tableferry.jobs.tables import USAGE_CHANGE_LOG, read_current_usage, read_table
from tableferry.operators.frames import union_with_label
from tableferry.operators.keys import convert_key, find_mispartitioned_rows, profile_key
from tableferry.operators.partitions import (
    compare_granularities,
    find_gaps,
    measure_lag,
    measure_skew,
)

PARTITION_KEYS = {
    "usage_changes": "day_key",
    "invoices": "month_key",
    "tickets": "period_key",
    "permits": "issue_year",
    "payments": "pay_method",
}
LOAD_FREQUENCIES = {"usage_changes": "DAY", "invoices": "MONTH", "permits": "YEAR"}

KEY_FORMATS_SQL = sql.union_all(f"""
    SELECT '{table}' AS table_name,
        CASE WHEN k IS NULL THEN 'NULL' WHEN regexp_full_match(k, '[0-9]{{8}}') THEN 'DAY'
            WHEN regexp_full_match(k, '[0-9]{{6}}') THEN 'MONTH'
            WHEN regexp_full_match(k, '[0-9]{{4}}') THEN 'YEAR' ELSE 'INVALID' END AS key_format,
        count(*) AS n_rows, count(k) - count({sql.parse_date_key("k")}) AS n_bad,
        min(k) AS min_key, max(k) AS max_key
    FROM (SELECT {key}::VARCHAR AS k FROM {table}) GROUP BY key_format
    """ for table, key in PARTITION_KEYS.items())


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's partition key formats over all rows, as formats can vary by row."""
    return union_with_label(
        {
            table: profile_key(read_table(spark, data_dir, table), key)
            for table, key in PARTITION_KEYS.items()
        }
    )


DATED_TICKETS_SQL = f"SELECT * FROM {sql.with_date_key('tickets', 'period_key')}"


def convert_mixed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ticket partition key, which mixes year, month and day formats, to a date."""
    return convert_key(read_table(spark, data_dir, "tickets"), "period_key")


MISSING_PERIODS_SQL = sql.union_all(f"""
    SELECT '{table}' AS table_name,
        (lag(period) OVER (ORDER BY period) + INTERVAL 1 {unit})::DATE AS first_missing,
        (period - INTERVAL 1 {unit})::DATE AS last_missing,
        date_diff('{unit}', first_missing, period) AS n_periods
    FROM (SELECT DISTINCT date_trunc('{unit}', {sql.parse_date_key(PARTITION_KEYS[table])}) AS period FROM {table})
    QUALIFY n_periods > 0
    """ for table, unit in LOAD_FREQUENCIES.items())


def partition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in daily, monthly and yearly partitions, which suggest missing loads."""
    return union_with_label(
        {
            table: find_gaps(
                read_table(spark, data_dir, table), PARTITION_KEYS[table], granularity
            )
            for table, granularity in LOAD_FREQUENCIES.items()
        }
    )


MISPARTITIONED_TICKETS_SQL = f"""
    SELECT ticket_id, period_key, opened_at,
        CASE WHEN period_key IS NULL THEN 'no_key'
            WHEN {sql.parse_date_key("period_key")} IS NULL THEN 'bad_key'
            WHEN NOT starts_with(strftime({sql.to_utc("opened_at")}, '%Y%m%d'), period_key)
                THEN 'wrong_period' END AS problem,
        {sql.to_utc("opened_at")}::DATE AS proper_date
    FROM tickets WHERE opened_at IS NOT NULL AND problem IS NOT NULL
"""


def misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that partition pruning by date would miss, along with their correct dates."""
    tickets = read_table(spark, data_dir, "tickets").select(
        "ticket_id", "period_key", "opened_at"
    )
    return find_mispartitioned_rows(tickets, "period_key", "opened_at")


PARTITION_SIZES_SQL = sql.union_all(f"""
    SELECT '{unit}' AS granularity, count(*) AS n_partitions, min(n) AS min_rows,
        list(n ORDER BY n)[(count(*) + 1) // 2] AS median_rows, max(n) AS max_rows,
        (SELECT count(*) FROM {sql.CURRENT_USAGE} WHERE used_at IS NULL) AS n_undated
    FROM (
        SELECT count(*) AS n FROM {sql.CURRENT_USAGE} WHERE used_at IS NOT NULL
        GROUP BY date_trunc('{unit}', {sql.to_utc("used_at")})
    )
    """ for unit in GRANULARITIES)


def granularity_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usage partition counts and sizes at hourly, daily, monthly and yearly granularity."""
    return compare_granularities(read_current_usage(spark, data_dir), "used_at")


DAY_SKEW_SQL = f"""
    WITH days AS (
        SELECT day_key, sum(n)::BIGINT AS n_rows,
            any_value(account_id ORDER BY n DESC, account_id) AS top_account_id,
            max(if(account_id IS NULL, 0, n)) AS top_account_rows
        FROM (SELECT day_key, account_id, count(*) AS n FROM {sql.DATED_USAGE} GROUP BY ALL)
        GROUP BY day_key
    )
    SELECT day_key, n_rows, n_rows / (SELECT median(n_rows) FROM days) AS ratio_to_median,
        top_account_id, top_account_rows
    FROM days
"""


def partition_size_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size skew across daily usage partitions and the account with the most rows in each."""
    usage = convert_key(read_current_usage(spark, data_dir), "day_key")
    return measure_skew(usage, "day_key", "account_id").withColumnsRenamed(
        {"top_value": "top_account_id", "top_rows": "top_account_rows"}
    )


CHANGE_LAGS_SQL = f"""
    SELECT ({sql.to_utc("committed_at")}::DATE - day_key)::INT AS lag_days, count(*) AS n_changes,
        sum(n_changes) OVER (ORDER BY lag_days) / sum(n_changes) OVER () AS covered_share
    FROM {sql.with_date_key("(SELECT DISTINCT * FROM usage_changes)", "day_key")}
    WHERE day_key IS NOT NULL GROUP BY lag_days
"""


def late_change_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag of late-arriving usage changes, to size the refresh lookback window."""
    return measure_lag(
        read_table(spark, data_dir, "usage_changes"), USAGE_CHANGE_LOG, "day_key"
    )
