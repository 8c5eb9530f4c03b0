"""Reconcile a target with its source, using the prior invoice snapshot as the target."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs import sql_parts as sql
from tableferry.jobs.tables import (
    read_current_usage,
    read_invoice_snapshots,
    read_tables,
)
from tableferry.operators.frames import union_with_label
from tableferry.operators.keys import convert_key
from tableferry.operators.reconcile import (
    compare_columns,
    compare_rows,
    compare_totals,
    fingerprint_partitions,
    sample_partitions,
)

SAMPLE_SIZE = 20

# Both systems must hash these columns in this order.
FINGERPRINTED_COLUMNS = [
    "invoice_id",
    "account_id",
    "invoice_status",
    "currency_code",
    "amount",
    "base_amount",
    "ctl_last_source_update",
]

_MONTHLY_TOTALS_SELECT = (
    "SELECT month_key, count(*) AS n, sum(amount)::DECIMAL(28,2) AS total"
)
MONTHLY_RECONCILIATION_SQL = f"""
    SELECT coalesce(s.month_key, t.month_key) AS month_key,
        coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
        s.total AS source_amount, t.total AS target_amount,
        CASE WHEN t.n IS NULL THEN 'source_only' WHEN s.n IS NULL THEN 'target_only'
            WHEN s.n = t.n AND s.total IS NOT DISTINCT FROM t.total THEN 'match'
            ELSE 'differs' END AS verdict
    FROM ({_MONTHLY_TOTALS_SELECT} FROM {sql.DATED_INVOICES} GROUP BY month_key) s
    FULL JOIN ({_MONTHLY_TOTALS_SELECT} FROM {sql.DATED_PRIOR_INVOICES} GROUP BY month_key) t
        ON s.month_key IS NOT DISTINCT FROM t.month_key
"""


def reconcile_partition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and total amounts per month. This is the cheapest reconciliation check."""
    return compare_totals(
        *read_invoice_snapshots(spark, data_dir), "month_key", "amount"
    )


MISMATCHED_ROWS_SQL = f"""
    SELECT {sql.PRIOR_COLUMNS}, count(in_source) AS n_source, count(in_target) AS n_target
    FROM (
        SELECT *, 1 AS in_source FROM invoices
        UNION ALL BY NAME SELECT *, 1 AS in_target FROM invoices_prior
    ) GROUP BY ALL HAVING n_source <> n_target
"""


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that are missing, extra or duplicated in the target, without requiring a key."""
    return compare_rows(*read_tables(spark, data_dir, "invoices", "invoices_prior"))


_UNIQUE_ID_FILTER = "QUALIFY count(*) OVER (PARTITION BY invoice_id) = 1"
COLUMN_DIFFERENCES_SQL = sql.union_all(f"""
    SELECT '{column}' AS column_name, count(*) AS n_pairs,
        count(t.{column}) FILTER (s.{column} IS NULL) AS n_source_null,
        count(s.{column}) FILTER (t.{column} IS NULL) AS n_target_null,
        count(*) FILTER (s.{column} <> t.{column}) AS n_unequal,
        min(invoice_id) FILTER (s.{column} IS DISTINCT FROM t.{column}) AS first_invoice_id
    FROM (FROM invoices {_UNIQUE_ID_FILTER}) s JOIN (FROM invoices_prior {_UNIQUE_ID_FILTER}) t USING (invoice_id)
    """ for column in [*FINGERPRINTED_COLUMNS[1:], "month_key"])


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per column in joined rows, to tell conversion errors from missing rows."""
    source_df, target_df = read_tables(spark, data_dir, "invoices", "invoices_prior")
    return compare_columns(source_df, target_df, "invoice_id")


_SERIALIZED_ROW_EXPR = " || ".join(
    f"coalesce(strlen({column}::VARCHAR) || ':' || {column}, 'N')"
    for column in FINGERPRINTED_COLUMNS
)
MONTH_FINGERPRINTS_SQL = sql.union_all(f"""
    SELECT '{table}' AS table_name, month_key, count(*) AS n_rows,
        sum(('0x' || left(md5({_SERIALIZED_ROW_EXPR}), 15))::BIGINT)::DECIMAL(38,0) AS fingerprint
    FROM {sql.with_date_key(table, "month_key")} GROUP BY month_key
    """ for table in ("invoices", "invoices_prior"))


def partition_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum per month so two systems can be compared without transferring rows."""
    current_fingerprints, prior_fingerprints = (
        fingerprint_partitions(df, "month_key", FINGERPRINTED_COLUMNS)
        for df in read_invoice_snapshots(spark, data_dir)
    )
    return union_with_label(
        {"invoices": current_fingerprints, "invoices_prior": prior_fingerprints}
    )


DAILY_USAGE_SAMPLE_SQL = f"""
    SELECT usage_id,
        row_number() OVER (PARTITION BY day_key ORDER BY md5(usage_id::VARCHAR), usage_id)::INT
            AS sample_no,
        {sql.USAGE_VALUE_COLUMNS}, day_key
    FROM {sql.DATED_USAGE} QUALIFY sample_no <= {SAMPLE_SIZE}
"""


def spot_check_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample each day's usage deterministically for manual comparison of source and target."""
    usage = convert_key(read_current_usage(spark, data_dir), "day_key")
    sample = sample_partitions(usage, "day_key", "usage_id", size)
    return sample.select("usage_id", "sample_no", *usage.drop("usage_id").columns)
