"""Profile the operator's tables to choose constraints, clustering, extract ranges and storage."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs import sql_parts as sql
from tableferry.jobs.tables import (
    INVOICES_BY_MONTH,
    USAGE_BY_DAY,
    WAREHOUSE_LAYOUTS,
    read_table,
)
from tableferry.operators.frames import literal_frame, union_with_label
from tableferry.operators.profiles import profile_columns, find_duplicate_ids
from tableferry.operators.sketches import (
    estimate_cardinality,
    estimate_hot_values,
    estimate_split_bounds,
)
from tableferry.parallel import parallel_map
from tableferry.plans.sizing import estimate_size
from tableferry.sinks.layout import UNPARTITIONED, Layout

PROFILED_TABLES = ["accounts", "invoices", "payments", "tickets"]
UNENFORCED_PRIMARY_KEYS = {
    "invoices": "invoice_id",
    "tickets": "ticket_id",
    "permits": "permit_id",
    "payments": "payment_id",
}
CLUSTER_CANDIDATES = [
    "usage_id",
    "account_id",
    "service_code",
    "cell_code",
    "used_at",
    "day_key",
]
TARGET_LAYOUTS = {
    "usage_changes": USAGE_BY_DAY,
    "invoices": INVOICES_BY_MONTH,
    "tickets": Layout("period_key", "DAY"),
    "permits": Layout("issue_year", "YEAR", ("account_id",)),
    "accounts": Layout(cluster_fields=("account_id",)),
    "payments": UNPARTITIONED,
}

_COLUMN_STATS_EXPR = r"""{
    'is_text': typeof(any_value(COLUMNS('.*'))) = 'VARCHAR',
    'n_rows': count(*),
    'n_values': count(COLUMNS('.*')),
    'n_distinct': count(DISTINCT COLUMNS('.*')),
    'n_empty': count(if(COLUMNS('.*')::VARCHAR = '', 1, NULL)),
    'n_padded': count(if(regexp_matches(COLUMNS('.*')::VARCHAR, '^ | $'), 1, NULL)),
    'max_bytes': max(strlen(COLUMNS('.*')::VARCHAR))
} AS "\0" """
COLUMN_STATS_SQL = sql.union_all(f"""
    SELECT '{table}' AS table_name, column_name, m.n_rows, m.n_rows - m.n_values AS n_null,
        m.n_distinct, if(m.is_text, m.n_empty, NULL) AS n_empty,
        if(m.is_text, m.n_padded, NULL) AS n_padded, if(m.is_text, m.max_bytes, NULL) AS max_bytes
    FROM (SELECT {_COLUMN_STATS_EXPR} FROM {table}) UNPIVOT (m FOR column_name IN (COLUMNS(*)))
    """ for table in PROFILED_TABLES)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact column statistics, to set constraints and as a baseline for reconciliation."""
    return union_with_label(
        {
            table: profile_columns(read_table(spark, data_dir, table))
            for table in PROFILED_TABLES
        }
    )


DUPLICATE_IDS_SQL = sql.union_all(f"""
    SELECT '{table}' AS table_name, {key} AS row_id, count(*) AS n_rows,
        count(DISTINCT whole_row) AS n_variants
    FROM {table} whole_row GROUP BY {key} HAVING n_rows > 1
    """ for table, key in UNENFORCED_PRIMARY_KEYS.items())


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs and whether their rows conflict, before using them as merge keys."""
    return union_with_label(
        {
            table: find_duplicate_ids(read_table(spark, data_dir, table), key)
            for table, key in UNENFORCED_PRIMARY_KEYS.items()
        }
    )


def approx_cluster_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the usage table's candidate clustering columns."""
    return estimate_cardinality(
        read_table(spark, data_dir, "usage_changes"), CLUSTER_CANDIDATES
    )


def approx_split_bounds(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Estimate the account ID bounds that split payments evenly for a parallel extract."""
    return estimate_split_bounds(
        read_table(spark, data_dir, "payments"), "account_id", ranges
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot account IDs in the usage table that would skew an extract or a clustered write."""
    return estimate_hot_values(
        read_table(spark, data_dir, "usage_changes"), "account_id", share
    )


def estimate_target_size(
    spark: SparkSession, data_dir: str, share: float = 0.05
) -> DataFrame:
    """Estimate each table's staging and target size in bytes from a sample, to plan storage."""

    def estimate_table_size(table: str) -> tuple:
        df = read_table(spark, data_dir, table)
        change_log = WAREHOUSE_LAYOUTS[table].change_log
        return table, *estimate_size(df, TARGET_LAYOUTS[table], change_log, share)

    return literal_frame(
        spark,
        parallel_map(spark, estimate_table_size, TARGET_LAYOUTS, len(TARGET_LAYOUTS)),
        "table_name string, est_rows long, sample_rows long, stage_bytes long, target_bytes long",
    )
