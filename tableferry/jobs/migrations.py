"""Migrate the operator's warehouse tables end to end."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import MigrationFailed, TableRejectedError
from tableferry.jobs import sql_parts as sql
from tableferry.jobs.tables import WAREHOUSE_LAYOUTS
from tableferry.jobs.workspace import (
    attached_warehouse,
    get_control_table,
    create_scratch_settings,
)
from tableferry.operators.frames import empty_frame
from tableferry.operators.keys import convert_key
from tableferry.plans.migration import WarehouseMigration
from tableferry.plans.verification import compare_tables
from tableferry.settings import TableOptions
from tableferry.sinks.layout import UNPARTITIONED, Layout
from tableferry.sources.control import ControlTable
from tableferry.sources.warehouse import SourceLayout
from tableferry.storage import scratch_folder

LOG_COLUMNS = [
    "table_name",
    "status",
    "n_rows",
    "n_bad_keys",
    "granularity",
    "offset_value",
]


def _published_rows_sql(rows: str, key: str, kept: str = "true") -> str:
    accepted_sql = f"(SELECT * FROM {rows} WHERE {kept} AND {sql.granularity(rows, key)} IS NOT NULL)"
    return f"SELECT * FROM {sql.with_date_key(accepted_sql, key)}"


def _outcome_sql(
    table: str, rows: str, key: str | None, kept: str, usable: str, offset: str
) -> str:
    granularity = sql.granularity(rows, key) if key else "NULL::VARCHAR"
    is_invalid_key = (
        f"{key} IS NOT NULL AND {sql.parse_date_key(key)} IS NULL" if key else "false"
    )
    return f"""
        SELECT '{table}' AS table_name, if(ok, 'success', 'failed') AS status,
            if(ok, n, NULL) AS n_rows, if(ok, n_bad, NULL) AS n_bad_keys,
            if(ok, finest, NULL) AS granularity, if(ok, {offset}, NULL) AS offset_value
        FROM (
            SELECT *, {usable} AND ({key is None} OR finest IS NOT NULL) AS ok
            FROM (
                SELECT count(*) AS n, count(*) FILTER ({is_invalid_key}) AS n_bad, {granularity} AS finest
                FROM {rows} WHERE {kept}
            )
        )"""


def _cutoff_outcome_sql(
    table: str, key: str | None, kind: str | None, rows: str | None = None
) -> str:
    offset = sql.lookup_offset(table)
    cutoff_filter = sql.is_within_cutoff(table, kind) if kind else "true"
    is_offset_valid = sql.is_valid_offset(table, kind) if kind else f"{offset} IS NULL"
    return _outcome_sql(
        table, rows or table, key, cutoff_filter, is_offset_valid, offset
    )


@contextmanager
def _migration_context(
    spark: SparkSession, data_dir: str, layouts: dict[str, SourceLayout], **settings
) -> Iterator[WarehouseMigration]:
    with attached_warehouse(spark, data_dir, layouts) as schema:
        yield WarehouseMigration(
            spark, create_scratch_settings(spark, **settings), schema, "dwh"
        )


def _migrate_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    layout: SourceLayout | None = None,
    **settings,
) -> tuple[DataFrame, Layout]:
    """Migrate one table and return the target DataFrame (empty if rejected) and its layout."""
    layout = layout or WAREHOUSE_LAYOUTS[table]
    with _migration_context(spark, data_dir, {table: layout}, **settings) as migration:
        try:
            migration.migrate_table(table)
        except TableRejectedError:
            empty_df = empty_frame(spark, migration.source.read(table, layout).schema)
            key = layout.date_key(migration.settings.options_for(table).key)
            return convert_key(empty_df, key) if key else empty_df, UNPARTITIONED
    target = migration.target(table)
    version = target.current()
    return target.read(version), version.layout


USAGE_UP_TO_OFFSET_SQL = _published_rows_sql(
    sql.CURRENT_USAGE, "day_key", sql.is_within_cutoff("usage_changes", "date")
)


def migrate_transactional_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate current usage up to its date offset, partitioned by day and clustered by account.

    The cutoff matches the incremental load's offset, so that load can resume from there.
    """
    df, _ = _migrate_table(
        spark, data_dir, "usage_changes", control=get_control_table(data_dir)
    )
    return df


INVOICES_UP_TO_OFFSET_SQL = _published_rows_sql(
    "invoices", "month_key", sql.is_within_cutoff("invoices", "id")
)


def migrate_table_id_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate invoices up to a load ID, partitioned by month, clustered by currency and account."""
    df, _ = _migrate_table(
        spark, data_dir, "invoices", control=get_control_table(data_dir)
    )
    return df


ACCOUNTS_UP_TO_OFFSET_SQL = (
    f"SELECT * FROM accounts WHERE {sql.is_within_cutoff('accounts', 'date')}"
)


def migrate_unpartitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate accounts up to their date offset, unpartitioned and clustered by account."""
    df, _ = _migrate_table(
        spark, data_dir, "accounts", control=get_control_table(data_dir)
    )
    return df


PERMITS_BY_ARCHIVE_KEY_SQL = f"""
    SELECT *, {sql.granularity("permits", "archive_key")} AS granularity
    FROM ({_published_rows_sql("permits", "archive_key")})
"""


def migrate_null_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate permits partitioned by an all-null archive key, and report the chosen granularity.

    The key is still converted to a date, so the target needs no rebuild once it is populated.
    """
    df, layout = _migrate_table(
        spark, data_dir, "permits", SourceLayout(("archive_key",))
    )
    return df.withColumn("granularity", F.lit(layout.granularity).cast("string"))


PERMITS_BY_YEAR_SQL = _published_rows_sql("permits", "issue_year")


def migrate_unstaged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate permits partitioned by integer year, skipping staging as they are plain Parquet."""
    df, _ = _migrate_table(
        spark, data_dir, "permits", defaults=TableOptions(staged=False)
    )
    return df


PRIOR_INVOICES_BY_MONTH_SQL = _published_rows_sql("invoices_prior", "month_key")


def migrate_chosen_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the prior invoices, selecting `month_key` from their two partition columns."""
    options = {"invoices_prior": TableOptions(key="month_key")}
    df, _ = _migrate_table(spark, data_dir, "invoices_prior", tables=options)
    return df


TICKETS_NO_CUTOFF_OUTCOME_SQL = _outcome_sql(
    "tickets",
    "tickets",
    "period_key",
    kept="true",
    usable="true",
    offset="NULL::VARCHAR",
)


def migrate_without_control_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate tickets with a missing control table and return the log row with its warning."""
    missing_control = ControlTable(
        scratch_folder(spark, "absent_control").path, format="parquet"
    )
    layouts = {"tickets": WAREHOUSE_LAYOUTS["tickets"]}
    with _migration_context(
        spark, data_dir, layouts, control=missing_control
    ) as migration, suppress(TableRejectedError):
        migration.migrate_table("tickets")
    return migration.log.read(migration.run_id).select(*LOG_COLUMNS, "warning_text")


WAREHOUSE_RUN_LOG_SQL = sql.union_all(
    [
        _cutoff_outcome_sql("usage_changes", "day_key", "date", sql.CURRENT_USAGE),
        _cutoff_outcome_sql("invoices", "month_key", "id"),
        _cutoff_outcome_sql("tickets", "period_key", "date"),
        _cutoff_outcome_sql("permits", "issue_year", None),
        _cutoff_outcome_sql("accounts", None, "date"),
        _cutoff_outcome_sql("payments", "pay_method", None),
        "SELECT 'invoices_prior', 'failed', NULL, NULL, NULL, NULL",
    ]
)


def migrate_warehouse_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all seven warehouse tables and return the run log, including failed tables.

    `invoices_prior` fails because it has two partition columns, and `payments` because its
    partition key is not a date. Neither failure blocks the other tables.
    """
    settings = {
        "control": get_control_table(data_dir),
        "tables_at_once": len(WAREHOUSE_LAYOUTS),
    }
    with _migration_context(
        spark, data_dir, WAREHOUSE_LAYOUTS, **settings
    ) as migration:
        with suppress(MigrationFailed):
            migration.migrate_schema()
    return migration.log.read(migration.run_id).select(LOG_COLUMNS)


VERIFIED_TABLES_SQL = sql.union_all(
    f"""
    SELECT table_name, n_rows AS source_rows, n_rows AS target_rows, true AS is_equal
    FROM ({outcome}) WHERE status = 'success'
    """
    for outcome in [
        _cutoff_outcome_sql("invoices", "month_key", "id"),
        _cutoff_outcome_sql("permits", "issue_year", None),
        _cutoff_outcome_sql("accounts", None, "date"),
    ]
)


def verify_migrated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate invoices, permits and accounts, then compare every value with the source by checksum.

    Row counts alone would not detect corrupted values. Tables that failed to migrate are skipped.
    """
    layouts = {
        name: WAREHOUSE_LAYOUTS[name] for name in ("invoices", "permits", "accounts")
    }
    with _migration_context(
        spark, data_dir, layouts, control=get_control_table(data_dir)
    ) as migration:
        with suppress(MigrationFailed):
            migration.migrate_schema()
        return compare_tables(migration, migration.dataset.tables())
