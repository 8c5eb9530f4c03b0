"""Look up, audit and advance the offsets in the operator's control table."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs import sql_parts as sql
from tableferry.jobs.tables import read_current_usage, read_table, read_tables
from tableferry.jobs.workspace import create_scratch_target
from tableferry.operators.frames import union_with_label
from tableferry.operators.offsets import (
    CONTROL_COLUMNS,
    advance_control,
    audit_mappings,
    count_rows_by_cutoff,
    find_offsets,
    find_orphans,
    is_kept_by_migration,
    with_offsets,
)


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


TABLE_OFFSETS_SQL = f"""
    SELECT table_id, table_name, count(mapping_no) AS n_matches,
        if(n_matches = 1, max(m.offset_kind), NULL) AS offset_kind,
        if(n_matches = 1, max(m.offset_value), NULL) AS offset_value
    FROM sys_tables LEFT JOIN {sql.MAPPINGS} m ON {sql.MAPPING_JOIN_CONDITION}
    GROUP BY table_id, table_name
"""


def offset_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the full-load offset of every catalog table in a single query."""
    catalog_tables, control = read_tables(spark, data_dir, "sys_tables", "ctl_offsets")
    return with_offsets(catalog_tables.select("table_id", "table_name"), control)


MAPPING_VALIDATION_SQL = f"""
    SELECT mapping_name, count(table_id) AS n_tables,
        CASE WHEN n_tables = 0 THEN 'unused' WHEN max(n_matches) > 1 THEN 'ambiguous'
            WHEN count(m.offset_value) = 0 THEN 'no_value'
            WHEN count(id_limit) + count(date_limit) = 0 THEN 'unreadable'
            WHEN n_tables > 1 THEN 'shared' ELSE 'ok' END AS verdict
    FROM {sql.MAPPINGS} m LEFT JOIN ({TABLE_OFFSETS_SQL}) ON {sql.MAPPING_JOIN_CONDITION}
    GROUP BY mapping_no, mapping_name
"""


def offset_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each full-load control row; a non-`ok` verdict means a wrong or missing cutoff."""
    return audit_mappings(*read_tables(spark, data_dir, "ctl_offsets", "sys_tables"))


CUTOFF_COUNTS_SQL = sql.union_all(
    f"""
    SELECT '{table}' AS table_name, {sql.lookup_offset(table)} AS offset_value, counts.*
    FROM (SELECT 1) LEFT JOIN (
        SELECT count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_later,
            count(*) FILTER (kept IS NULL) AS n_null
        FROM (SELECT {sql.is_within_cutoff(table, offset_kind)} AS kept FROM {relation})
        HAVING {sql.is_valid_offset(table, offset_kind)}
    ) counts ON true
    """
    for table, relation, offset_kind in [
        ("usage_changes", sql.CURRENT_USAGE, "date"),
        ("invoices", "invoices", "id"),
        ("invoices_prior", "invoices_prior", "id"),
        ("tickets", "tickets", "date"),
        ("accounts", "accounts", "date"),
    ]
)


def cutoff_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cutoff would migrate, defer, or drop for a null watermark."""
    tables = _read_tables_by_name(
        spark, data_dir, "invoices", "invoices_prior", "tickets", "accounts"
    )
    tables["usage_changes"] = read_current_usage(spark, data_dir)
    offsets = find_offsets(read_table(spark, data_dir, "ctl_offsets"), tables)
    return union_with_label(
        {
            name: count_rows_by_cutoff(df, offsets.get(name))
            for name, df in tables.items()
        }
    )


ORPHANED_ACCOUNTS_SQL = sql.union_all(f"""
    SELECT '{table}' AS table_name, account_id, count(*) AS n_rows,
        if(account_id IN (SELECT account_id FROM accounts), 'cut_off', 'unknown') AS reason
    FROM {table}
    ANTI JOIN (FROM accounts WHERE {sql.is_within_cutoff("accounts", "date")}) USING (account_id)
    WHERE account_id IS NOT NULL AND {sql.is_within_cutoff(table, offset_kind)}
    GROUP BY account_id
    """ for table, offset_kind in [("invoices", "id"), ("tickets", "date")])


def cutoff_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account IDs in invoices and tickets that would be orphaned after migration."""
    tables = _read_tables_by_name(spark, data_dir, "invoices", "tickets", "accounts")
    offsets = find_offsets(read_table(spark, data_dir, "ctl_offsets"), tables)
    cutoff_filters = {
        name: is_kept_by_migration(df, offsets.get(name)) for name, df in tables.items()
    }
    child_tables = {
        name: tables[name].filter(cutoff_filters[name])
        for name in ("invoices", "tickets")
    }
    return find_orphans(
        child_tables, tables["accounts"], cutoff_filters["accounts"], "account_id"
    )


_HIGH_WATERMARKS_SQL = sql.union_all(
    f"SELECT '{table}' AS table_name, {id_expr} AS new_id, {timestamp_expr} AS new_date FROM {table}"
    for table, id_expr, timestamp_expr in [
        ("invoices", "max(ctl_last_source_update)", "NULL::TIMESTAMPTZ"),
        ("tickets", "NULL", "date_trunc('second', max(ctl_last_source_update))"),
        ("accounts", "NULL", "date_trunc('second', max(ctl_last_source_update))"),
    ]
)
UPDATED_CONTROL_TABLE_SQL = f"""
    WITH advances AS (
        SELECT mapping_name, new_id,
            strftime({sql.to_utc("new_date")}, '%Y-%m-%d %H:%M:%S') AS new_text
        FROM {sql.MAPPINGS} JOIN ({_HIGH_WATERMARKS_SQL}) ON {sql.MAPPING_JOIN_CONDITION}
        QUALIFY count(*) OVER (PARTITION BY table_name) = 1 AND if(
            offset_kind = 'id',
            coalesce(id_limit < new_id, new_id IS NOT NULL),
            coalesce(date_limit < new_date, new_date IS NOT NULL))
    )
    SELECT mapping_name, ctl_ref_offset_type,
        coalesce(new_id, ctl_ref_offset_id) AS ctl_ref_offset_id,
        coalesce(new_text, ctl_ref_offset_date) AS ctl_ref_offset_date,
        advances.mapping_name IS NOT NULL AS is_advanced
    FROM ctl_offsets LEFT JOIN advances USING (mapping_name)
"""


def advance_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a control table with offsets advanced to the high watermarks of a full load."""
    loaded_tables = _read_tables_by_name(
        spark, data_dir, "invoices", "tickets", "accounts"
    )
    target = create_scratch_target(spark, "ctl_offsets")
    target.overwrite(
        advance_control(read_table(spark, data_dir, "ctl_offsets"), loaded_tables)
    )
    return target.read().select(*CONTROL_COLUMNS, "is_advanced")
