"""Plan the migration from the exported catalogs, without reading any table data."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs import sql_parts as sql
from tableferry.jobs.offsets import TABLE_OFFSETS_SQL
from tableferry.jobs.tables import read_table, read_tables
from tableferry.operators.descriptions import count_column_types, parse_layouts
from tableferry.operators.inventory import (
    balance_batches,
    leaked_stages,
    list_migratable_tables,
    plan_warehouse,
)
from tableferry.operators.schemas import (
    find_cloud_incompatibilities,
    build_cloud_schemas,
    detect_column_drift,
)

LISTED_TABLES_SQL = f"""
    SELECT table_id, schema_name, source_kind, table_name, table_type FROM {sql.LISTED_TABLES}
"""


def list_schema_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and warehouse views that a schema migration would include."""
    return list_migratable_tables(
        *read_tables(spark, data_dir, "sys_tables", "sys_schemas")
    ).select("table_id", "schema_name", "source_kind", "table_name", "table_type")


TABLE_LAYOUTS_SQL = r"""
    WITH lines AS (
        SELECT table_id, line_no, trim(col_name, ' ') AS name, coalesce(data_type, '') AS detail,
            line_no > min(line_no) FILTER (trim(col_name, ' ') = '# Partition Information')
                OVER (PARTITION BY table_id) AS opened
        FROM table_descriptions
    ), sections AS (
        SELECT *,
            bool_or(opened AND name = '') OVER (PARTITION BY table_id ORDER BY line_no) AS closed
        FROM lines
    )
    SELECT table_id,
        coalesce(list(name ORDER BY line_no) FILTER (opened AND NOT closed AND name[1] <> '#'), [])
            AS partition_columns,
        [
            trim(entry, ' ') FOR entry IN string_split(regexp_replace(coalesce(
                arg_max(detail, line_no) FILTER (name = 'Bucket Columns'), ''
            ), '[\[\]`]', '', 'g'), ',') IF trim(entry, ' ') <> ''
        ] AS bucket_columns
    FROM sections GROUP BY table_id
"""


def table_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partition and bucket columns of every described warehouse table."""
    return parse_layouts(read_table(spark, data_dir, "table_descriptions"))


TYPE_FAMILIES_SQL = r"""
    WITH typed AS (
        SELECT table_id, replace(lower(data_type), ' ', '') AS text,
            TRY_CAST(regexp_extract(text, '^decimal\((\d+),(\d+)\)$', 1) AS DOUBLE) AS digits,
            TRY_CAST(regexp_extract(text, '^decimal\((\d+),(\d+)\)$', 2) AS DOUBLE) AS places
        FROM table_descriptions
        QUALIFY bool_and(trim(col_name, ' ')[1] NOT IN ('', '#'))
            OVER (PARTITION BY table_id ORDER BY line_no)
    )
    SELECT
        CASE WHEN places > 9 OR digits - places > 29 THEN 'wide_decimal'
            ELSE coalesce(nullif(regexp_extract(text, '^[a-z]*'), ''), 'unknown')
        END AS type_family,
        count(*) AS n_columns, count(DISTINCT table_id) AS n_tables
    FROM typed GROUP BY type_family
"""


def column_type_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse columns by type family, reporting BIGNUMERIC decimals separately."""
    return count_column_types(read_table(spark, data_dir, "table_descriptions"))


CHANGED_COLUMNS_SQL = f"""
    WITH old AS {sql.first_column_types("table_descriptions")},
        new AS {sql.first_column_types("table_descriptions_cutover")}
    SELECT table_id, column_name,
        CASE WHEN old.line_no IS NULL THEN 'added' WHEN new.line_no IS NULL THEN 'dropped'
            WHEN old.type IS DISTINCT FROM new.type THEN 'retyped' END AS column_change,
        old.type AS old_type, new.type AS new_type,
        CASE WHEN table_id NOT IN (SELECT table_id FROM table_descriptions) THEN 'cutover'
            WHEN table_id NOT IN (SELECT table_id FROM table_descriptions_cutover) THEN 'planning'
            ELSE 'both' END AS described_in
    FROM old FULL JOIN new USING (table_id, column_name) WHERE column_change IS NOT NULL
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source columns that were added, dropped or changed type between planning and cutover."""
    export_tables = ("table_descriptions", "table_descriptions_cutover")
    return detect_column_drift(*read_tables(spark, data_dir, *export_tables))


LOAD_BLOCKERS_SQL = f"""
    WITH table_descriptions AS (FROM table_descriptions_cutover),
        layouts AS ({TABLE_LAYOUTS_SQL}),
        fields AS {sql.described_columns("table_descriptions_cutover")}
    SELECT table_id, 'too_many_buckets' AS obstacle, NULL::VARCHAR AS column_name
    FROM layouts WHERE len(bucket_columns) > 4
    UNION
    SELECT buckets.table_id, 'unclusterable_bucket', bucket
    FROM (SELECT table_id, unnest(bucket_columns) AS bucket FROM layouts) buckets
    LEFT JOIN fields ON fields.table_id = buckets.table_id AND lower(name) = lower(bucket)
    WHERE type IS NULL OR regexp_matches(type, '^(float|double|binary|array|map|struct|uniontype)')
    UNION (
        SELECT table_id, 'illegal_name', name FROM fields
        QUALIFY count(*) OVER (PARTITION BY table_id, lower(name)) > 1
            OR NOT regexp_full_match(lower(name), '[a-z0-9_]{{1,300}}')
            OR regexp_matches(lower(name), '^([0-9]|_table_|_file_|_partition)')
    )
"""


def cloud_load_obstacles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bucket columns and names for which the cloud warehouse would refuse a table."""
    return find_cloud_incompatibilities(
        read_table(spark, data_dir, "table_descriptions_cutover")
    )


def translate_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source column to a valid name, type and position in the cloud warehouse."""
    return build_cloud_schemas(
        read_table(spark, data_dir, "table_descriptions_cutover")
    )


WAREHOUSE_PLAN_SQL = f"""
    SELECT table_id, schema_name, table_name,
        coalesce(layout.partition_columns, []) AS partition_columns,
        coalesce(bucket_columns, []) AS cluster_columns, offset_value,
        CASE WHEN {sql.IS_STAGING_TABLE} THEN 'skip_stage' WHEN bucket_columns IS NULL THEN 'no_description'
            WHEN len(layout.partition_columns) > 1 THEN 'choose_key'
            ELSE 'migrate' END AS plan_action
    FROM sys_tables JOIN sys_schemas USING (schema_id)
    JOIN ({TABLE_OFFSETS_SQL}) USING (table_id, table_name)
    LEFT JOIN ({TABLE_LAYOUTS_SQL}) layout USING (table_id)
    WHERE source_kind = 'HIVE' AND table_type IN ('TABLE', 'VIEW')
"""


def migration_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each warehouse table's partition key, clustering and offset, or why it can't migrate."""
    input_tables = ("sys_tables", "sys_schemas", "table_descriptions", "ctl_offsets")
    return plan_warehouse(*read_tables(spark, data_dir, *input_tables))


ORPHANED_STAGING_TABLES_SQL = f"""
    SELECT table_id, schema_id, table_name, created_at,
        (
            SELECT min(other.table_id) FROM sys_tables other
            WHERE other.schema_id = stage.schema_id
                AND lower(other.table_name) || '_bigquery_temp' = lower(stage.table_name)
        ) AS source_table_id,
        if(stat_bytes >= 0, stat_bytes, NULL) AS held_bytes
    FROM sys_tables stage WHERE table_type = 'TABLE' AND {sql.IS_STAGING_TABLE}
"""


def find_leaked_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned staging tables that failed runs left in the sources, with their sizes."""
    return leaked_stages(read_table(spark, data_dir, "sys_tables"))


def balance_table_batches(
    spark: SparkSession, data_dir: str, batches: int = 8
) -> DataFrame:
    """Assign all tables to parallel batches of roughly equal data volume."""
    return balance_batches(read_table(spark, data_dir, "sys_tables"), batches)
