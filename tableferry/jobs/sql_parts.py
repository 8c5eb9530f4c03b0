"""DuckDB SQL fragments shared by the jobs' reference queries."""

USAGE_VALUE_COLUMNS = """
    account_id, service_code, cell_code, used_at, quantity, charge, remark, ctl_last_source_update
"""
PRIOR_COLUMNS = """
    invoice_id, account_id, invoice_status, amount, base_amount, ctl_last_source_update,
    month_key, currency_code
"""

EVENTS = """(
    SELECT DISTINCT run_id, line_no, schema_id, logged_at,
        fields[1] AS word, fields[2] AS table_name,
        CASE WHEN len(fields) > 2 THEN array_to_string(fields[3:], ' : ') END AS message
    FROM (SELECT *, string_split(line_text, ' : ') AS fields FROM run_lines)
    WHERE len(fields) > 1 AND fields[1] IN ('running', 'success', 'Failed')
)"""

LATEST_EVENTS = f"""(
    SELECT *, count(*) FILTER (word = 'Failed') OVER same_table AS n_failures
    FROM {EVENTS}
    WINDOW same_table AS (PARTITION BY schema_id, table_name)
    QUALIFY row_number() OVER (same_table ORDER BY logged_at DESC, run_id DESC, line_no DESC) = 1
)"""

IS_STAGING_TABLE = "ends_with(lower(table_name), '_bigquery_temp')"

LISTED_TABLES = f"""(
    SELECT * FROM sys_tables JOIN sys_schemas USING (schema_id)
    WHERE (table_type = 'TABLE' OR table_type = 'VIEW' AND source_kind = 'HIVE') AND NOT {IS_STAGING_TABLE}
)"""

MAPPINGS = r"""(
    SELECT row_number() OVER () AS mapping_no, mapping_name,
        if(lower(ctl_ref_offset_type) = 'date', 'date', 'id') AS offset_kind,
        if(offset_kind = 'date', ctl_ref_offset_date, ctl_ref_offset_id::VARCHAR) AS offset_value,
        if(offset_kind = 'id', ctl_ref_offset_id, NULL) AS id_limit,
        CASE WHEN offset_kind = 'date' AND NOT starts_with(offset_value, '0000') AND
            regexp_full_match(offset_value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
        THEN timezone('UTC', TRY_CAST(offset_value AS TIMESTAMP)) END AS date_limit
    FROM ctl_offsets WHERE contains(lower(mapping_name), '_full_')
)"""

MAPPING_JOIN_CONDITION = "ends_with(lower(mapping_name), '_' || lower(table_name))"


def to_utc(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})"


def parse_date_key(key: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({key}::VARCHAR, '[0-9]{{4}}|[0-9]{{6}}|[0-9]{{8}}')
            AND NOT starts_with({key}::VARCHAR, '0000')
        THEN try_strptime(left({key} || '0101', 8), '%Y%m%d')::DATE END"""


def with_date_key(relation: str, key: str) -> str:
    """Build a subquery that parses the key as a date and moves it to the last column."""
    return f"(SELECT * EXCLUDE ({key}), {parse_date_key(key)} AS {key} FROM {relation})"


def granularity(relation: str, key: str) -> str:
    """Build a subquery for the finest valid date key granularity; null for a rejected table."""
    return f"""(
        SELECT CASE max(length({key}::VARCHAR)) FILTER ({parse_date_key(key)} IS NOT NULL)
            WHEN 8 THEN 'DAY' WHEN 6 THEN 'MONTH' WHEN 4 THEN 'YEAR'
            ELSE if(count({key}) = 0, 'MONTH', NULL) END
        FROM {relation}
    )"""


def usage_snapshot(condition: str = "true") -> str:
    """Build a usage snapshot subquery, with version columns, from changes matching `condition`."""
    return f"""(
        SELECT * EXCLUDE (op, committed_at) FROM usage_changes WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY write_id DESC, stmt_id DESC) = 1
            AND op <> 'D'
    )"""


def lookup_offset(table: str, column: str = "offset_value") -> str:
    """Build a subquery for a column of the table's control row; null unless exactly one matches."""
    return f"""(
        SELECT if(count(*) = 1, max({column}), NULL) FROM {MAPPINGS}
        WHERE ends_with(lower(mapping_name), '_{table}')
    )"""


def is_valid_offset(table: str, offset_kind: str) -> str:
    return f"({lookup_offset(table)} IS NULL OR {lookup_offset(table, offset_kind + '_limit')} IS NOT NULL)"


def is_within_cutoff(table: str, offset_kind: str) -> str:
    cutoff = lookup_offset(table, f"{offset_kind}_limit")
    return f"({lookup_offset(table)} IS NULL OR ctl_last_source_update <= {cutoff})"


def described_columns(descriptions: str) -> str:
    return f"""(
        SELECT table_id, line_no, trim(col_name, ' ') AS name, lower(trim(data_type, ' ')) AS type
        FROM {descriptions}
        QUALIFY bool_and(name[1] NOT IN ('', '#')) OVER (PARTITION BY table_id ORDER BY line_no)
    )"""


def first_column_types(descriptions: str) -> str:
    """Build a subquery for each table's column types, with spaces removed.

    Column names are deduplicated case-insensitively, keeping the first occurrence.
    """
    return f"""(
        SELECT table_id, line_no, lower(name) AS column_name, replace(type, ' ', '') AS type
        FROM {described_columns(descriptions)}
        QUALIFY row_number() OVER (PARTITION BY table_id, column_name ORDER BY line_no) = 1
    )"""


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


CURRENT_USAGE = f"(SELECT * EXCLUDE (write_id, stmt_id) FROM {usage_snapshot()})"
DATED_USAGE = with_date_key(CURRENT_USAGE, "day_key")
DATED_INVOICES = with_date_key("invoices", "month_key")
DATED_PRIOR_INVOICES = with_date_key("invoices_prior", "month_key")
