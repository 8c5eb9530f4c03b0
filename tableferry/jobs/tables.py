"""Schemas, warehouse layouts and readers for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.keys import convert_key
from tableferry.operators.snapshots import ChangeLog, get_table_rows
from tableferry.sinks.layout import Layout
from tableferry.sources.files import read_file_stream
from tableferry.sources.warehouse import SourceLayout

SCHEMAS = {
    "usage_changes": """
        usage_id long, write_id long, stmt_id int, op string, committed_at timestamp,
        account_id long, service_code string, cell_code string, used_at timestamp, quantity long,
        charge decimal(18,4), remark string, ctl_last_source_update timestamp, day_key string""",
    "invoices": """
        invoice_id long, account_id long, invoice_status string, currency_code string,
        tax_code string, amount decimal(18,2), base_amount decimal(38,18), due_on date,
        ctl_last_source_update long, month_key string""",
    "invoices_prior": """
        invoice_id long, account_id long, invoice_status string, amount decimal(18,2),
        base_amount decimal(38,18), ctl_last_source_update long, month_key string,
        currency_code string""",
    "tickets": """
        ticket_id long, account_id long, channel_code string, body_text string,
        opened_at timestamp, ctl_last_source_update timestamp, period_key string""",
    "permits": """
        permit_id long, issue_year int, account_id long,
        site struct<town: string, lat: double, lon: double>,
        bands array<struct<low_mhz: int, high_mhz: int>>, fee decimal(38,18), archive_key string""",
    "accounts": """
        account_id long, parent_account_id long, display_name string, segment_code string,
        credit_limit decimal(19,4), is_active boolean, opened_on date, row_stamp binary,
        ctl_last_source_update timestamp""",
    "payments": """
        payment_id long, invoice_id long, account_id long, paid_at timestamp,
        amount decimal(19,4), memo string, pay_method string""",
    "ctl_offsets": """
        mapping_name string, ctl_ref_offset_type string, ctl_ref_offset_id long,
        ctl_ref_offset_date string, workflow_name string, updated_at timestamp""",
    "sys_schemas": "schema_id long, schema_name string, source_kind string",
    "sys_tables": """
        table_id long, schema_id long, table_name string, table_type string,
        created_at timestamp, stat_bytes long, depends_on array<string>""",
    "table_descriptions": """
        table_id long, line_no int, col_name string, data_type string, col_comment string""",
    "table_descriptions_cutover": """
        table_id long, line_no int, col_name string, data_type string, col_comment string""",
    "run_lines": "run_id long, line_no int, schema_id long, logged_at timestamp, line_text string",
}

USAGE_CHANGE_LOG = ChangeLog(keys=("usage_id",))

WAREHOUSE_LAYOUTS = {
    "usage_changes": SourceLayout(("day_key",), ("account_id",), USAGE_CHANGE_LOG),
    "invoices": SourceLayout(("month_key",), ("currency_code", "account_id")),
    "invoices_prior": SourceLayout(("month_key", "currency_code")),
    "tickets": SourceLayout(("period_key",)),
    "permits": SourceLayout(("issue_year",), ("account_id",)),
    "accounts": SourceLayout((), ("account_id",)),
    "payments": SourceLayout(("pay_method",)),
}

USAGE_BY_DAY = Layout("day_key", "DAY", ("account_id",))
INVOICES_BY_MONTH = Layout("month_key", "MONTH", ("currency_code", "account_id"))


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    return read_file_stream(spark, table_path(data_dir, name), SCHEMAS[name])


def read_current_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current usage rows, leaving the day key unparsed."""
    return get_table_rows(
        read_table(spark, data_dir, "usage_changes"), USAGE_CHANGE_LOG
    )


def read_invoice_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the current and prior invoice snapshots, with the month key parsed as a date."""
    current_df, prior_df = read_tables(spark, data_dir, "invoices", "invoices_prior")
    return convert_key(current_df, "month_key"), convert_key(prior_df, "month_key")
