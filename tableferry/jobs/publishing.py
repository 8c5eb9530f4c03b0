"""Publish the operator's tables: layouts, quarantine, schema evolution and rollback."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs import sql_parts as sql
from tableferry.jobs.tables import (
    INVOICES_BY_MONTH,
    USAGE_BY_DAY,
    read_current_usage,
    read_invoice_snapshots,
    read_table,
    read_tables,
)
from tableferry.jobs.workspace import (
    create_scratch_dataset,
    create_scratch_target,
    temporary_schema,
)
from tableferry.operators.frames import union_with_label
from tableferry.operators.keys import convert_key
from tableferry.operators.reconcile import compute_decimal_totals
from tableferry.plans.publishing import publish_by_period, publish_with_quarantine
from tableferry.plans.upkeep import append_new_ids, reprocess_quarantine
from tableferry.sinks.evolution import report_evolution
from tableferry.sinks.manifest import build_partition_manifest
from tableferry.sinks.target import Target
from tableferry.sinks.versions import Version
from tableferry.storage import scratch_tables

PRIOR_REQUIRED_COLUMNS = ["invoice_id", "invoice_status"]
CURRENT_REQUIRED_COLUMNS = ["invoice_id"]

INVALID_KEY_USAGE_SQL = f"""
    SELECT *,
        if(regexp_full_match(day_key, '([0-9][0-9]){{2,4}}'), 'no_such_date', 'bad_format')
            AS reason
    FROM {sql.CURRENT_USAGE} WHERE day_key IS NOT NULL AND {sql.parse_date_key("day_key")} IS NULL
"""


def quarantine_bad_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current usage and return the rows quarantined for an invalid date key.

    Quarantined rows keep their raw key for later repair; the null partition would lose it.
    """
    target = create_scratch_target(spark, "usage")
    quarantine = create_scratch_target(spark, "usage_quarantine")
    with scratch_tables(spark, "usage") as stage:
        staged_df = stage(read_current_usage(spark, data_dir))
        publish_with_quarantine(
            staged_df, target, quarantine, "day_key", ["account_id"]
        )
    return quarantine.read()


REPROCESSED_TICKETS_SQL = f"""
    SELECT * EXCLUDE (period_key, day, is_bad),
        if(is_bad, {sql.to_utc("opened_at")}::DATE, day) AS period_key,
        CASE WHEN NOT is_bad THEN 'published' WHEN opened_at IS NULL THEN 'quarantined'
            ELSE 'readmitted' END AS row_state
    FROM (
        SELECT *, {sql.parse_date_key("period_key")} AS day,
            period_key IS NOT NULL AND day IS NULL AS is_bad
        FROM tickets
    )
"""


def readmit_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tickets, then reprocess quarantined rows with keys derived from `opened_at`.

    Returns the union of target and quarantine, with each row's final `row_state`.
    """
    tickets = read_table(spark, data_dir, "tickets")
    dataset = create_scratch_dataset(spark, "tickets")
    target = dataset.table("tickets")
    quarantine = dataset.table("set_aside")
    publish_with_quarantine(tickets, target, quarantine, "period_key")
    previous_version = target.current()
    new_version = reprocess_quarantine(target, quarantine, "opened_at")
    published_df = target.read(previous_version)
    dfs_by_state = {
        "published": published_df,
        "readmitted": (
            published_df.limit(0)
            if new_version == previous_version
            else target.read_added(new_version)
        ),
        "quarantined": convert_key(quarantine.read().drop("reason"), "period_key"),
    }
    return union_with_label(dfs_by_state, "row_state").select(
        *published_df.columns, "row_state"
    )


USAGE_PER_DAY_SQL = f"""
    SELECT day_key, count(*) AS n_rows, min(account_id) AS min_account_id,
        max(account_id) AS max_account_id, sum(charge)::DECIMAL(28,4) AS total_charge,
        0::BIGINT AS n_unsorted
    FROM {sql.DATED_USAGE} GROUP BY day_key
"""


def publish_clustered_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current usage partitioned by day and sorted by account, and return the manifest."""
    target = create_scratch_target(spark, "usage")
    target.overwrite(
        convert_key(read_current_usage(spark, data_dir), "day_key"), USAGE_BY_DAY
    )
    return build_partition_manifest(target, "charge")


PAYMENTS_BY_MONTH_SQL = f"""
    SELECT *,
        timezone('UTC', date_trunc('month', {sql.to_utc("paid_at")})::TIMESTAMP) AS partition_start
    FROM payments
"""


def publish_by_timestamp(
    spark: SparkSession, data_dir: str, granularity: str = "MONTH"
) -> DataFrame:
    """Publish payments partitioned by the UTC period of `paid_at`, as they have no date key."""
    target = create_scratch_target(spark, "payments")
    publish_by_period(
        read_table(spark, data_dir, "payments"), target, "paid_at", granularity
    )
    return target.read()


def _build_overwritten_target(spark: SparkSession, data_dir: str) -> Target:
    current_df, prior_df = read_invoice_snapshots(spark, data_dir)
    target = create_scratch_target(spark, "invoices")
    target.overwrite(prior_df, INVOICES_BY_MONTH, PRIOR_REQUIRED_COLUMNS)
    target.overwrite(current_df, INVOICES_BY_MONTH, CURRENT_REQUIRED_COLUMNS)
    return target


INVOICES_BY_MONTH_SQL = f"SELECT * FROM {sql.DATED_INVOICES}"


def overwrite_with_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite prior invoices with current ones, adding two fields and making another nullable."""
    return _build_overwritten_target(spark, data_dir).read()


RESTORED_INVOICES_SQL = f"SELECT * FROM {sql.DATED_PRIOR_INVOICES}"


def rollback_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back an overwrite of the invoices, restoring the previous rows and schema."""
    target = _build_overwritten_target(spark, data_dir)
    target.rollback()
    return target.read()


def _evolve_invoice_schema(
    spark: SparkSession, data_dir: str
) -> tuple[Target, Version, Version]:
    current_df, prior_df = read_tables(spark, data_dir, "invoices", "invoices_prior")
    target = create_scratch_target(spark, "invoices")
    previous_version = target.overwrite(prior_df, required=PRIOR_REQUIRED_COLUMNS)
    return (
        target,
        previous_version,
        append_new_ids(target, current_df, "invoice_id", CURRENT_REQUIRED_COLUMNS),
    )


EVOLVED_INVOICES_SQL = """
    SELECT * FROM invoices_prior
    UNION ALL BY NAME
    SELECT * FROM invoices ANTI JOIN invoices_prior USING (invoice_id)
"""


def append_with_added_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new invoices to the prior snapshot; added fields are null in existing rows."""
    target, _, new_version = _evolve_invoice_schema(spark, data_dir)
    return target.read(new_version)


EVOLVED_FIELDS_SQL = f"""
    SELECT field_name, field_no::INT AS field_no, field_name = 'invoice_id' AS is_required,
        CASE WHEN field_no > 8 THEN 'added' WHEN field_name = 'invoice_status' THEN 'relaxed'
            ELSE 'kept' END AS field_change,
        n_null
    FROM (
        SELECT row_number() OVER () AS field_no, *
        FROM (SELECT count(*) - count(COLUMNS('.*')) AS "\\0" FROM ({EVOLVED_INVOICES_SQL}))
        UNPIVOT (n_null FOR field_name IN (COLUMNS(*)))
    )
"""


def relax_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append invoices with `invoice_status` made nullable, and report schema changes per field."""
    target, previous_version, new_version = _evolve_invoice_schema(spark, data_dir)
    return report_evolution(
        previous_version.schema, new_version.schema, target.read(new_version)
    )


BASE_AMOUNT_TOTALS_SQL = r"""
    SELECT * EXCLUDE (total), if(total[1] = '-', '-', '') || regexp_replace(
        lpad(ltrim(total, '-'), 60, '0'), '^0*(\d+)(\d{18})$', '\1.\2') AS exact_total
    FROM (
        SELECT currency_code, count(base_amount) AS n_values,
            count(*) FILTER (NOT ends_with(base_amount::VARCHAR, '000000000')) AS n_fine,
            min(base_amount) AS min_value, max(base_amount) AS max_value,
            sum(replace(base_amount::VARCHAR, '.', '')::BIGNUM)::VARCHAR AS total
        FROM invoices GROUP BY currency_code
    )
"""


def wide_decimal_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish invoices and return exact totals to verify that 38-digit amounts keep precision."""
    target = create_scratch_target(spark, "invoices")
    target.overwrite(read_table(spark, data_dir, "invoices"))
    return compute_decimal_totals(target.read(), "currency_code", "base_amount")


MONTHLY_AMOUNTS_SQL = f"""
    SELECT month_key, count(*) AS n_rows, sum(amount)::DECIMAL(28,2) AS total_amount
    FROM {sql.DATED_INVOICES} GROUP BY month_key
"""


def query_target_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish invoices behind a catalog view and query their monthly totals with plain SQL.

    Readers of `<dataset>.<table>` need neither this package nor the path of the current version.
    """
    invoices, _ = read_invoice_snapshots(spark, data_dir)
    with temporary_schema(spark, "dataset") as schema_name:
        dataset = create_scratch_dataset(spark, schema_name, view_schema=schema_name)
        dataset.table("invoices").overwrite(invoices, INVOICES_BY_MONTH)
        return spark.sql(
            "SELECT month_key, count(*) AS n_rows, sum(amount) AS total_amount"
            f" FROM {schema_name}.invoices GROUP BY month_key"
        )
