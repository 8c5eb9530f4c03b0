"""Tests for reports on small synthetic tables, checked against hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tableferry.jobs import (
    catalog,
    offsets,
    partitioning,
    profiling,
    reconciliation,
    runs,
)
from tests.helpers import row_multiset, collect_tuples, utc
from tests.hostile_tables import write_tables

MARCH = date(2024, 3, 1)
NOON = utc(2024, 3, 1, 12)
CUTOFF_COLUMN = "ctl_last_source_update"
MAPPING_COLUMNS = (
    "mapping_name ctl_ref_offset_type ctl_ref_offset_id ctl_ref_offset_date"
)


def table(column_names: str, *rows) -> list[dict]:
    columns = column_names.split()
    return [dict(zip(columns, row if len(columns) > 1 else [row])) for row in rows]


def make_usage_changes(column_names: str, *rows) -> list[dict]:
    """Build usage change records, each defaulting to an insert with a unique usage_id."""
    defaults = {"write_id": 1, "stmt_id": 0, "op": "I", "committed_at": NOON}
    return [
        {"usage_id": n, **defaults, **row}
        for n, row in enumerate(table(column_names, *rows))
    ]


def description(table_id: int, *lines) -> list[dict]:
    rows = [(table_id, line_no, *line) for line_no, line in enumerate(lines, 1)]
    return table("table_id line_no col_name data_type", *reversed(rows))


def make_log_records(run_id: int, *lines, schema_id: int = 1) -> list[dict]:
    """Build a run's log records from (seconds, text) pairs, duplicated and in reverse order."""
    rows = [
        (run_id, n, schema_id, at(seconds), text)
        for n, (seconds, text) in enumerate(lines)
    ]
    return table("run_id line_no schema_id logged_at line_text", *reversed(rows * 2))


def at(seconds: float):
    return NOON + timedelta(seconds=seconds)


SCHEMAS = table(
    "schema_id schema_name source_kind", (1, "dwh", "HIVE"), (2, "crm", "SQL")
)
OBJECTS = table(
    "table_id schema_id table_name table_type stat_bytes",
    (1, 1, "mail", "TABLE", 100),
    (2, 1, "recent", "VIEW", None),
    (3, 1, "MAIL_bigQuery_temp", "TABLE", 7),
    (4, 1, "xbigquery_temp", "TABLE", 10),
    (5, 2, "people", "TABLE", 0),
    (6, 2, "people_view", "VIEW", None),
    (7, 2, "mail_bigquery_temp", "TABLE", -1),
    (8, None, "passing", "TEMPORARY", None),
    (9, 3, "stray", "TABLE", 5),
)
PARTITION_HEADER_ROWS = ("# Partition Information ", None), ("# col_name", "data_type")
DESCRIPTIONS = [
    *description(
        1,
        ("id", "INT "),
        ("fee", "decimal(38, 18)"),
        *PARTITION_HEADER_ROWS,
        (" day ", "string"),
        ("", None),
        ("Bucket Columns", "[`old`]"),
        ("Bucket Columns", "[`id`, ,`fee`]"),
        ("Sort Columns", "[`x`]"),
    ),
    *description(2, ("a", "int"), ("b", "int"), ("c", "decimal(38,9)"), ("d", None)),
    *description(
        3,
        ("e", "array<decimal(38,18)>"),
        *PARTITION_HEADER_ROWS,
        ("y", "int"),
        ("x", "int"),
    ),
]
CATALOG = {
    "sys_schemas": SCHEMAS,
    "sys_tables": OBJECTS,
    "table_descriptions": DESCRIPTIONS,
}
RUN_LOG_RECORDS = [
    *make_log_records(
        1,
        (0, "running : mail"),
        (1.5, "success : mail"),
        (2, "running : recent"),
        (3, "hi"),
    ),
    *make_log_records(
        2, (10, "running : mail"), (12, "Failed : mail : no mail at 10 : 22\ntrace")
    ),
    *make_log_records(
        3,
        (20, "Failed : people : no people at 7 : 1"),
        (21, "success : people"),
        schema_id=2,
    ),
    *make_log_records(4, (30, "Failed : Mail"), (31, "failed : mail")),
]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given tables, with all other tables empty."""
    return lambda job, **tables: job(spark, str(write_tables(tmp_path, tables)))


def assert_rows_equal(actual_df, *expected):
    assert row_multiset(actual_df) == row_multiset(list(expected))


def test_lists_tables_and_hive_views_excluding_staging_and_orphaned_tables(report):
    assert_rows_equal(
        report(catalog.list_schema_tables, **CATALOG),
        (1, "dwh", "HIVE", "mail", "TABLE"),
        (2, "dwh", "HIVE", "recent", "VIEW"),
        (4, "dwh", "HIVE", "xbigquery_temp", "TABLE"),
        (5, "crm", "SQL", "people", "TABLE"),
    )


def test_layouts_preserve_column_order_and_use_last_bucket_spec(report):
    result_df = report(catalog.table_layouts, **CATALOG)
    assert_rows_equal(
        result_df, (1, ("day",), ("id", "fee")), (2, (), ()), (3, ("y", "x"), ())
    )


def test_type_inventory_groups_by_top_level_type_family(report):
    assert_rows_equal(
        report(catalog.column_type_inventory, **CATALOG),
        ("int", 3, 2),
        *((family, 1, 1) for family in ("wide_decimal", "decimal", "unknown", "array")),
    )


def test_migration_plan_selects_first_matching_action(report):
    control = table(
        MAPPING_COLUMNS,
        ("M_Full_Mail", "id", 4, "x"),
        *[("m_full_recent", "id", 5)] * 2,
    )
    assert_rows_equal(
        report(catalog.migration_plan, ctl_offsets=control, **CATALOG),
        (1, "dwh", "mail", ("day",), ("id", "fee"), "4", "migrate"),
        (2, "dwh", "recent", (), (), None, "migrate"),
        (3, "dwh", "MAIL_bigQuery_temp", ("y", "x"), (), None, "skip_stage"),
        (4, "dwh", "xbigquery_temp", (), (), None, "no_description"),
    )


def test_leaked_stage_matches_source_only_in_same_schema(report):
    assert_rows_equal(
        report(catalog.find_leaked_stages, **CATALOG).drop("created_at"),
        (3, 1, "MAIL_bigQuery_temp", 1, 7),
        (7, 2, "mail_bigquery_temp", None, None),
    )


def test_mapping_audit_assigns_first_matching_status(report):
    cases = [
        (("m_full_gone", "id", None), 0, "unused"),
        (("m_full_a", "id", 1), 1, "ambiguous"),
        (("m_full_a", "id", 1), 1, "ambiguous"),
        (("m_full_b", "DATE", 1, None), 1, "no_value"),
        (("m_full_c", "date", 1, "2024-02-30"), 1, "unreadable"),
        (("m_full_d", "date", None, "2024-02-29 10:00:00"), 2, "shared"),
        (("M_FULL_E", "date ", 1, "no date"), 1, "ok"),
    ]
    control = table(
        MAPPING_COLUMNS, ("m_fully_e", "id", 1), *(mapping for mapping, _, _ in cases)
    )
    sys_tables = table("table_id table_name", *enumerate("abcdDe"))
    result_df = report(
        offsets.offset_mapping_audit, ctl_offsets=control, sys_tables=sys_tables
    )
    assert_rows_equal(
        result_df,
        *((mapping[0], n_tables, status) for mapping, n_tables, status in cases),
    )


def test_cutoff_impact_counts_kept_deferred_and_dropped_rows(report):
    control = table(
        MAPPING_COLUMNS,
        ("m_full_invoices", "id", 5),
        ("m_full_usage_changes", "date", None, "2024-03-01"),
        ("m_full_tickets", "id", 5),
    )
    result_df = report(
        offsets.cutoff_impact,
        ctl_offsets=control,
        invoices=table(CUTOFF_COLUMN, 5, 5, 6, None),
        usage_changes=make_usage_changes(
            f"op {CUTOFF_COLUMN}", ("I", utc(2024, 3, 1)), ("U", NOON), ("D", None)
        ),
        accounts=table(CUTOFF_COLUMN, NOON, None),
    )
    assert_rows_equal(
        result_df,
        ("invoices", "5", 2, 1, 1),
        ("usage_changes", "2024-03-01", 1, 1, 0),
        ("tickets", "5", None, None, None),
        ("accounts", None, 2, 0, 0),
        ("invoices_prior", None, 0, 0, 0),
    )


def test_orphans_are_retained_rows_with_excluded_or_unknown_accounts(report):
    result_df = report(
        offsets.cutoff_orphans,
        ctl_offsets=table(
            MAPPING_COLUMNS,
            ("m_full_invoices", "id", 5),
            ("m_full_accounts", "date", None, "2024-03-01"),
        ),
        accounts=table(
            f"account_id {CUTOFF_COLUMN}", (1, utc(2024, 3, 1)), (2, NOON), (3, None)
        ),
        invoices=table(
            f"account_id {CUTOFF_COLUMN}",
            (1, 5),
            (2, 5),
            (2, 5),
            (2, 6),
            (None, 5),
            (8, 6),
        ),
        tickets=table("account_id", 3, 9),
    )
    assert_rows_equal(
        result_df,
        ("invoices", 2, 2, "cut_off"),
        ("tickets", 3, 1, "cut_off"),
        ("tickets", 9, 1, "unknown"),
    )


def test_key_profile_groups_by_format_and_counts_invalid_dates(report):
    keys = table(
        "period_key", "20240229", "20230229", "202413", "2024", "2024\n", "", None
    )
    assert_rows_equal(
        report(
            partitioning.key_profile,
            tickets=keys,
            permits=table("issue_year", 2019, 2019),
        ),
        ("tickets", "DAY", 2, 1, "20230229", "20240229"),
        ("tickets", "MONTH", 1, 1, "202413", "202413"),
        ("tickets", "YEAR", 1, 0, "2024", "2024"),
        ("tickets", "INVALID", 2, 2, "", "2024\n"),
        ("tickets", "NULL", 1, 0, None, None),
        ("permits", "YEAR", 2, 0, "2019", "2019"),
    )


def test_partition_gaps_use_per_table_granularity(report):
    result_df = report(
        partitioning.partition_gaps,
        usage_changes=make_usage_changes(
            "day_key", "20240227", "202403", "20240302", "x"
        ),
        invoices=table("month_key", "20231115", "202401"),
        permits=table("issue_year", 2019, 9999),
    )
    assert_rows_equal(
        result_df,
        ("usage_changes", date(2024, 2, 28), date(2024, 2, 29), 2),
        ("invoices", date(2023, 12, 1), date(2023, 12, 1), 1),
        ("permits", date(2020, 1, 1), date(9998, 1, 1), 7979),
    )


def test_row_is_misfiled_unless_partition_period_contains_timestamp(report):
    keys = ["2024", "202403", "20240301", "20240302", "2024-03", None]
    tickets = table(
        "ticket_id period_key opened_at",
        *((*x, NOON) for x in enumerate(keys)),
        (9, "x"),
    )
    assert_rows_equal(
        report(partitioning.misfiled_rows, tickets=tickets),
        (3, "20240302", NOON, "wrong_period", MARCH),
        (4, "2024-03", NOON, "bad_key", MARCH),
        (5, None, NOON, "no_key", MARCH),
    )


def test_granularity_options_report_lower_median(report):
    usage = make_usage_changes(
        "used_at", NOON, NOON, utc(2024, 3, 1, 13), utc(2024, 4, 1), None
    )
    assert_rows_equal(
        report(partitioning.granularity_options, usage_changes=usage),
        ("HOUR", 3, 1, 1, 2, 1),
        ("DAY", 2, 1, 1, 3, 1),
        ("MONTH", 2, 1, 1, 3, 1),
        ("YEAR", 1, 4, 4, 4, 1),
    )


def test_partition_skew_is_relative_to_interpolated_median(report):
    usage = make_usage_changes(
        "day_key account_id", ("202403", 8), ("202403", 7), ("202403", None), ("x",)
    )
    result_df = report(partitioning.partition_size_skew, usage_changes=usage)
    assert_rows_equal(result_df, (MARCH, 3, 1.5, 7, 1), (None, 1, 0.5, None, 0))


def test_change_lag_ignores_duplicates_and_invalid_dates(report):
    usage = make_usage_changes(
        "day_key op", ("20240302",), ("202403", "D"), ("202403",), ("20240228",), ("x",)
    )
    result_df = report(partitioning.late_change_lag, usage_changes=usage * 2)
    assert_rows_equal(result_df, (-1, 1, 0.25), (0, 2, 0.75), (2, 1, 1.0))


def test_padding_and_length_are_profiled_only_for_string_columns(report):
    result_df = report(
        profiling.column_profile, payments=table("memo", "é ", "é ", "", "NULL", None)
    )
    assert_rows_equal(
        result_df.filter("column_name IN ('memo', 'paid_at', 'tax_code', 'row_stamp')"),
        ("payments", "memo", 5, 1, 3, 1, 2, 4),
        ("payments", "paid_at", 5, 5, 0, None, None, None),
        ("invoices", "tax_code", 0, 0, 0, 0, 0, None),
        ("accounts", "row_stamp", 0, 0, 0, None, None, None),
    )


def test_duplicate_key_report_distinguishes_exact_duplicates_from_conflicts(report):
    result_df = report(
        profiling.duplicate_key_report,
        payments=table(
            "payment_id memo", (1, None), (1, None), (2, "a"), (2, "A"), (2, "a"), (3,)
        ),
        permits=table("permit_id bands", (1, [(1, 2), (3, 4)]), (1, [(3, 4), (1, 2)])),
    )
    assert_rows_equal(
        result_df, ("payments", 1, 2, 1), ("payments", 2, 3, 2), ("permits", 1, 2, 2)
    )


def test_reconcile_partition_totals_assigns_status(report):
    one, two = Decimal(1), Decimal(2)
    result_df = report(
        reconciliation.reconcile_partition_totals,
        invoices=table(
            "month_key amount", ("2021", one), ("2022", one), ("2022", one), ("x",)
        ),
        invoices_prior=table(
            "month_key amount", ("202201", two), ("2023", two), (None,)
        ),
    )
    assert_rows_equal(
        result_df,
        (date(2021, 1, 1), 1, 0, one, None, "source_only"),
        (date(2022, 1, 1), 2, 1, two, two, "differs"),
        (date(2023, 1, 1), 0, 1, None, two, "target_only"),
        (None, 1, 1, None, None, "match"),
    )


def test_reconcile_rows_reports_modified_rows_per_side_and_duplicates_once(report):
    result_df = report(
        reconciliation.reconcile_rows,
        invoices=table(
            "invoice_id month_key tax_code", (1, None, "new"), (2, ""), (3, "2024")
        ),
        invoices_prior=table(
            "invoice_id month_key", (1, None), (2, None), *[(3, "2024")] * 2
        ),
    )
    actual_df = result_df.select("invoice_id", "month_key", "n_source", "n_target")
    assert_rows_equal(actual_df, (2, "", 1, 0), (2, None, 0, 1), (3, "2024", 1, 2))


def test_reconcile_columns_compares_only_keys_unique_on_both_sides(report):
    columns = "invoice_id currency_code"
    result_df = report(
        reconciliation.reconcile_columns,
        invoices=table(
            columns, (1, "x"), (1, "x"), (2, "EUR"), (3, None), (4, "EUR"), (5, "eur")
        ),
        invoices_prior=table(
            columns, (1, "y"), (2, "EUR"), (3, "EUR"), (4, None), (5, "EUR"), (6,)
        ),
    )
    actual_df = result_df.filter("column_name IN ('currency_code', 'amount')")
    assert_rows_equal(
        actual_df, ("currency_code", 4, 1, 1, 1, 3), ("amount", 4, 0, 0, 0, None)
    )


def test_sample_selects_lowest_hashes_per_day(spark, tmp_path):
    # The MD5 digests of 0 to 4 begin with cfc, c4c, c81, ecc and a87.
    usage = make_usage_changes(
        "day_key op", *[("202403",)] * 4, ("202403", "D"), ("x",)
    )
    data_dir = str(write_tables(tmp_path, {"usage_changes": usage * 2}))
    result_df = reconciliation.spot_check_sample(spark, data_dir, 2)
    actual_df = result_df.select("usage_id", "sample_no", "day_key")
    assert_rows_equal(actual_df, (1, 1, MARCH), (2, 2, MARCH), (5, 1, None))
    assert reconciliation.spot_check_sample(spark, data_dir, 1_001).count() == 5


def test_attempt_status_comes_from_last_log_line(report):
    assert_rows_equal(
        report(runs.run_attempts, run_lines=RUN_LOG_RECORDS),
        (1, 1, "mail", "success", at(0), 1.5, None),
        (1, 1, "recent", "stopped", at(2), None, None),
        (2, 1, "mail", "failed", at(10), 2.0, "no mail at 10 : 22\ntrace"),
        (3, 2, "people", "success", None, None, None),
        (4, 1, "Mail", "failed", None, None, None),
    )


def test_table_is_pending_unless_latest_event_is_success(report):
    assert_rows_equal(
        report(runs.pending_tables, run_lines=RUN_LOG_RECORDS, **CATALOG),
        (1, "dwh", "mail", "failed", 1, at(12)),
        (2, "dwh", "recent", "stopped", 0, at(2)),
        (4, "dwh", "xbigquery_temp", "never_run", 0, None),
    )


def test_progress_counts_tables_and_bytes_per_schema(report):
    result_df = report(runs.schema_progress, run_lines=RUN_LOG_RECORDS, **CATALOG)
    assert_rows_equal(
        result_df, (1, "dwh", 0, 1, 1, 1, 0, 110), (2, "crm", 1, 0, 0, 0, 0, 0)
    )


def test_failures_are_grouped_after_masking_table_names_and_numbers(report):
    assert_rows_equal(
        report(runs.failure_causes, run_lines=RUN_LOG_RECORDS),
        ("no <table> at # : #", 2, 2, at(12), at(20)),
        ("", 1, 1, at(30), at(30)),
    )


def test_duration_model_fits_power_law_of_table_size(report):
    sizes = [
        (1, 1, "a", 4),
        (2, 1, "b", 100),
        (3, 1, "c", 900),
        (4, 1, "d", 0),
        (5, 2, "a", 4),
    ]
    log_records = make_log_records(
        1,
        (0, "running : a"),
        (2, "success : a"),
        (2, "running : b"),
        (12, "success : b"),
    )
    log_records += make_log_records(
        2, (0, "running : c"), (1, "running : c"), (99, "success : c")
    )
    sys_tables = table("table_id schema_id table_name stat_bytes", *sizes)
    result_df = report(
        runs.learn_table_duration,
        run_lines=log_records,
        sys_tables=sys_tables,
        sys_schemas=SCHEMAS,
    )
    assert sorted(collect_tuples(result_df)) == [
        *(
            (n, "HIVE", pytest.approx(seconds), 2)
            for n, seconds in [(1, 2), (2, 10), (3, 30)]
        ),
        (5, "SQL", None, 0),
    ]
