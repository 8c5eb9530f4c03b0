"""Tests for warehouse migrations, using real partitioned and bucketed catalog tables."""

import logging
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

import pytest

from tableferry.errors import (
    MigrationFailed,
    SettingsError,
    TableRejectedError,
    InvalidOffsetError,
)
from tableferry.jobs.workspace import temporary_schema
from tableferry.operators.snapshots import ChangeLog
from tableferry.plans.migration import SchemaReport, WarehouseMigration
from tableferry.plans.verification import find_mismatched_tables
from tableferry.settings import Settings, TableOptions
from tableferry.sinks.layout import Layout
from tableferry.sinks.stage import Stage
from tableferry.sinks.versions import VersionLog
from tableferry.sources.control import ControlTable
from tableferry.sources.database import Database
from tableferry.sources.warehouse import LAYOUT_PROPERTY, SourceLayout, WarehouseSchema
from tests.helpers import row_multiset, collect_tuples

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
SALES = [
    (1, "b", 5, "202401"),
    (2, "a", 6, "202402"),
    (3, "a", None, "n/a"),
    (4, "c", 1, None),
]
DATED_SALES = [
    (1, "b", 5, JANUARY),
    (2, "a", 6, FEBRUARY),
    (3, "a", None, None),
    (4, "c", 1, None),
]
VALID_TABLES = ["changes", "plain", "recent", "sales"]
INVALID_TABLES = ["by_method", "two_keys"]


@pytest.fixture(scope="module")
def schema(spark):
    with temporary_schema(spark, "source") as name:
        sales_schema = (
            "id int, `shop name` string, CTL_LAST_SOURCE_UPDATE long, Month string"
        )
        sales_df = spark.createDataFrame(SALES, sales_schema).coalesce(1)
        writer = (
            sales_df.write.format("orc")
            .partitionBy("Month")
            .bucketBy(2, "shop name", "id")
        )
        writer.saveAsTable(f"{name}.sales")
        sales_df.write.partitionBy("id", "Month").saveAsTable(f"{name}.two_keys")
        sales_df.write.partitionBy("shop name").saveAsTable(f"{name}.by_method")
        sales_df.write.saveAsTable(f"{name}.plain")
        sales_df.write.saveAsTable(f"{name}.plain_bigQuery_temp")
        spark.sql(
            f"CREATE VIEW {name}.recent AS SELECT id FROM {name}.plain WHERE id > 2"
        )
        layout_value = SourceLayout(change_log=ChangeLog(("id",))).to_property()
        spark.sql(
            f"CREATE VIEW {name}.changes TBLPROPERTIES ('{LAYOUT_PROPERTY}' = '{layout_value}') AS"
            " SELECT *, 0 AS stmt_id, now() AS committed_at FROM VALUES"
            " (1, 1, 'I', 'old'), (1, 2, 'U', 'new'), (2, 1, 'I', 'gone'), (2, 2, 'D', NULL)"
            " AS log(id, write_id, op, note)"
        )
        sales_df.createOrReplaceTempView("passing_view")
        yield name
        spark.catalog.dropTempView("passing_view")


@pytest.fixture
def settings(tmp_path):
    return Settings(str(tmp_path / "work"), str(tmp_path / "targets"))


@pytest.fixture
def start(spark, schema, settings):
    """Return a factory that creates a migration with optional settings overrides."""

    def create_migration(run_id=None, dataset="out", **overrides):
        return WarehouseMigration(
            spark, replace(settings, **overrides), schema, dataset, run_id
        )

    return create_migration


@contextmanager
def failing_to_publish(monkeypatch, error, table=""):
    """Raise `error` after a table's files are written, instead of committing the new version."""
    original_add = VersionLog.add

    def add_or_fail(log, version):
        if log.folder.path.endswith(f"{table}/versions"):
            raise error
        original_add(log, version)

    with monkeypatch.context() as patch:
        patch.setattr(VersionLog, "add", add_or_fail)
        yield


def create_control_table(spark, base_dir, offset_type, offset_id, offset_date):
    control_schema = """
        mapping_name string, ctl_ref_offset_type string, ctl_ref_offset_id long,
        ctl_ref_offset_date string
    """
    path = str(base_dir / "control")
    spark.createDataFrame(
        [("M_Full_Sales", offset_type, offset_id, offset_date)], control_schema
    ).write.parquet(path)
    return ControlTable(path, "parquet")


def test_listing_includes_views_but_excludes_staging_tables_and_temp_views(
    spark, schema
):
    assert WarehouseSchema(spark, schema).tables() == sorted(
        VALID_TABLES + INVALID_TABLES
    )


def test_layout_preserves_catalog_column_order(spark, schema):
    source = WarehouseSchema(spark, schema)
    assert source.layout("sales") == SourceLayout(("Month",), ("shop name", "id"))
    assert source.layout("two_keys") == SourceLayout(("id", "Month"))
    assert source.layout("plain") == SourceLayout()
    assert source.layout("recent") == SourceLayout(is_view=True)


def test_views_are_exported_when_hive_server_is_configured(spark, schema):
    for server, expected in [
        (None, []),
        (Database("jdbc:hive2://example.com"), ["recent"]),
    ]:
        source = WarehouseSchema(spark, schema, server)
        assert [
            t for t in VALID_TABLES if source.needs_export(source.layout(t))
        ] == expected


def test_acid_table_requires_staging_through_hive(spark, schema, settings):
    class FakeHiveServer:
        def execute(self, session, statement):
            session.sql(statement.replace("STORED AS", "USING"))

    with temporary_schema(spark, "acid") as name:
        spark.sql(
            f"CREATE TABLE {name}.sales USING orc PARTITIONED BY (Month)"
            f" TBLPROPERTIES (transactional = 'TRUE') AS SELECT * FROM {schema}.plain"
        )
        with pytest.raises(TableRejectedError, match="hive_server"):
            WarehouseMigration(spark, settings, name, "out").migrate_table("sales")
        hive_settings = replace(settings, hive_server=FakeHiveServer())
        migration = WarehouseMigration(spark, hive_settings, name, "out")
        migration.migrate_table("sales")
        with pytest.raises(TableRejectedError, match="misread"):
            migration.expected_rows("sales", None)
        assert (
            spark.sql(f"SHOW TABLES IN {name}").filter("NOT isTemporary").count() == 1
        )
    assert row_multiset(migration.target("sales").read()) == row_multiset(DATED_SALES)
    assert not migration.stages.names()


@pytest.mark.parametrize("staged", [True, False])
def test_migration_converts_key_to_date_and_is_idempotent(start, staged):
    for _ in range(2):
        migration = start(defaults=TableOptions(staged=staged))
        outcome = migration.migrate_table("sales")
    target = migration.target("sales")
    assert row_multiset(target.read()) == row_multiset(DATED_SALES)
    assert target.current().layout == Layout("Month", "MONTH", ("shop name", "id"))
    assert (outcome.n_rows, outcome.n_bad_keys, outcome.granularity) == (4, 1, "MONTH")
    assert not migration.stages.names()


def test_error_policy_rejects_table_with_bad_key(start):
    migration = start(defaults=TableOptions(on_bad_key="error"))
    with pytest.raises(TableRejectedError, match="1 values"):
        migration.migrate_table("sales")
    assert migration.dataset.tables() == []


def test_migrates_table_without_valid_keys_when_not_required(start):
    outcome = start(defaults=TableOptions(needs_valid_key=False)).migrate_table(
        "by_method"
    )
    assert (outcome.n_rows, outcome.n_bad_keys, outcome.granularity) == (4, 4, "MONTH")


def test_quarantines_rows_with_bad_keys(spark, start):
    migration = start(defaults=TableOptions(on_bad_key="quarantine"))
    assert migration.migrate_table("sales").n_rows == 3
    for name in ("sales_quarantine", "_quarantine"):
        migration.target(name).overwrite(spark.range(1))
    assert row_multiset(migration.target("sales").read()) == row_multiset(
        [*DATED_SALES[:2], DATED_SALES[3]]
    )
    assert collect_tuples(migration.quarantine("sales").read()) == [
        (*SALES[2], "bad_format")
    ]
    assert find_mismatched_tables(migration, ["sales"]) == []


@pytest.mark.parametrize("on_bad_key", ["null", "quarantine"])
def test_rejects_table_without_valid_keys_before_writing(
    start, monkeypatch, on_bad_key
):
    monkeypatch.delattr(Stage, "write")
    for staged in (True, False):
        migration = start(defaults=TableOptions(on_bad_key=on_bad_key, staged=staged))
        with pytest.raises(TableRejectedError, match="no value"):
            migration.migrate_table("by_method")
    assert migration.dataset.tables() == migration.quarantines.tables() == []


def test_date_partition_key_is_migrated_unchanged(spark, settings):
    df = spark.createDataFrame([(1, JANUARY), (2, None)], "id int, dt date")
    with temporary_schema(spark, "dated") as name:
        df.write.partitionBy("dt").saveAsTable(f"{name}.visits")
        migration = WarehouseMigration(spark, settings, name, "out")
        assert migration.migrate_table("visits").granularity == "DAY"
    assert row_multiset(migration.target("visits").read()) == row_multiset(df)


def test_table_names_are_case_insensitive(start):
    migration = start()
    assert [
        migration.migrate_table(name).table_name for name in ("plain", "PLAIN")
    ] == ["plain"] * 2
    assert migration.dataset.tables() == ["plain"]


def test_table_in_missing_schema_is_logged_as_failed(spark, settings):
    migration = WarehouseMigration(spark, settings, "no_such_schema", "out")
    with pytest.raises(Exception, match="NOT_FOUND"):
        migration.migrate_table("plain")
    assert migration.log.read().first().status == "failed"


def test_cluster_columns_can_be_overridden(start):
    migration = start(defaults=TableOptions(cluster=["ID"]))
    migration.migrate_table("sales")
    assert migration.target("sales").current().layout.cluster_fields == ("id",)


def test_run_log_records_full_error_message(start, monkeypatch):
    migration = start()
    with failing_to_publish(
        monkeypatch, OSError("first line\nsecond line")
    ), pytest.raises(OSError):
        migration.migrate_table("plain")
    assert migration.log.read().first().error_text == "OSError: first line\nsecond line"


def test_change_log_is_migrated_as_latest_snapshot(start):
    migration = start()
    migration.migrate_table("changes")
    assert collect_tuples(migration.target("changes").read()) == [(1, "new")]


def test_offset_cutoff_is_applied_and_logged(spark, start, tmp_path):
    migration = start(control=create_control_table(spark, tmp_path, "id", 5, None))
    migration.migrate_table("sales")
    assert row_multiset(migration.target("sales").read()) == row_multiset(
        [DATED_SALES[0], DATED_SALES[3]]
    )
    log_df = migration.log.read().select("n_rows", "n_bad_keys", "offset_value")
    assert collect_tuples(log_df) == [(2, 0, "5")]


def test_rejects_incompatible_offset_before_staging(
    spark, start, tmp_path, monkeypatch
):
    monkeypatch.delattr(Stage, "write")
    migration = start(
        control=create_control_table(spark, tmp_path, "date", None, "2024-01-01")
    )
    with pytest.raises(InvalidOffsetError):
        migration.migrate_table("sales")


def test_missing_control_table_logs_warning_and_migrates_all_rows(start):
    migration = start(control=ControlTable("no_such_table"))
    migration.migrate_table("plain")
    log_entry = migration.log.read().first()
    assert (log_entry.status, log_entry.n_rows) == ("success", 4)
    assert "no_such_table" in log_entry.warning_text


def test_multiple_partition_columns_require_explicit_key(start):
    for options in (TableOptions(), TableOptions(key="shop name")):
        with pytest.raises(TableRejectedError):
            start(defaults=options).migrate_table("two_keys")
    migration = start(tables={"TWO_KEYS": TableOptions(key="month")})
    assert not migration.target("two_keys").folder.exists()
    migration.migrate_table("two_keys")
    assert migration.target("two_keys").read().dtypes[-2:] == [
        ("id", "int"),
        ("Month", "date"),
    ]


def test_schema_migration_continues_after_failures_then_raises(spark, start, caplog):
    migration = start()
    migration.dataset.table("by_method").overwrite(spark.range(1))
    with caplog.at_level(logging.INFO, "tableferry"), pytest.raises(
        MigrationFailed
    ) as exc_info:
        migration.migrate_schema()
    assert exc_info.value.tables == INVALID_TABLES
    log_rows = migration.log.read().collect()
    assert (
        sorted(row.table_name for row in log_rows if row.status == "success")
        == VALID_TABLES
    )
    assert (
        sorted(row.table_name for row in log_rows if row.error_text) == INVALID_TABLES
    )
    assert collect_tuples(migration.target("by_method").read()) == [(0,)]
    assert not migration.stages.names()
    assert {"running : sales", "success : sales"} <= set(caplog.messages)
    assert any(line.startswith("Failed : two_keys : ") for line in caplog.messages)


def test_resumed_run_skips_completed_tables_and_cleans_up(start, monkeypatch):
    interrupted = start()
    interrupted.migrate_table("plain")
    with failing_to_publish(monkeypatch, KeyboardInterrupt), pytest.raises(
        KeyboardInterrupt
    ):
        interrupted.migrate_table("sales")
    assert interrupted.stages.names() and not interrupted.target("sales").exists()

    resumed = start(interrupted.run_id)
    monkeypatch.setattr(resumed.source, "tables", lambda: ["plain", "recent", "sales"])
    assert resumed.migrate_schema() == SchemaReport(
        ["recent", "sales"], skipped=["plain"]
    )
    assert resumed.target("plain").current().number == 1
    assert row_multiset(resumed.target("sales").read()) == row_multiset(DATED_SALES)
    assert not resumed.stages.names() and not resumed.target("sales").unused_loads()


def test_run_log_retains_failure_after_successful_retry(start):
    first_run = start()
    with pytest.raises(TableRejectedError):
        first_run.migrate_table("two_keys")
    start(first_run.run_id, defaults=TableOptions(key="Month")).migrate_table(
        "two_keys"
    )
    assert row_multiset(first_run.log.read().select("status")) == row_multiset(
        [("failed",), ("success",)]
    )
    assert collect_tuples(first_run.log.latest(first_run.run_id).select("status")) == [
        ("success",)
    ]


def test_new_run_cleans_up_after_interrupted_run(spark, start, monkeypatch):
    with failing_to_publish(monkeypatch, KeyboardInterrupt), pytest.raises(
        KeyboardInterrupt
    ):
        start().migrate_table("sales")
    rerun = start()
    rerun.dataset.table("sales").overwrite(spark.range(1))
    assert rerun.stages.names() and rerun.target("sales").unused_loads()
    rerun.migrate_table("sales")
    assert row_multiset(rerun.target("sales").read()) == row_multiset(DATED_SALES)
    assert (
        rerun.stages.names()
        == rerun.claims.names()
        == rerun.target("sales").unused_loads()
        == []
    )


def test_reports_active_run_and_preserves_its_staging_data(spark, start):
    with start("night.run-1").workplace("plain") as workspace:
        staged_df = workspace.stage.write(spark.range(1))
        migration = start()
        migration.migrate_table("plain")
        assert migration.unfinished_runs() == ["night.run-1"] and staged_df.count() == 1


def test_table_group_is_published_atomically(spark, start, monkeypatch):
    interrupted = start()
    failed = start()
    completed = start()
    plain = interrupted.dataset.table("plain")
    sales = interrupted.dataset.table("sales")
    plain.overwrite(spark.range(1))
    with failing_to_publish(monkeypatch, SystemExit, "sales"), pytest.raises(
        SystemExit
    ):
        interrupted.migrate_group(["plain", "sales"])
    assert (
        plain.read().count() == 1 and not sales.exists() and interrupted.stages.names()
    )

    with pytest.raises(MigrationFailed, match="by_method"):
        failed.migrate_group(["plain", "sales", "by_method"])
    assert plain.read().count() == 1 and not sales.exists()
    assert failed.stages.names() == plain.unused_loads() == sales.unused_loads() == []
    statuses = dict(collect_tuples(failed.log.read().select("table_name", "status")))
    assert statuses == {"plain": "withheld", "sales": "withheld", "by_method": "failed"}

    assert [
        outcome.n_rows for outcome in completed.migrate_group(["plain", "SALES"])
    ] == [4, 4]
    assert row_multiset(plain.read()) == row_multiset(SALES) and row_multiset(
        sales.read()
    ) == row_multiset(DATED_SALES)


def test_catalog_views_expose_targets_under_dataset_name(spark, start):
    with pytest.raises(SettingsError):
        start(dataset="no_such_schema", catalog_views=True)
    with temporary_schema(spark, "dataset") as dataset:
        start(dataset=dataset, catalog_views=True).migrate_table("sales")
        assert row_multiset(spark.table(f"{dataset}.sales")) == row_multiset(
            DATED_SALES
        )


def test_verification_detects_changed_value_dropped_column_and_missing_target(start):
    migration = start()
    for table in ("sales", "plain", "changes"):
        migration.migrate_table(table)
    assert find_mismatched_tables(migration, VALID_TABLES) == ["recent"]
    sales = migration.target("sales")
    plain = migration.target("plain")
    sales.overwrite(sales.read().replace("c", "C"))
    plain.overwrite(plain.read().drop("Month"))
    assert find_mismatched_tables(migration, VALID_TABLES) == [
        "plain",
        "recent",
        "sales",
    ]
