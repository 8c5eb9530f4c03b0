"""Tests for the command-line interfaces and settings file parsing."""

import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from tableferry import cli
from tableferry.errors import SettingsError
from tableferry.jobs import cli as job_cli
from tableferry.jobs.workspace import temporary_schema
from tableferry.settings import PASSWORD_ENV_VAR, Settings, TableOptions
from tableferry.sinks.layout import Layout
from tableferry.sinks.target import Dataset
from tests.conftest import FAST_STARTUP_JVM_OPTIONS
from tests.helpers import row_multiset

PROJECT_ROOT = Path(__file__).parents[1]

HIVE_PROGRAM = """
from tableferry import cli, session

spark = session.start_session("setup", hive=True)
spark.sql(
    "CREATE TABLE calls (id int, cell string) PARTITIONED BY (day string)"
    " CLUSTERED BY (cell, id) INTO 2 BUCKETS STORED AS ORC"
)
spark.sql("INSERT INTO calls PARTITION (day = '20240229') VALUES (1, 'x')")
spark.sql("INSERT INTO calls PARTITION (day = '0024') VALUES (2, 'y')")
spark.sql("CREATE SCHEMA out")
assert cli.run() == 0 and spark.table("out.calls").count() == 2
"""


@pytest.fixture(scope="module")
def schema(spark):
    with temporary_schema(spark, "source") as name:
        for table in ("one", "two"):
            spark.sql(f"CREATE VIEW {name}.{table} AS SELECT '{table}' AS word")
        yield name


@pytest.fixture
def settings_file(tmp_path):
    path = tmp_path / "tableferry.toml"
    path.write_text(
        f"work_root = '{tmp_path}/work'\ntarget_root = '{tmp_path}/targets'\n"
    )
    return path


@pytest.fixture
def command(spark, settings_file, monkeypatch):
    monkeypatch.setenv(cli.SETTINGS_ENV_VAR, str(settings_file))
    return lambda *args: cli.run(args, spark=spark)


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "targets" / "out"))


@pytest.mark.parametrize(
    "mode, tables", [("SCHEMA", ["one", "two"]), ("anything", ["two"])]
)
def test_only_schema_mode_migrates_all_tables(command, schema, dataset, mode, tables):
    assert command(mode, "hive", schema, "out", "two") == cli.EXIT_SUCCESS
    assert dataset.tables() == tables


def test_missing_table_exits_with_failure(command, schema, dataset):
    assert command("table", "HIVE", schema, "out", "absent") == cli.EXIT_FAILED
    assert dataset.tables() == []


@pytest.mark.parametrize(
    "arguments",
    [
        ["table", "HIVE", "s", "out"],
        ["table", "FTP", "s", "out", "one"],
        ["table", "SQL", "s", "out", "one"],
        ["table", "HIVE", "s", "out", "one", "--settings", "absent.toml"],
    ],
    ids=["too few arguments", "unknown source", "no database", "no settings"],
)
def test_usage_error_exits_before_writing(command, settings_file, arguments):
    assert command(*arguments) == cli.EXIT_USAGE
    assert list(settings_file.parent.iterdir()) == [settings_file]


def test_verify_passes_only_for_migrated_tables(command, schema):
    command("table", "HIVE", schema, "out", "one")
    assert (
        command("table", "HIVE", schema, "out", "one", "--verify") == cli.EXIT_SUCCESS
    )
    assert command("schema", "HIVE", schema, "out", "-", "--verify") == cli.EXIT_FAILED


def test_subprocess_migrates_from_hive_metastore(settings_file, dataset):
    settings_file.write_text(settings_file.read_text() + "catalog_views = true")
    submit_args = f'--conf spark.driver.extraJavaOptions="{FAST_STARTUP_JVM_OPTIONS}"'
    env = {
        "PYTHONPATH": str(PROJECT_ROOT),
        "PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell",
    }
    subprocess.run(
        [sys.executable, "-c", HIVE_PROGRAM, "schema", "HIVE", "default", "out", "-"],
        cwd=settings_file.parent,
        env=os.environ | env,
        check=True,
        timeout=300,
    )
    calls = dataset.table("calls")
    assert row_multiset(calls.read()) == row_multiset(
        [(1, "x", date(2024, 2, 29)), (2, "y", date(24, 1, 1))]
    )
    assert calls.current().layout == Layout("day", "DAY", ("cell", "id"))


def test_example_settings_load_and_hide_password_in_repr(monkeypatch):
    # Dummy password, used only in this test.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-a-real-password")
    settings = Settings.from_file(PROJECT_ROOT / "tableferry.example.toml")
    assert settings.database.properties()["password"] == "not-a-real-password"
    assert "not-a-real-password" not in repr(settings)
    assert (
        settings.hive_server.url.startswith("jdbc:hive2:") and settings.control.job_type
    )
    assert settings.options_for("other") == TableOptions(ranges=16)
    assert settings.options_for("INVOICES_PRIOR") == TableOptions(
        key="month_key", ranges=16
    )


@pytest.mark.parametrize(
    "addition",
    [
        "unknown = 1",
        "tables_at_once = 0",
        "[defaults]\nranges = 0",
        "[tables.a]\nkeys = 'b'",
        "[cloud]\nproject = 'p'\ntemporary_bucket = 'b'",
        "[defaults]\non_bad_key = 'ignore'",
        "[control]",
        "not toml",
    ],
)
def test_rejects_invalid_settings(settings_file, addition):
    settings_file.write_text(settings_file.read_text() + addition)
    with pytest.raises(SettingsError):
        Settings.from_file(settings_file)


def test_runs_job_by_name_with_job_options(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    job_cli.main(
        ["approx_split_bounds", input_dir, "--ranges", "4", "--output", output_dir],
        spark,
    )
    assert spark.read.parquet(output_dir).count() == 3


def test_all_jobs_are_documented_in_help_and_readme(capsys):
    with pytest.raises(SystemExit):
        job_cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (PROJECT_ROOT / "README.md").read_text()
    for name, job in job_cli.get_all_jobs().items():
        assert job.__doc__ and name in help_text and f"`{name}`" in readme
