"""Tests for relational extracts, using Spark's bundled in-memory Derby and SQLite."""

import sqlite3
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from itertools import count
from random import Random
from threading import Event

import pytest
from pyspark.sql import functions as F

from tableferry.errors import MigrationFailed, TableRejectedError, RowCountMismatchError
from tableferry.plans.migration import RelationalMigration
from tableferry.plans.verification import find_mismatched_tables
from tableferry.settings import Settings, TableOptions
from tableferry.sinks.layout import Layout
from tableferry.sources.axes import SplitAxis
from tableferry.sources.database import Database
from tableferry.sources.dialects import dialect_for
from tableferry.sources.ranges import plan_ranges
from tableferry.sources.relational import RelationalSchema
from tests.helpers import row_multiset, utc

CLIENTS_SCHEMA = (
    "id long, name string, fee decimal(19,4), day date, seen timestamp, stamp binary"
)
CLIENTS = [
    (None, None, None, None, None, None),
    (-(2**63), "", Decimal("-0.0001"), date(1753, 1, 1), utc(1970, 1, 1), b""),
    (
        2**63 - 1,
        "é ",
        Decimal(5),
        date(9999, 12, 31),
        utc(2024, 1, 1, 0, 0, 0, 1),
        b"\0\xff",
    ),
    *[(i // 2, "copy", None, None, None, None) for i in range(100)],
]

RNG = Random(0)
SPLIT_VALUES = {
    "only nulls": [None] * 2_000,
    "one value": [7] * 2_000,
    "even": list(range(-1_000, 1_000)),
    "wide gaps": [-(2**63), 2**63 - 1, *range(1_000), *range(10**15, 10**15 + 1_000)],
    "hot value": [RNG.choice([5, None, RNG.randrange(10**6)]) for _ in range(3_000)],
    "long tail": [int(RNG.paretovariate(0.5)) for _ in range(3_000)],
}


@pytest.fixture
def database(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    Database(url).execute(
        spark,
        'CREATE TABLE "crm"."odd ""name" ("word" VARCHAR(9))',
        'CREATE VIEW "crm"."a_view" AS SELECT * FROM "crm"."odd ""name"',
        'CREATE TABLE "CRM"."elsewhere" ("id" INT)',
    )
    spark.createDataFrame(CLIENTS, CLIENTS_SCHEMA).coalesce(1).write.jdbc(
        url, '"crm"."clients"'
    )
    return Database(
        url, options={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    )


@pytest.fixture
def start(spark, database, tmp_path):
    def create_migration(database=database, **options):
        roots = str(tmp_path / "work"), str(tmp_path / "targets")
        defaults = TableOptions(**options)
        settings = Settings(*roots, database=database, defaults=defaults)
        return RelationalMigration(spark, settings, "crm", "out")

    return create_migration


@pytest.fixture
def writes_meanwhile(spark, database, monkeypatch):
    """Delete rows on another connection after an extract is planned but before it is read."""
    original_write = Layout.write

    def delete_then_write(*args):
        database.execute(spark, 'DELETE FROM "crm"."clients" WHERE "id" = 3')
        original_write(*args)

    monkeypatch.setattr(Layout, "write", delete_then_write)


@pytest.mark.parametrize("values", SPLIT_VALUES.values(), ids=SPLIT_VALUES)
def test_ranges_are_balanced_and_cover_each_row_once(values):
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE t (id INTEGER, v INTEGER)")
        connection.executemany(
            "INSERT INTO t VALUES (?, ?)", zip(count(-6_000, 120), values)
        )

        def run_query(query):
            return connection.execute(query).fetchall()

        plan = plan_ranges(run_query, "t", SplitAxis("v", "v"), 8, spread=["id"])
        ranges = [
            run_query(f"SELECT id FROM t WHERE {condition}")
            for condition in plan.conditions
        ]
        assert Counter(row for rows in ranges for row in rows) == Counter(
            run_query("SELECT id FROM t")
        )
    assert plan.n_rows == len(values) and len(ranges) <= 12
    assert max(map(len, ranges)) <= 1.6 * len(values) / 8


def test_identifiers_are_quoted_per_dialect():
    assert dialect_for("jdbc:sqlserver://host").quote("a]b") == "[a]]b]"
    assert dialect_for("jdbc:postgresql://host/db").quote('a"b') == '"a""b"'


@pytest.mark.parametrize("ranges", [1, 4])
def test_migrate_schema_preserves_table_data(start, ranges):
    migration = start(ranges=ranges)
    tables = migration.migrate_schema().migrated
    assert tables == ["clients", 'odd "name']
    assert row_multiset(migration.target("clients").read()) == row_multiset(CLIENTS)
    assert row_multiset(
        migration.log.read().select("n_rows", "n_columns")
    ) == row_multiset([(103, 6), (0, 1)])
    assert find_mismatched_tables(migration, tables) == []


def test_extract_creates_one_partition_per_range(spark, database):
    source = RelationalSchema(spark, database, "crm")
    assert source.extract("clients", 4, "ID").rows.rdd.getNumPartitions() >= 4
    assert source.extract("clients", 1).rows.rdd.getNumPartitions() == 1
    with pytest.raises(TableRejectedError):
        source.extract("clients", 4, "name")


@pytest.mark.parametrize("n_rows", [10, 200_000])
@pytest.mark.parametrize("ranges, n_queries", [(1, 1), (5, 6)])
def test_query_count_depends_on_settings_not_table_size(n_rows, ranges, n_queries):
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE t (v INTEGER)")
        connection.executemany("INSERT INTO t VALUES (?)", zip(range(n_rows)))
        plan = plan_ranges(
            lambda query: connection.execute(query).fetchall(),
            "t",
            SplitAxis("v", "v"),
            ranges,
        )
    assert (len(plan.conditions), plan.n_rows) == (n_queries, n_rows)


@pytest.mark.parametrize(
    "columns, row",
    [
        ("day date", lambda n: (date(1999, 12, 1) + timedelta(n // 2),)),
        ("seen timestamp", lambda n: (utc(2024, 1, 1) + timedelta(hours=7 * n),)),
        ("fee decimal(19,4)", lambda n: (Decimal(n - 400) / 10_000,)),
        ("code decimal(30,0)", lambda n: (Decimal(n) * 10**26,)),
        (
            "hot int, fee decimal(9,2)",
            lambda n: (7 if n % 5 else None, Decimal(n) / 100),
        ),
    ],
    ids=["date", "timestamp", "fine decimal", "huge decimal", "hot value"],
)
def test_non_integer_columns_produce_balanced_ranges(spark, database, columns, row):
    rows = [row(n) for n in range(800)]
    spark.createDataFrame(rows, columns).coalesce(1).write.jdbc(
        database.url, '"crm"."keyless"'
    )
    extracted_df = RelationalSchema(spark, database, "crm").extract("keyless", 8).rows
    assert row_multiset(extracted_df) == row_multiset(rows)
    assert (
        max(row_multiset(extracted_df.select(F.spark_partition_id())).values()) <= 160
    )


@pytest.mark.parametrize(
    "row",
    [
        lambda n: (f"a long shared beginning {n}", None),
        lambda n: (
            ["", "it's", "a\\'", "é ", "{d", "漢", "A", "a"][n % 8] + str(n) * (n > 7),
            "x",
        ),
        lambda n: (["hot", "hot ", None][n % 3], str(n)),
    ],
    ids=["shared beginning", "odd characters", "hot value"],
)
def test_string_only_table_produces_balanced_ranges(spark, database, row):
    rows = [row(n) for n in range(800)]
    source_df = spark.createDataFrame(rows, "code string, note string")
    source_df.coalesce(1).write.jdbc(database.url, '"crm"."texts"')
    extract = RelationalSchema(spark, database, "crm").extract("texts", 8)
    assert row_multiset(extract.rows) == row_multiset(rows) and extract.n_rows == 800
    assert (
        max(row_multiset(extract.rows.select(F.spark_partition_id())).values()) <= 160
    )


def test_unreadable_table_does_not_block_other_tables(start, database):
    catalog_query = (
        "SELECT * FROM (VALUES ('crm', 'clients'), ('crm', 'missing')) listed (s, t)"
    )
    migration = start(replace(database, catalog_query=catalog_query))
    with pytest.raises(MigrationFailed, match="missing"):
        migration.migrate_schema()
    assert migration.dataset.tables() == ["clients"]


@pytest.mark.parametrize("ranges", [1, 8])
def test_table_is_not_published_after_concurrent_delete(
    start, writes_meanwhile, ranges
):
    migration = start(ranges=ranges)
    with pytest.raises(RowCountMismatchError, match="live"):
        migration.migrate_table("clients")
    assert migration.dataset.tables() == []


def test_live_table_is_migrated_as_point_in_time_snapshot(
    spark, start, database, writes_meanwhile
):
    migration = start(live=True)
    migration.migrate_table("clients")
    assert row_multiset(migration.target("clients").read()) == row_multiset(CLIENTS)
    assert find_mismatched_tables(migration, ["clients"]) == ["clients"]
    assert (
        spark.read.jdbc(database.url, "SYS.SYSTABLES").filter("TABLETYPE = 'T'").count()
        == 3
    )


def test_snapshot_is_transactionally_consistent_under_concurrent_writes(
    spark, start, database
):
    funds_df = spark.range(2_000).selectExpr(
        "id AS lane", "id AS owner", "100L AS balance"
    )
    funds_df.coalesce(1).write.jdbc(database.url, '"crm"."funds"')
    update_sql = 'UPDATE "crm"."funds" SET "balance" = "balance" + {}, "lane" = 1999 - "lane" WHERE {}'
    writes_started, done = Event(), Event()

    def run_transfers():
        while not done.wait(0.01):
            statements = update_sql.format(1, '"owner" < 50'), update_sql.format(
                -1, '"owner" >= 1950'
            )
            database.execute(spark, *statements)
            writes_started.set()

    migration = start(live=True)
    with ThreadPoolExecutor(1) as pool:
        writer_future = pool.submit(run_transfers)
        try:
            assert writes_started.wait(60)
            migration.migrate_table("funds")
        finally:
            done.set()
        writer_future.result()
    target_rows = migration.target("funds").read().collect()
    assert sorted(row.owner for row in target_rows) == list(range(2_000))
    assert (
        sum(row.balance for row in target_rows) == 200_000
        and max(x.balance for x in target_rows) > 100
    )


def test_configured_jdbc_driver_is_loaded_before_connecting(spark, database):
    misconfigured_db = replace(database, options={"driver": "com.example.Absent"})
    with pytest.raises(Exception, match="ClassNotFoundException"):
        misconfigured_db.execute(spark, "VALUES 1")


def test_statements_execute_atomically(spark, database):
    with pytest.raises(Exception, match="Syntax error"):
        database.execute(spark, 'DELETE FROM "crm"."clients"', "NO STATEMENT")
    assert RelationalSchema(spark, database, "crm").extract(
        "clients"
    ).rows.count() == len(CLIENTS)
