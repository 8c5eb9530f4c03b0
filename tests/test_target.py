"""Tests for versioned targets: readers see a consistent snapshot even if writes fail or conflict."""

from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tableferry.errors import (
    ConcurrentWriteError,
    LoadRejectedError,
    VersionNotFoundError,
)
from tableferry.plans.publishing import publish_by_period, publish_with_quarantine
from tableferry.sinks.layout import Layout
from tableferry.sinks.manifest import build_partition_manifest, compute_target_totals
from tableferry.sinks.release import Release
from tableferry.sinks.target import Dataset, Target
from tableferry.sinks.versions import IdempotencyKey
from tests.helpers import (
    LARGE_DATA_CONF,
    row_multiset,
    get_final_plan,
    collect_tuples,
    settings_of,
    utc,
)

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
DAILY_LAYOUT = Layout("day", "DAY", ("n",))
ROWS = [(1, MARCH), (1, MARCH), (2, APRIL), (3, None)]


def create_df(spark, rows):
    return spark.createDataFrame(rows, "n int, day date")


@pytest.fixture
def target(spark, tmp_path):
    published_target = Target(spark, str(tmp_path / "table"))
    published_target.overwrite(create_df(spark, ROWS), DAILY_LAYOUT, required=["n"])
    return published_target


def loads(target):
    return (target.folder / "data").names()


def test_reading_unpublished_target_raises(spark, tmp_path):
    with pytest.raises(VersionNotFoundError):
        Target(spark, str(tmp_path)).read()


def test_totals_count_date_partitions_and_null_partition_rows(spark, target):
    assert collect_tuples(compute_target_totals(target, ["n"])) == [(4, 2, 1, 7)]
    target.overwrite(create_df(spark, ROWS))
    assert collect_tuples(compute_target_totals(target)) == [(4, 0, 0)]


def test_empty_target_preserves_schema_and_layout(spark, target):
    target.overwrite(create_df(spark, []), DAILY_LAYOUT, expected_rows=0)
    assert target.read().dtypes == [("n", "int"), ("day", "date")]
    assert target.read().isEmpty() and target.current().layout == DAILY_LAYOUT


def test_target_can_be_overwritten_from_itself(target):
    snapshot_df = target.read()
    target.overwrite(snapshot_df.filter("n > 1"), DAILY_LAYOUT)
    assert row_multiset(target.read()) == row_multiset(ROWS[2:])
    assert row_multiset(snapshot_df) == row_multiset(ROWS)


@pytest.mark.parametrize(
    "load",
    [
        lambda spark, target: target.overwrite(
            create_df(spark, ROWS), DAILY_LAYOUT, expected_rows=5
        ),
        lambda spark, target: target.append(create_df(spark, [(None, MARCH)])),
        lambda spark, target: target.append(create_df(spark, ROWS).drop("n")),
        lambda spark, target: target.append(
            spark.createDataFrame(ROWS, "n long, day date")
        ),
        lambda spark, target: target.replace_partitions(create_df(spark, ROWS), {None}),
    ],
    ids=["wrong count", "null", "missing field", "changed type", "stray partition"],
)
def test_rejected_load_leaves_target_unchanged(spark, target, load):
    loads_before = loads(target)
    with pytest.raises(LoadRejectedError):
        load(spark, target)
    assert (
        row_multiset(target.read()) == row_multiset(ROWS)
        and loads(target) == loads_before
    )


def test_partial_write_failure_leaves_target_unchanged(spark, target):
    loads_before = loads(target)
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        target.overwrite(failing_df)
    assert (
        row_multiset(target.read()) == row_multiset(ROWS)
        and loads(target) == loads_before
    )


def test_task_retry_does_not_duplicate_rows(spark, target):
    def fail_first_attempt(batches):
        from pyspark import TaskContext

        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = spark.range(1_000, numPartitions=2)
    target.overwrite(df.mapInArrow(fail_first_attempt, df.schema), expected_rows=1_000)
    assert row_multiset(target.read()) == row_multiset(df)


def test_write_from_stale_base_version_is_rejected(spark, target):
    base_version = target.current()
    Target(spark, target.folder.path).append(create_df(spark, [(4, MARCH)]))
    with pytest.raises(ConcurrentWriteError):
        target.append(create_df(spark, [(5, MARCH)]), base=base_version)
    assert row_multiset(target.read()) == row_multiset([*ROWS, (4, MARCH)])


def test_append_matches_columns_by_name_and_evolves_schema(spark, target):
    df = spark.createDataFrame([("x", APRIL, None)], "note string, DAY date, N int")
    version = target.append(df, required=["note"])
    assert version.schema.names == ["n", "day", "note"]
    assert all(field.nullable for field in version.schema)
    assert row_multiset(target.read()) == row_multiset(
        [(*row, None) for row in ROWS] + [(None, APRIL, "x")]
    )


def test_append_is_idempotent_per_writer_and_batch(spark, target):
    for writer_id, batch_id in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]:
        target.append(
            create_df(spark, [(9, MARCH)]), receipt=IdempotencyKey(writer_id, batch_id)
        )
    assert target.read().filter("n = 9").count() == 3


def test_multiple_loads_use_single_scan_with_partition_pruning(spark, target):
    target.append(create_df(spark, ROWS))
    plan = get_final_plan(target.read().filter(F.col("day") == MARCH))
    assert plan.count("FileScan") == 1 and "PartitionFilters: [isnotnull(day" in plan


@pytest.mark.parametrize("chosen", [set(), {None}, {str(MARCH)}, {str(APRIL), None}])
def test_rows_in_and_rows_outside_are_complementary(target, chosen):
    selected_rows = [row for row in ROWS if (row[1] and str(row[1])) in chosen]
    assert row_multiset(DAILY_LAYOUT.rows_in(target.read(), chosen)) == row_multiset(
        selected_rows
    )
    assert row_multiset(
        DAILY_LAYOUT.rows_outside(target.read(), chosen)
    ) == row_multiset(ROWS) - row_multiset(selected_rows)


def test_rows_in_prunes_unselected_partitions(target):
    plan = get_final_plan(DAILY_LAYOUT.rows_in(target.read(), {str(APRIL), None}))
    assert "PartitionFilters: []" not in plan and "DataFilters: []" in plan


def test_rollback_restores_rows_schema_and_layout(spark, target):
    first_version = target.current()
    for number in range(2, 7):
        assert (
            target.overwrite(spark.range(number)).number
            == target.current().number
            == number
        )
    assert target.read(target.rollback()).count() == 5
    restored = target.rollback(1)
    assert (restored.schema, restored.layout) == (
        first_version.schema,
        first_version.layout,
    )
    assert row_multiset(target.read()) == row_multiset(ROWS)
    assert max(collect_tuples(target.history()))[:2] == (8, "rollback")
    assert len(target.unused_loads(keep_versions=2)) == 4


def test_repeated_rollbacks_revert_one_load_at_a_time(spark, target):
    target.overwrite(spark.range(2))
    target.overwrite(spark.range(3))
    assert [target.read(target.rollback()).count() for _ in range(2)] == [2, len(ROWS)]
    with pytest.raises(VersionNotFoundError):
        target.rollback()


def test_release_commits_atomically_and_survives_directory_move(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "set"))
    dataset.table("a").overwrite(spark.range(1))
    with Release(dataset.folder) as release:
        for name in "ab":
            release.hold(dataset.table(name)).overwrite(spark.range(2))
        assert dataset.tables() == ["a"] and dataset.table("a").read().count() == 1
    moved = Dataset(spark, str((tmp_path / "set").rename(tmp_path / "moved")))
    counts = [
        moved.table(name).read(version).count()
        for name, version in moved.snapshot("ab").items()
    ]
    assert counts == [2, 2]


def test_concurrent_write_aborts_entire_release(spark, target, tmp_path):
    other_target = Target(spark, str(tmp_path / "other"))
    with pytest.raises(ConcurrentWriteError), Release(other_target.folder) as release:
        for release_target in (target, other_target):
            release.hold(release_target).overwrite(spark.range(2))
        target.append(create_df(spark, [(4, MARCH)]))
    assert (
        row_multiset(target.read()) == row_multiset([*ROWS, (4, MARCH)])
        and not other_target.exists()
    )
    assert row_multiset(target.read(target.rollback())) == row_multiset(ROWS)


def test_first_version_cannot_be_rolled_back(target):
    with pytest.raises(VersionNotFoundError):
        target.rollback()


def test_tables_with_special_character_names_stay_in_dataset_directory(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "set"))
    table_names = ["../up", "_hidden", "a b=*", "ü%2F"]
    df = create_df(spark, ROWS).toDF("a.b", "the day=1")
    for name in table_names:
        dataset.table(name).overwrite(df, Layout("the day=1", "DAY", ("a.b",)))
        assert row_multiset(dataset.table(name).read()) == row_multiset(ROWS)
    assert sorted(dataset.tables()) == table_names
    assert [path.name for path in tmp_path.iterdir()] == ["set"]


def test_skewed_partition_is_split_across_tasks_and_stays_sorted(spark, target):
    day = F.date_add(
        F.lit(MARCH), F.greatest(F.col("id") % 30 - 10, F.lit(0)).cast("int")
    )
    cluster_key = F.when(F.col("id") % 7 > 0, F.hash("id"))
    df = spark.range(60_000, numPartitions=12).select(
        "id", cluster_key.alias("n"), day.alias("day")
    )
    with settings_of(spark, LARGE_DATA_CONF):
        target.overwrite(df, DAILY_LAYOUT)
    manifest = {
        row.day: row for row in build_partition_manifest(target, "id").collect()
    }
    assert manifest[MARCH].n_rows == 22_000 and manifest[MARCH].n_files >= 6
    assert sum(row.n_files for row in manifest.values()) == len(
        target.read().inputFiles()
    )
    assert not any(row.n_unsorted for row in manifest.values())
    by_file = target.read().filter(F.col("day") == MARCH).groupBy("_metadata.file_path")
    key_ranges = sorted(
        collect_tuples(by_file.agg(F.min("n"), F.max("n")).drop("file_path").dropna())
    )
    assert all(prev[1] <= curr[0] for prev, curr in pairwise(key_ranges))


def test_manifest_detects_unsorted_files(spark, target, monkeypatch):
    monkeypatch.setattr(Layout, "arrange", lambda self, df: df.coalesce(1))
    target.overwrite(
        create_df(spark, [(n, MARCH) for n in (1, None, 3, 2)]), DAILY_LAYOUT
    )
    assert build_partition_manifest(target, "n").first().n_unsorted == 2


@pytest.mark.parametrize("layout", [Layout(cluster_fields=("n",)), DAILY_LAYOUT])
def test_skewed_cluster_key_spans_multiple_files(spark, target, layout):
    df = spark.range(60_000, numPartitions=12).withColumn(
        "n", (F.col("id") < 0).cast("int")
    )
    with settings_of(spark, LARGE_DATA_CONF):
        target.overwrite(df.withColumn("day", F.lit(MARCH)), layout)
    assert len(target.read().inputFiles()) >= 6


def test_hourly_partitions_are_independent_of_dst_and_session_time_zone(spark, target):
    # A DST change gives these two instants the same local time in the session time zone.
    instants = [utc(2024, 4, 6, 13, 30), utc(2024, 4, 6, 14, 30)]
    df = spark.createDataFrame([(ts,) for ts in instants], "at timestamp")
    publish_by_period(df, target, "at", "HOUR")
    with settings_of(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        assert row_multiset(target.read()) == row_multiset(
            [(ts, ts.replace(minute=0)) for ts in instants]
        )
    assert len(target.current().folders) == 2


def test_unsupported_granularity_is_rejected(spark, target):
    with pytest.raises(ValueError, match="granularity"):
        publish_by_period(
            spark.createDataFrame([], "at timestamp"), target, "at", "WEEK"
        )


def test_every_row_is_published_or_quarantined(spark, target, tmp_path):
    raw_keys = ["20240301", None, "20240230", ""]
    quarantine = Target(spark, str(Path(tmp_path, "quarantine")))
    df = spark.createDataFrame(list(enumerate(raw_keys)), "n int, day string")
    publish_with_quarantine(df, target, quarantine, "day")
    assert row_multiset(target.read()) == row_multiset([(0, MARCH), (1, None)])
    assert row_multiset(quarantine.read()) == row_multiset(
        [(2, "20240230", "no_such_date"), (3, "", "bad_format")]
    )
