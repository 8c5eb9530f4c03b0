"""Tests that updates to a published target are idempotent and rewrite only the affected data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tableferry.operators.reconcile import compare_partitions
from tableferry.operators.snapshots import ChangeLog
from tableferry.plans import upkeep
from tableferry.plans.publishing import publish_with_quarantine
from tableferry.plans.replica import Replica
from tableferry.sinks.layout import Layout
from tableferry.sinks.target import Target
from tableferry.sinks.versions import IdempotencyKey, VersionLog
from tests.helpers import row_multiset, get_final_plan, collect_tuples, utc

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))
MONTHLY_LAYOUT = Layout("month", "MONTH", ("id",))
STORED = [(1, 1, JAN), (2, 1, FEB), (2, 1, FEB), (3, 2, MAR), (4, 2, None)]


def create_df(spark, rows, key_type="date"):
    return spark.createDataFrame(
        rows, f"id int, CTL_LAST_SOURCE_UPDATE long, month {key_type}"
    )


def get_partition_files(target, month):
    return {file for file in target.read().inputFiles() if f"month={month}" in file}


@pytest.fixture
def target(spark, tmp_path):
    published_target = Target(spark, str(tmp_path / "target"))
    published_target.overwrite(create_df(spark, STORED), MONTHLY_LAYOUT)
    return published_target


@pytest.fixture
def replica(spark, tmp_path):
    return Replica(
        Target(spark, str(tmp_path / "replica")), ChangeLog(("id",)), MONTHLY_LAYOUT
    )


def create_changes_df(spark, *rows):
    """Build CDC records from (id, write_id, op, raw key), using write_id as the commit month."""
    return spark.createDataFrame(
        [(*row, 0, utc(2024, row[1], 1)) for row in rows],
        "id int, write_id long, op string, month string, stmt_id int, committed_at timestamp",
    )


def test_append_deferred_rows_loads_later_and_null_update_times_once(spark, target):
    source_df = create_df(
        spark, [(1, 1, "202401"), (5, 3, "202404"), (6, None, "x")], "string"
    )
    for _ in range(2):
        upkeep.append_deferred_rows(
            target, source_df, F.col("ctl_last_source_update") <= 2
        )
    assert row_multiset(target.read()) == row_multiset(
        [*STORED, (5, 3, APR), (6, None, None)]
    )


def test_append_new_ids_is_idempotent_and_preserves_source_duplicates(spark, target):
    for _ in range(2):
        upkeep.append_new_ids(
            target, create_df(spark, [(1, 9, JAN), (5, 1, JAN), (5, 1, JAN)]), "id"
        )
    assert row_multiset(target.read()) == row_multiset(
        [*STORED, (5, 1, JAN), (5, 1, JAN)]
    )


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(spark, target):
    jan_files = get_partition_files(target, JAN)
    source_df = create_df(
        spark, [(1, 2, JAN), (2, 3, FEB), (2, 4, APR), (2, 4, APR), (7, 3, None)]
    )
    actions_df = upkeep.upsert_newer(target, source_df, "id")
    assert row_multiset(actions_df.filter("row_action <> 'kept'")) == row_multiset(
        [(2, 4, APR, "updated"), (7, 3, None, "inserted")]
    )
    assert get_partition_files(target, JAN) == jan_files and not get_partition_files(
        target, FEB
    )
    upkeep.upsert_newer(target, source_df, "id")
    assert target.current().number == 2


def test_refresh_rewrites_only_changed_partitions(spark, target):
    jan_files = get_partition_files(target, JAN)
    rows = [(1, 1, JAN), (2, 1, FEB), (5, 1, APR), (4, 3, None)]
    plan_df = upkeep.refresh_partitions(target, create_df(spark, rows)).select(
        "month", "refresh_action"
    )
    expected_actions = {
        JAN: "kept",
        FEB: "replaced",
        MAR: "dropped",
        APR: "added",
        None: "replaced",
    }
    assert dict(collect_tuples(plan_df)) == expected_actions
    assert (
        row_multiset(target.read()) == row_multiset(rows)
        and get_partition_files(target, JAN) == jan_files
    )
    upkeep.refresh_partitions(target, create_df(spark, rows))
    assert target.current().number == 2


def test_timestamp_partitions_are_refreshed_regardless_of_session_time_zone(
    spark, target
):
    rows = [(1, 1, utc(2024, 4, 6, 13)), (2, 1, utc(2024, 4, 6, 14))]
    target.overwrite(create_df(spark, rows, "timestamp"), Layout("month", "HOUR"))
    rows[1] = (3, *rows[1][1:])
    upkeep.refresh_partitions(target, create_df(spark, rows, "timestamp"))
    assert row_multiset(target.read()) == row_multiset(rows)


def test_compare_partitions_distinguishes_near_identical_data(spark):
    partition_pairs = [
        ([("a", None, None)], [(None, "a", None)]),
        ([("", None, None)], [(None, None, None)]),
        ([("a", "b", [1, None])], [("a", "b", [None, 1])]),
        ([("a", "b", [])], [("a", "b", None)]),
        ([("a", "b", None), ("c", "d", None)], [("a", "d", None), ("c", "b", None)]),
        ([("a", "b", None)] * 2, [("c", "d", None)] * 2),
    ]
    source_df, target_df = (
        spark.createDataFrame(
            [
                (partition_id, *row)
                for partition_id, rows in enumerate(partitions)
                for row in rows
            ],
            "part int, a string, b string, c array<int>",
        )
        for partitions in zip(*partition_pairs, strict=True)
    )
    assert row_multiset(
        compare_partitions(source_df, target_df, ["part"]).select("is_equal")
    ) == {(False,): 6}
    assert collect_tuples(
        compare_partitions(source_df, source_df.orderBy(F.desc("a")), [])
    ) == [(8, 8, True)]


def test_backfill_replaces_exactly_the_requested_range(spark, target):
    jan_files = get_partition_files(target, JAN)
    source_df = create_df(spark, [(9, 9, m) for m in (JAN, FEB, None)])
    upkeep.backfill(target, source_df, FEB, MAR)
    assert row_multiset(target.read()) == row_multiset(
        [(1, 1, JAN), (9, 9, FEB), (4, 2, None)]
    )
    assert get_partition_files(target, JAN) == jan_files
    with pytest.raises(ValueError, match="empty"):
        upkeep.backfill(target, source_df, MAR, FEB)


def test_compaction_rewrites_fragmented_partitions_and_keeps_idempotency_keys(
    spark, target
):
    jan_files = get_partition_files(target, JAN)
    idempotency_key = IdempotencyKey("stream", 0)
    target.append(create_df(spark, [(0, 3, FEB)]), receipt=idempotency_key)
    compacted = upkeep.compact(target)
    assert collect_tuples(target.read().filter(F.col("month") == FEB).select("id")) == [
        (0,),
        (2,),
        (2,),
    ]
    assert (
        len(get_partition_files(target, FEB)) == 1
        and get_partition_files(target, JAN) == jan_files
    )
    assert compacted.has_taken(idempotency_key) and upkeep.compact(target) == compacted


def test_merge_removes_updated_row_from_old_partition(spark, replica):
    replica.merge(
        create_changes_df(
            spark, (1, 1, "I", "202401"), (2, 1, "I", "202402"), (3, 1, "I", None)
        )
    )
    jan_files = get_partition_files(replica.target, JAN)
    merged_version = replica.merge(
        create_changes_df(spark, (2, 2, "U", "bad"), (3, 2, "U", "202403"))
    )
    for version in (merged_version, replica.compact()):
        month_by_id = dict(
            collect_tuples(replica.target.read(version).select("id", "month"))
        )
        assert month_by_id == {1: JAN, 2: None, 3: MAR}
    assert get_partition_files(
        replica.target, JAN
    ) == jan_files and not get_partition_files(replica.target, FEB)


def test_stale_changes_do_not_override_newer_updates_or_deletes(spark, replica):
    latest_changes = [(1, 3, "U", "202401"), (2, 3, "D", "202402")]
    replica.merge(create_changes_df(spark, *latest_changes))
    stale_df = create_changes_df(
        spark, latest_changes[0], (1, 2, "D", "202401"), (2, 2, "U", "202403")
    )
    for version in (
        replica.merge(stale_df),
        replica.compact(),
        replica.merge(stale_df),
    ):
        assert collect_tuples(replica.target.read(version)) == [(1, 3, 0, JAN)]


def test_small_batch_across_all_partitions_writes_only_a_delta(spark, replica):
    rows = [(n, 1, "I", f"2024{n % 12 + 1:02}") for n in range(2_400)]
    base_version = replica.merge(create_changes_df(spark, *rows))
    merged_version = replica.merge(
        create_changes_df(spark, *((n, 2, "U", key) for n, _, _, key in rows[:24]))
    )
    assert (
        merged_version.folders == base_version.folders
        and replica.target.read_deltas(merged_version).count() == 24
    )
    assert row_multiset(replica.target.read().select("write_id")) == {
        (1,): 2_376,
        (2,): 24,
    }
    assert "SortMergeJoin" not in get_final_plan(replica.target.read())


def test_replica_preserves_source_columns_with_internal_names(spark, replica):
    source_cols = {"_deleted": F.lit(True), "_position": F.lit("own")}
    replica.merge(
        create_changes_df(spark, (1, 1, "I", "2024"), (2, 1, "I", "2024")).withColumns(
            source_cols
        )
    )
    replica.merge(
        create_changes_df(spark, (2, 2, "D", "2024")).withColumns(source_cols)
    )
    assert collect_tuples(replica.target.read().select("id", *source_cols)) == [
        (1, True, "own")
    ]


def test_merge_by_month_reprocesses_month_with_new_changes(spark, replica):
    backlog_df = create_changes_df(spark, *((n, 3, "I", "2024") for n in range(4)))
    replica.merge_by_month(backlog_df.filter("id < 2"))
    replica.merge_by_month(backlog_df)
    assert replica.target.read().count() == 4


def test_interrupted_quarantine_reprocessing_is_exactly_once(
    spark, target, tmp_path, monkeypatch
):
    late_in_january = utc(2024, 1, 31, 23)
    rows = [(1, None, "2024"), *[(2, late_in_january, "x")] * 2, (3, None, "")]
    quarantine = Target(spark, str(tmp_path / "quarantine"))
    original_add = VersionLog.add
    source_df = spark.createDataFrame(rows, "id int, at timestamp, month string")
    publish_with_quarantine(source_df, target, quarantine, "month")

    def add_then_interrupt(log, version):
        original_add(log, version)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionLog, "add", add_then_interrupt)
        upkeep.reprocess_quarantine(target, quarantine, "at")
    assert (target.read().count(), quarantine.read().count()) == (1, 3)
    for _ in range(2):
        upkeep.reprocess_quarantine(target, quarantine, "at")
        assert row_multiset(target.read().drop("at")) == {
            (1, JAN): 1,
            (2, date(2024, 1, 31)): 2,
        }
        assert collect_tuples(quarantine.read()) == [(3, None, "", "bad_format")]


def test_merge_by_month_resumes_from_first_unprocessed_month(spark, replica):
    backlog_df = create_changes_df(
        spark, *((month, month, "I", "2024") for month in (1, 2, 3))
    )
    replica.merge_by_month(backlog_df.filter("write_id < 3"))
    replica.merge_by_month(backlog_df)
    assert replica.target.current().number == replica.target.read().count() == 3
