"""Tests for change log snapshots and version history, checked against a pure Python replay."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tableferry.operators.history import build_version_history
from tableferry.operators.snapshots import ChangeLog, get_snapshot, compute_net_changes
from tests.helpers import (
    LARGE_DATA_CONF,
    row_multiset,
    get_final_plan,
    settings_of,
    utc,
)

CHANGE_LOG = ChangeLog(keys=("shop", "item"))
SCHEMA = """
    shop string, item int, write_id long, stmt_id int, op string, committed_at timestamp, v int
"""


def at(write_id: int) -> datetime:
    return utc(2024, 1, 1) + timedelta(seconds=write_id)


@pytest.fixture(scope="module")
def changes():
    """Generate changes for one hot key, one heavily duplicated record and many ordinary keys."""
    rng = Random(1)
    versions = {("hot", 0, rng.randrange(900), rng.randrange(2)) for _ in range(900)}
    versions |= {
        ("cold", rng.randrange(200), rng.randrange(900), 0) for _ in range(500)
    }
    rows = [
        (*version, rng.choice("IUUD"), at(version[2]), rng.choice([None, 1]))
        for version in sorted(versions)
    ]
    rows += rng.choices(rows, k=300) + [("copied", 0, 5, 0, "I", at(5), 1)] * 700
    rng.shuffle(rows)
    return rows


def replay_changes(changes, max_write_id):
    state = {
        row[:2]: row
        for row in sorted(changes, key=lambda row: row[:4])
        if row[2] <= max_write_id
    }
    return {key: row for key, row in state.items() if row[4] != "D"}


def test_snapshot_as_of_timestamp_matches_replay(spark, changes):
    snapshot_df = get_snapshot(
        spark.createDataFrame(changes, SCHEMA), CHANGE_LOG, as_of=at(450)
    )
    assert row_multiset(snapshot_df) == row_multiset(
        [(*row[:4], row[6]) for row in replay_changes(changes, 450).values()]
    )


def test_snapshot_rejects_naive_timestamp(spark):
    with pytest.raises(ValueError, match="time zone"):
        get_snapshot(
            spark.createDataFrame([], SCHEMA), CHANGE_LOG, as_of=datetime(2024, 1, 1)
        )


def test_snapshot_prunes_old_versions_before_single_shuffle(spark, changes):
    plan = get_final_plan(
        get_snapshot(spark.createDataFrame(changes, SCHEMA), CHANGE_LOG)
    )
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_applying_net_changes_produces_next_snapshot(spark, changes):
    state, expected = (
        {k: row[6] for k, row in replay_changes(changes, n).items()} for n in (300, 600)
    )
    net_changes_df = compute_net_changes(
        spark.createDataFrame(changes, SCHEMA), CHANGE_LOG, at(300), at(600), ["v"]
    )
    for row in net_changes_df.collect():
        key = row.shop, row.item
        assert (key in state) == (row.net_op != "I")
        if row.net_op == "D":
            del state[key]
        else:
            assert state.get(key, "absent") != row.new.v
            state[key] = row.new.v
    assert state == expected


@pytest.mark.parametrize("span_rows", [1, 25, 10**9])
def test_history_is_independent_of_span_size(spark, changes, span_rows):
    latest_per_write = {
        row[:3]: row for row in sorted(changes, key=lambda row: row[:4])
    }.values()
    expected = []
    for _, group in groupby(latest_per_write, key=lambda row: row[:2]):
        versions = list(group)
        end_times = [row[5] for row in versions[1:]] + [None]
        expected += [
            (*r[:3], r[5], end, r[6])
            for r, end in zip(versions, end_times)
            if r[4] != "D"
        ]
    history_df = build_version_history(
        spark.createDataFrame(changes, SCHEMA), CHANGE_LOG, span_rows
    )
    assert row_multiset(history_df) == row_multiset(expected)
    assert ("bucketizer" in get_final_plan(history_df).lower()) == (span_rows < 10**9)


def test_history_distributes_hot_key_across_partitions(spark, tmp_path):
    is_hot = F.col("id") % 3 == 0
    spark.range(60_000).select(
        F.lit("any").alias("shop"),
        F.when(is_hot, 0).otherwise(F.col("id")).alias("item"),
        F.col("id").alias("write_id"),
        F.lit(0).alias("stmt_id"),
        F.lit("U").alias("op"),
        F.timestamp_seconds("id").alias("committed_at"),
    ).write.parquet(str(tmp_path / "changes"))
    with settings_of(spark, LARGE_DATA_CONF):
        history_df = build_version_history(
            spark.read.parquet(str(tmp_path / "changes")), CHANGE_LOG, 500
        )
        rows = history_df.select(
            "item", F.unix_seconds("valid_to"), F.spark_partition_id()
        ).collect()
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) < 6_000
    end_time_counts = Counter(end for item, end, _ in rows if item == 0)
    assert end_time_counts == Counter([*range(3, 60_000, 3), None])
