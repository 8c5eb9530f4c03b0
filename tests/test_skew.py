"""Tests for the skew mitigation helpers that distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from tableferry.operators.skew import (
    top_n_per_group,
    lookup_join,
    with_global_row_index,
)
from tests.helpers import LARGE_DATA_CONF, get_final_plan, collect_tuples, settings_of


@pytest.fixture
def hot_rows(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=12).select("id", key.alias("key"))


@pytest.mark.parametrize(
    "how, n_rows", [("inner", 59_999), ("left", 60_000), ("semi", 59_999), ("anti", 1)]
)
def test_skew_join_optimization_applies_between_aggregations(
    spark, hot_rows, how, n_rows
):
    # Omit one key so the anti join returns a row; Spark removes empty joins from the plan.
    counts_df = hot_rows.groupBy("key").count().filter("count > 0 AND key <> 1")
    joined_df = lookup_join(hot_rows, counts_df, ["key"], how)
    with settings_of(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(joined_df.groupBy("key").sum())
        assert joined_df.count() == n_rows


def test_lookup_join_preserves_column_order_and_never_matches_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("b", None)], "name string, key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, word string"
    )
    assert sorted(collect_tuples(lookup_join(df, lookup_df, ["key"], "left"))) == [
        ("a", 1, "one"),
        ("b", None, None),
    ]


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


@pytest.mark.parametrize("count", [1_000, 1_001])
def test_top_n_per_group_handles_hot_key_for_any_limit(hot_rows, count):
    top_df = top_n_per_group(hot_rows, ["key"], [F.desc("id")], count, "n").filter(
        "key = 0"
    )
    assert sorted(collect_tuples(top_df.select("n", "id"))) == [
        (n, 60_000 - 3 * n) for n in range(1, count + 1)
    ]


def test_lookup_join_preserves_column_on_helper_name_collision(spark):
    df = spark.range(1).withColumn("_key_hash", F.lit("own"))
    assert collect_tuples(lookup_join(df, spark.range(1), ["id"])) == [(0, "own")]


def test_global_row_index_is_contiguous_across_partitions(spark, hot_rows):
    with settings_of(spark, LARGE_DATA_CONF):
        indexed_df = with_global_row_index(hot_rows, [F.desc("key"), F.asc("id")], "n")
        rows = sorted(collect_tuples(indexed_df), key=lambda row: (-row[1], row[0]))
    assert [row[2] for row in rows] == list(range(60_000))
    assert len(indexed_df.inputFiles()) > 8
