"""Tests that a target's catalog view returns the same schema and rows as a direct read."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tableferry.jobs.workspace import temporary_schema
from tableferry.sinks.deltas import RowVersions
from tableferry.sinks.layout import Layout
from tableferry.sinks.target import Target
from tests.helpers import row_multiset, get_final_plan, utc

DAY = "the, day}"
DAILY_LAYOUT = Layout(DAY, "DAY")
MARCH = date(2024, 3, 1)


@pytest.fixture
def view(spark):
    with temporary_schema(spark, "dataset") as schema_name:
        yield f"{schema_name}.shown"


@pytest.fixture
def target(spark, view, tmp_path):
    return Target(spark, str(tmp_path / "it's 100%"), view=view)


def create_df(spark, *days, day_type="date"):
    rows = [((index,), day) for index, day in enumerate(days)]
    return spark.createDataFrame(rows, f"`a.b` struct<`c d`: int>, `{DAY}` {day_type}")


def assert_view_matches_target(view, target):
    view_df = target.spark.table(view)
    target_df = target.read()
    assert view_df.dtypes == target_df.dtypes and row_multiset(view_df) == row_multiset(
        target_df
    )


def test_view_matches_target_after_each_write_operation(spark, view, target):
    df = create_df(spark, MARCH, date(1, 1, 1), None)
    base_df = df.withColumns({"n": F.lit(1), "gone": F.col(DAY).isNull()})
    delta_df = df.withColumns({"n": F.lit(2), "gone": F.col(DAY) == MARCH})
    operations = [
        lambda: target.overwrite(df, DAILY_LAYOUT),
        lambda: target.append(create_df(spark, MARCH).withColumn("note", F.lit("x"))),
        lambda: target.replace_partitions(create_df(spark), {str(MARCH)}),
        lambda: target.rollback(),
        lambda: target.overwrite(df),
        lambda: target.overwrite(
            base_df, DAILY_LAYOUT, row_versions=RowVersions(("a.b",), ("n",), "gone")
        ),
        lambda: target.add_delta(delta_df, None, target.current()),
        lambda: target.overwrite(create_df(spark, None), DAILY_LAYOUT),
        lambda: target.overwrite(create_df(spark), DAILY_LAYOUT),
        lambda: target.overwrite(
            create_df(spark, utc(2024, 4, 6, 14), day_type="timestamp"), DAILY_LAYOUT
        ),
    ]
    for operation in operations:
        operation()
        assert_view_matches_target(view, target)


@pytest.mark.parametrize("partition", [None, DAY])
@pytest.mark.parametrize("cluster", [(), ("reason",)])
def test_source_columns_with_internal_names_are_preserved(
    spark, view, target, partition, cluster
):
    internal_names = ["_split", "_load", "_LOAD_", "_age", "_key_hash", "reason"]
    df = create_df(spark, MARCH, MARCH, None).withColumns(
        {name: F.lit(name) for name in internal_names}
    )
    df = df.withColumn("_deleted", F.col(DAY) == MARCH)
    target.overwrite(df, Layout(partition, cluster_fields=cluster))
    assert target.read().dtypes == df.dtypes and row_multiset(
        target.read()
    ) == row_multiset(df)
    assert_view_matches_target(view, target)


def test_view_filter_prunes_partitions(spark, view, target):
    target.overwrite(create_df(spark, MARCH, None), DAILY_LAYOUT)
    plan = get_final_plan(spark.table(view).filter(F.col(DAY) == MARCH))
    assert "PartitionFilters: [isnotnull(" in plan
