"""Tests for looking up, applying and advancing load offsets."""

from datetime import date, datetime

import pytest

from tableferry.errors import InvalidOffsetError
from tableferry.operators.offsets import (
    Offset,
    advance_control,
    find_offsets,
    with_offsets,
    within_offset,
)
from tableferry.sources.control import ControlTable
from tests.helpers import row_multiset, get_final_plan, collect_tuples, utc

CONTROL_SCHEMA = """
    mapping_name string, ctl_ref_offset_type string, ctl_ref_offset_id long,
    ctl_ref_offset_date string
"""
JANUARY_10_OFFSET = Offset("date", "2024-01-10", int(utc(2024, 1, 10).timestamp()))


def create_source_updates_df(spark, data_type, *values):
    return spark.createDataFrame(
        [(v,) for v in values], f"CTL_LAST_SOURCE_UPDATE {data_type}"
    )


@pytest.fixture
def control(spark):
    rows = [
        ("m_full_orders", "DATE", None, "2024-01-10"),
        ("m_inc_orders", "id", 5, None),
        ("m_full_reorders", "id", 9, None),
        ("M_FULL_LINE_ITEMS", None, 777, "2020-01-01"),
        ("a_full_part", "id", 1, None),
        ("a_full_part", "id", 1, None),
        ("m_fully_nation", "id", 1, None),
        ("m_full_broken", "date", None, "10/01/2024"),
        (None, None, None, None),
    ]
    return spark.createDataFrame(rows, CONTROL_SCHEMA)


def test_find_offsets_requires_unique_literal_match(control):
    assert find_offsets(
        control, ["Orders", "line_items", "part", "nation", "%"], "FULL"
    ) == {
        "Orders": JANUARY_10_OFFSET,
        "line_items": Offset("id", "777", 777),
    }


def test_find_offsets_filters_by_job_type(control):
    assert find_offsets(control, ["orders"], "inc") == {"orders": Offset("id", "5", 5)}


def test_offset_lookup_uses_equi_join(spark, control):
    plan = get_final_plan(
        with_offsets(spark.createDataFrame([("orders",)], ["table_name"]), control)
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "data_type, offset, kept, later",
    [
        (
            "timestamp",
            JANUARY_10_OFFSET,
            utc(2024, 1, 10),
            utc(2024, 1, 10, 0, 0, 0, 1),
        ),
        (
            "timestamp_ntz",
            JANUARY_10_OFFSET,
            datetime(2024, 1, 10),
            datetime(2024, 1, 10, 0, 0, 1),
        ),
        ("date", JANUARY_10_OFFSET, date(2024, 1, 10), date(2024, 1, 11)),
        ("long", Offset("id", "9", 9), 9, 10),
    ],
)
def test_cutoff_is_inclusive_and_drops_nulls(spark, data_type, offset, kept, later):
    df = create_source_updates_df(spark, data_type, kept, later, None)
    assert collect_tuples(df.filter(within_offset(df, offset))) == [(kept,)]


@pytest.mark.parametrize("offset", [None, Offset("date", None, None)])
def test_missing_offset_keeps_all_rows(spark, offset):
    df = create_source_updates_df(spark, "long", 1, None)
    assert df.filter(within_offset(df, offset)).count() == 2


@pytest.mark.parametrize(
    "schema, offset",
    [
        ("ctl_last_source_update long", JANUARY_10_OFFSET),
        ("ctl_last_source_update timestamp", Offset("id", "9", 9)),
        ("ctl_last_source_update timestamp", Offset("date", "10/01/2024", None)),
        ("other long", Offset("id", "9", 9)),
    ],
)
def test_rejects_invalid_or_incompatible_offset(spark, schema, offset):
    with pytest.raises(InvalidOffsetError):
        within_offset(spark.createDataFrame([], schema), offset)


def test_cutoff_filter_is_pushed_down(spark, tmp_path):
    create_source_updates_df(spark, "long", 1).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    assert "LessThanOrEqual" in get_final_plan(
        df.filter(within_offset(df, Offset("id", "9", 9)))
    )


def test_unreadable_control_table_returns_warning(spark, tmp_path):
    wrong_schema_path = str(tmp_path / "wrong_columns")
    spark.range(1).write.parquet(wrong_schema_path)
    for source in (ControlTable("absent"), ControlTable(wrong_schema_path, "parquet")):
        offsets = source.offsets(spark, ["orders"])
        assert not offsets.by_table and offsets.warning


def test_advance_control_is_idempotent_and_monotonic(spark, control):
    loaded_dfs = {
        "orders": create_source_updates_df(
            spark, "timestamp", utc(2024, 2, 1, 3, 4, 5, 999_999), None
        ),
        "broken": create_source_updates_df(spark, "date", date(987, 6, 5)),
        "line_items": create_source_updates_df(spark, "long", 776),
        "reorders": create_source_updates_df(spark, "long", 10),
        "part": create_source_updates_df(spark, "long", 50),
    }
    advanced_df = advance_control(control, loaded_dfs)
    assert row_multiset(advanced_df.filter("is_advanced")) == row_multiset(
        [
            ("m_full_orders", "DATE", None, "2024-02-01 03:04:05", True),
            ("m_full_broken", "date", None, "0987-06-05 00:00:00", True),
            ("m_full_reorders", "id", 10, None, True),
        ]
    )
    rerun_df = advance_control(advanced_df, loaded_dfs)
    assert row_multiset(rerun_df) == row_multiset(
        [(*row[:-1], False) for row in collect_tuples(advanced_df)]
    )
