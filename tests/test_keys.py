"""Tests for partition key statistics, granularity inference and key conversion."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tableferry.errors import TableRejectedError
from tableferry.operators.keys import (
    KeyStats,
    convert_key,
    split_bad_keys,
    collect_key_stats,
)
from tests.helpers import collect_tuples


def create_keys_df(spark, keys):
    return spark.createDataFrame(list(enumerate(keys)), "n int, k string")


@pytest.mark.parametrize(
    "keys, census",
    [
        (["2024", "2023"], KeyStats(2, 0, "YEAR")),
        (["2024", "202401", None], KeyStats(3, 0, "MONTH")),
        (["2024", "20240131", "n/a"], KeyStats(3, 1, "DAY")),
        (["2024", "20240230"], KeyStats(2, 1, "YEAR")),
        ([None, None], KeyStats(2, 0, "MONTH")),
        ([], KeyStats(0, 0, "MONTH")),
    ],
)
def test_infers_granularity_from_finest_valid_format(spark, keys, census):
    assert collect_key_stats(create_keys_df(spark, keys), "k") == census


def test_rejects_key_column_without_valid_dates(spark):
    with pytest.raises(TableRejectedError):
        collect_key_stats(create_keys_df(spark, ["card", None, "202413"]), "k")


def test_rows_after_cutoff_affect_granularity_but_not_counts(spark):
    df = create_keys_df(spark, ["bad", "20240131", "worse"])
    assert collect_key_stats(df, "k", F.col("n") == 0) == KeyStats(1, 1, "DAY")


def test_convert_key_handles_special_characters_and_ignores_case(spark):
    df = spark.createDataFrame([("2024", 1, 2)], ["Load.Day", "a b", "c`d"])
    converted_df = convert_key(df, "LOAD.DAY")
    assert converted_df.columns == ["a b", "c`d", "Load.Day"]
    assert collect_tuples(converted_df) == [(1, 2, date(2024, 1, 1))]


def test_quarantine_preserves_existing_reason_column(spark):
    df = spark.createDataFrame([("own", "2024-03-01")], "reason string, day string")
    _, quarantined_df = split_bad_keys(df, "day")
    assert quarantined_df.columns == ["reason", "day", "reason_"]
    assert quarantined_df.first() == ("own", "2024-03-01", "bad_format")
