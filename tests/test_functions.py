"""Tests that compare column expressions with pure Python reference implementations."""

import hashlib
import re
from datetime import date
from decimal import Context, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tableferry.functions.decimals import exact_sum, exceeds_scale
from tableferry.functions.fingerprints import row_digest
from tableferry.functions.instants import parse_instant, truncate_timestamp, utc_date
from tableferry.functions.keys import key_date, key_format
from tests.helpers import collect_tuples, settings_of, utc
from tests.hostile_tables import INSTANTS, PARTITION_KEYS


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_ansi_mode(request, spark):
    with settings_of(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def apply(spark, column_fn, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    return [result for (result,) in collect_tuples(df.select(column_fn(F.col("v"))))]


def parse_date_key(key):
    if key is None or not re.fullmatch("[0-9]{4}|[0-9]{6}|[0-9]{8}", key):
        return None
    try:
        return date(int(key[:4]), int(key[4:6] or 1), int(key[6:] or 1))
    except ValueError:
        return None


def test_key_date_matches_python_reference(spark):
    rng = Random(0)
    years = ["0000", "0001", "1500", "1582", "1900", "2000", "2023", "2024", "9999"]
    months = [f"{year}{month:02}" for year in years for month in range(14)]
    days = [f"{month}{day:02}" for month in months for day in range(33)]
    random_keys = [
        "".join(rng.choices("0011229 -", k=rng.randrange(10))) for _ in range(3_000)
    ]
    keys = PARTITION_KEYS + days + months + random_keys
    assert apply(spark, key_date, keys, "string") == [
        parse_date_key(key) for key in keys
    ]


def test_integer_keys_are_parsed_as_unpadded_strings(spark):
    keys = [2024, 202402, 24, 0, -2019, 20190, None]
    expected = [date(2024, 1, 1), date(2024, 2, 1), *[None] * 5]
    assert apply(spark, key_date, keys, "int") == expected


def test_key_format_checks_pattern_without_validating_date(spark):
    cases = {"20230229": "DAY", "202413": "MONTH", "0000": "YEAR", None: "NULL"}
    cases |= dict.fromkeys(["", "2024\n", "202\n", "٢٠٢٤", "20241"], "INVALID")
    assert apply(spark, key_format, cases, "string") == list(cases.values())


def test_utc_date_ignores_session_time_zone(spark):
    assert apply(spark, utc_date, INSTANTS, "timestamp") == [
        ts.date() for ts in INSTANTS
    ]


@pytest.mark.parametrize(
    "granularity, parts", [("HOUR", 4), ("DAY", 3), ("MONTH", 2), ("YEAR", 1)]
)
def test_truncate_timestamp_returns_period_start(spark, granularity, parts):
    expected = [utc(*ts.timetuple()[:parts], *[1] * (3 - parts)) for ts in INSTANTS]
    assert (
        apply(
            spark, lambda ts: truncate_timestamp(ts, granularity), INSTANTS, "timestamp"
        )
        == expected
    )


def test_parse_instant_accepts_only_date_and_datetime_formats(spark):
    valid = {
        "2024-02-29": utc(2024, 2, 29),
        "0001-01-01 23:59:59": utc(1, 1, 1, 23, 59, 59),
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-1",
        "2024-01-01 ",
        "2024-01-01 00:00:60",
        "",
    ]
    cases = valid | dict.fromkeys([*invalid, "2024-01-01 00:00:00.5", None])
    assert apply(spark, parse_instant, cases, "string") == list(cases.values())


@pytest.mark.parametrize("scale", [0, 2, 18, 37])
def test_exact_sum_supports_totals_over_38_digits(spark, scale):
    rng, ctx = Random(scale), Context(prec=80)
    edge_cases = [0, 1, -1, 10**19, -(10**19), 10**19 - 1, 10**38 - 1, 1 - 10**38]
    groups = [[value] for value in edge_cases] + [
        [10**38 - 1] * 30,
        [1 - 10**38] * 30,
        [5, -5],
    ]
    for _ in range(60):
        groups.append([*rng.choices(edge_cases, k=3), rng.randrange(-(10**20), 10**20)])
    rows = [
        (i, Decimal(n).scaleb(-scale, ctx))
        for i, group in enumerate(groups)
        for n in group
    ]
    df = spark.createDataFrame([*rows, (-1, None)], f"g int, v decimal(38,{scale})")
    expected = [f"{Decimal(sum(group)).scaleb(-scale, ctx):f}" for group in groups]
    totals = dict(collect_tuples(df.groupBy("g").agg(exact_sum(F.col("v"), scale))))
    assert totals == dict(enumerate(expected)) | {-1: None}


def test_exceeds_scale_detects_extra_fractional_digits(spark):
    cases = {
        "0": False,
        "1e-9": False,
        "1e-10": True,
        "-1e-18": True,
        "9" * 20 + ".9": False,
    }
    values = map(Decimal, cases)
    actual = apply(spark, lambda v: exceeds_scale(v, 18, 9), values, "decimal(38,18)")
    assert actual == list(cases.values())


def test_row_digest_is_md5_of_length_prefixed_values(spark):
    row = (7, None, "é", Decimal("-0.5"), Decimal(0))
    schema = "a long, b string, c string, d decimal(9,2), e decimal(20,8)"
    df = spark.createDataFrame([row], schema)
    expected = hashlib.md5("1:7N2:é5:-0.5010:0.00000000".encode()).hexdigest()
    assert df.select(row_digest(df.schema)).first()[0] == expected


def test_row_digest_distinguishes_similar_rows(spark):
    string_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("N", None),
        (None, None),
    ]
    arrays = [None, [], [None], [utc(2024, 1, 1)], [utc(2024, 1, 1, 0, 0, 0, 1)]]
    rows = [(*pair, values) for pair in string_pairs for values in arrays]
    df = spark.createDataFrame(rows, "a string, b string, c array<timestamp>")
    assert df.select(row_digest(df.schema)).distinct().count() == len(rows)
