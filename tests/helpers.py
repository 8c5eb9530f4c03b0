"""Compare Spark results with plain Python values and with DuckDB."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs.tables import SCHEMAS

# Lower Spark's size thresholds so that a few thousand rows are planned like terabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": 64,
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def _to_hashable(value):
    match value:
        case list():
            return tuple(map(_to_hashable, value))
        case dict():
            return tuple(map(_to_hashable, value.values()))
        case datetime() if value.tzinfo:
            return value.astimezone(UTC)
        case _:
            return value


def collect_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, with timestamps in UTC and nested values as tuples."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return [_to_hashable(row) for row in table.to_pylist()]


def row_multiset(rows: DataFrame | pa.Table | list) -> Counter:
    """Count the occurrences of each row."""
    return Counter(rows if isinstance(rows, list) else collect_tuples(rows))


def query_duckdb(query: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: Path, ignored_columns=()
) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query.

    Use `ignored_columns` to exclude columns that cannot be expressed in SQL.
    """
    actual = df.drop(*ignored_columns).toArrow()
    expected = query_duckdb(query, data_dir)
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema, strict=True):
        if not (pa.types.is_nested(left.type) or pa.types.is_timestamp(left.type)):
            assert (left.name, left.type) == (right.name, right.type)

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    left = row_multiset(actual.drop_columns(float_cols))
    right = row_multiset(expected.drop_columns(float_cols))
    unexpected = list(left - right)[:3]
    missing = list(right - left)[:3]
    assert not unexpected and not missing, f"surplus {unexpected}, missing {missing}"
    if float_cols:
        actual_floats, expected_floats = (
            dict(
                zip(
                    collect_tuples(table.drop_columns(float_cols)),
                    collect_tuples(table.select(float_cols)),
                )
            )
            for table in (actual, expected)
        )
        for key, values in actual_floats.items():
            for left, right in zip(values, expected_floats[key], strict=True):
                assert left == right or isclose(left, right, rel_tol=1e-9), key


@contextmanager
def settings_of(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
