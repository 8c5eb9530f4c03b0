"""Partition a relational table into ranges of roughly equal size for parallel extraction.

Spark's JDBC partitioning uses a fixed stride from minimum to maximum, which causes severe skew
when ids have a large gap. Instead, the database computes a coarse histogram and refines only the
oversized bins. Only these aggregates are fetched from the database.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from tableferry.sources.axes import QueryRunner, SplitAxis

# Each pass splits an oversized bin into at most about 2^10 bins, so 64 bits take at most 7 passes.
_BITS_PER_PASS = 10
# Stop refining a bin once this many bins of its size fit into one range.
_BINS_PER_RANGE = 4
# Prime, so that ids with a fixed stride still cover every remainder.
_HASH_MODULUS = 251
# Roughly the modulus divided by the golden ratio, so that adjacent values hash far apart.
_HASH_MULTIPLIER = 155


class HistogramBin(NamedTuple):
    """A bin's row count and its observed minimum (`low`) and maximum (`high`) values."""

    low: int
    high: int
    n_rows: int


@dataclass(frozen=True)
class RangePlan:
    """SQL predicates that match each row exactly once, and the row count at planning time."""

    conditions: list[str]
    n_rows: int


def plan_ranges(
    run_query: QueryRunner,
    table: str,
    axis: SplitAxis | None,
    n_ranges: int,
    spread: Iterable[str] = (),
) -> RangePlan:
    """Count a quoted table's rows and plan about `n_ranges` ranges on `axis`, regardless of size.

    A range that is still oversized, due to skew on one value or null or because there is no
    `axis`, is split into hash buckets using the integer expressions in `spread`.
    """
    if axis is None or n_ranges < 2:
        [(n_rows,)] = run_query(f"SELECT {_count_sql('1')} AS n_rows FROM {table}")
        ranges = [("1 = 1", int(n_rows or 0))]
    else:
        ranges = _plan_value_ranges(run_query, table, axis, n_ranges)
    n_rows = sum(size for _, size in ranges)
    bucket_counts = {
        condition: round(size * n_ranges / max(n_rows, n_ranges))
        for condition, size in ranges
    }
    spread = list(spread) if max(bucket_counts.values()) > 1 else []
    conditions = [
        sql
        for condition, count in bucket_counts.items()
        for sql in _split_range(condition, count, spread)
    ]
    return RangePlan(conditions, n_rows)


def _plan_value_ranges(
    run_query: QueryRunner, table: str, axis: SplitAxis, n_ranges: int
) -> list[tuple[str, int]]:
    non_null_flag = f"CASE WHEN {axis.column} IS NULL THEN 0 ELSE 1 END"
    [(low, high, n_values, n_rows)] = run_query(
        f"SELECT MIN({axis.number}) AS low, MAX({axis.number}) AS high,"
        f" {_count_sql(non_null_flag)} AS n_values, {_count_sql('1')} AS n_rows FROM {table}"
    )
    n_values = int(n_values or 0)
    n_rows = int(n_rows or 0)
    target_rows = max(n_rows / n_ranges, 1)
    bins = [HistogramBin(int(low), int(high), n_values)] if n_values else []
    bins = _refine_bins(
        run_query, table, axis.number, bins, target_rows / _BINS_PER_RANGE
    )
    return [
        *_merge(bins, axis, target_rows),
        (f"{axis.column} IS NULL", n_rows - n_values),
    ]


def _count_sql(flag_expr: str) -> str:
    """Return SQL for a 64-bit count; some databases overflow COUNT(*) at 2^31."""
    return f"SUM(CAST({flag_expr} AS BIGINT))"


def _refine_bins(
    run_query: QueryRunner,
    table: str,
    expr: str,
    bins: list[HistogramBin],
    max_rows: float,
) -> list[HistogramBin]:
    """Split oversized bins until each has at most `max_rows` rows or a single distinct value."""
    while oversized := [b for b in bins if b.n_rows > max_rows and b.low < b.high]:
        # Widths are decreasing powers of two, so a new bin never spans two old ones.
        max_span = max(b.high - b.low for b in oversized)
        width = 1 << max(max_span.bit_length() - _BITS_PER_PASS, 0)
        bin_filter = " OR ".join(
            f"{expr} BETWEEN {b.low} AND {b.high}" for b in oversized
        )
        histogram = run_query(
            f"SELECT MIN(v) AS low, MAX(v) AS high, {_count_sql('1')} AS n_rows FROM"
            f" (SELECT {expr} AS v, {expr} / CAST({width} AS BIGINT) AS cell"
            f" FROM {table} WHERE {bin_filter}) cells GROUP BY cell"
        )
        bins = [b for b in bins if b not in oversized]
        bins += [HistogramBin(*map(int, row)) for row in histogram]
    return sorted(bins)


def _merge(
    bins: list[HistogramBin], axis: SplitAxis, target_rows: float
) -> list[tuple[str, int]]:
    """Merge adjacent bins into ranges. The outer ranges are unbounded, so no value is missed."""
    starts, sizes = [], [0]
    for b in bins:
        if sizes[-1] and sizes[-1] + b.n_rows / 2 > target_rows:
            starts.append(axis.literal(b.low))
            sizes.append(0)
        sizes[-1] += b.n_rows
    if starts and sizes[-1] < target_rows / _BINS_PER_RANGE:
        starts, sizes = starts[:-1], [*sizes[:-2], sum(sizes[-2:])]
    lower = [
        f"{axis.column} IS NOT NULL",
        *(f"{axis.column} >= {start}" for start in starts),
    ]
    upper = [*(f" AND {axis.column} < {start}" for start in starts), ""]
    return [
        (low + high, size) for low, high, size in zip(lower, upper, sizes, strict=True)
    ]


def _split_range(condition: str, n_buckets: int, spread: list[str]) -> list[str]:
    if not spread or n_buckets < 2:
        return [condition]
    hash_expr = f"(({' + '.join(map(_modulo_sql, spread))}) * {_HASH_MULTIPLIER})"
    bucket_expr = f"{_modulo_sql(hash_expr)} * {n_buckets} / {_HASH_MODULUS}"
    return [f"{condition} AND {bucket_expr} = {number}" for number in range(n_buckets)]


def _modulo_sql(number: str) -> str:
    """Return SQL for modulo using integer division, since modulo syntax varies by database."""
    return f"COALESCE(ABS({number} - {number} / {_HASH_MODULUS} * {_HASH_MODULUS}), 0)"
