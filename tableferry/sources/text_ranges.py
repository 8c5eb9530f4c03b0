"""Range-partition a table by its text columns when it has no numeric or date column.

The database computes a histogram of string prefixes, using longer prefixes for oversized bins.
Only each bin's row count and bounds are fetched from the database.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

from tableferry.sources.axes import QueryRunner
from tableferry.sources.dialects import Dialect

# Bounds are inlined as SQL literals, so comparisons are limited to a prefix of this length.
_MAX_BOUND_LENGTH = 1_000
# Stop refining a bin once this many bins of its size fit into one range.
_BINS_PER_RANGE = 4


class TextHistogramBin(NamedTuple):
    """A bin's row count and its observed minimum (`low`) and maximum (`high`) strings."""

    low: str
    high: str
    n_rows: int


@dataclass(frozen=True)
class TextRangePlanner:
    """Plans ranges of about `share` rows each for the quoted `table`."""

    ask: QueryRunner
    table: str
    dialect: Dialect
    share: float

    def conditions(
        self, columns: Sequence[str], n_rows: int, base_filter: str = "1 = 1"
    ) -> list[str]:
        """Return predicates that cover each of the `n_rows` rows matching `base_filter` once.

        `columns` must be quoted. A range skewed by one value or null is split on the next column.
        """
        if not columns or round(n_rows / self.share) < 2:
            return [base_filter]
        column, *remaining = columns
        bins = self._cells(column, base_filter)
        ranges = self._merge(column, bins)
        ranges.append((f"{column} IS NULL", n_rows - sum(b.n_rows for b in bins)))
        return [
            condition
            for range_filter, size in ranges
            for condition in self.conditions(
                remaining, size, f"{base_filter} AND {range_filter}"
            )
        ]

    def _cells(self, column: str, base_filter: str) -> list[TextHistogramBin]:
        """Split oversized bins on longer prefixes until each is small enough or has one value."""
        expr = self._leading(column)
        max_rows = self.share / _BINS_PER_RANGE
        bins = []
        prefix_len = 1
        bin_filter = f"{column} IS NOT NULL"
        while bin_filter:
            histogram = self.ask(
                "SELECT MIN(v) AS low, MAX(v) AS high, SUM(CAST(1 AS BIGINT)) AS n_rows,"
                " CASE WHEN MIN(v) < MAX(v) THEN 1 ELSE 0 END AS differ"
                f" FROM (SELECT {expr} AS v, {self._leading(column, prefix_len)} AS cell"
                f" FROM {self.table} WHERE {base_filter} AND ({bin_filter})) cells GROUP BY cell"
            )
            oversized = []
            for low, high, n_rows, is_splittable in histogram:
                destination = oversized if is_splittable and n_rows > max_rows else bins
                destination.append(TextHistogramBin(low, high, int(n_rows)))
            common_len = min(
                (len(commonprefix([b.low, b.high])) for b in oversized), default=0
            )
            prefix_len = max(prefix_len, common_len) + 1
            bin_filter = " OR ".join(
                f"{expr} BETWEEN {self._literal(b.low)} AND {self._literal(b.high)}"
                for b in oversized
            )
        return sorted(bins)

    def _merge(
        self, column: str, bins: list[TextHistogramBin]
    ) -> list[tuple[str, int]]:
        """Merge bins into ranges. Each excludes all earlier ranges, regardless of collation."""
        expr = self._leading(column)
        ranges = []
        remaining_filter = f"{column} IS NOT NULL"
        size = 0
        for b in bins:
            if size and size + b.n_rows / 2 > self.share:
                bound = self._literal(b.low)
                ranges.append((f"{remaining_filter} AND {expr} < {bound}", size))
                remaining_filter = f"{remaining_filter} AND {expr} >= {bound}"
                size = 0
            size += b.n_rows
        return [*ranges, (remaining_filter, size)]

    def _leading(self, expr: str, length: int = _MAX_BOUND_LENGTH) -> str:
        return self.dialect.leading_text.format(expr, length)

    def _literal(self, value: str) -> str:
        """Quote a string for SQL, whether or not the database treats backslash as an escape."""
        backslash = self._leading(r"'\\'", 1)
        segments = value.replace("'", "''").split("\\")
        return (
            "("
            + f" || {backslash} || ".join(f"'{segment}'" for segment in segments)
            + ")"
        )
