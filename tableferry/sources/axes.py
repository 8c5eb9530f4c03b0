"""Map split columns to integers for range partitioning of relational tables."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.sources.dialects import Dialect

# Runs a query in the database and returns its rows.
QueryRunner = Callable[[str], list[tuple]]

# Supported split column types, in order of preference.
SPLIT_TYPES = (IntegralType, DecimalType, DateType, TimestampType, TimestampNTZType)

# A double represents integers of up to this many digits exactly.
_EXACT_DIGITS = 15


@dataclass(frozen=True)
class SplitAxis:
    """Maps `column` to a monotonically non-decreasing integer SQL expression, `number`.

    `literal` converts such an integer back to a bound on the column, so range predicates can use
    an index. Rounding in either direction can skew the ranges, but never drops a row.
    """

    column: str
    number: str
    literal: Callable[[int], str] = str


def build_split_axis(
    column: str,
    data_type: DataType,
    table: str,
    dialect: Dialect,
    run_query: QueryRunner,
) -> SplitAxis:
    """Build the axis for a quoted column with a type in `SPLIT_TYPES`. Timestamps split by day."""
    if isinstance(data_type, IntegralType):
        return SplitAxis(column, column)
    if isinstance(data_type, DecimalType):
        [bounds] = run_query(
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
        )
        integer_digits = max(Decimal(bound or 0).adjusted() + 1 for bound in bounds)
        scale = min(data_type.scale, _EXACT_DIGITS - integer_digits)
        int_expr = f"CAST(CAST({column} AS DOUBLE PRECISION) * 1E{scale} AS BIGINT)"
        return SplitAxis(
            column, int_expr, lambda value: f"{Decimal(value).scaleb(-scale):f}"
        )
    # Use JDBC escape syntax, which each driver translates into its database's native literals.
    template = (
        "{{d '{}'}}" if isinstance(data_type, DateType) else "{{ts '{} 00:00:00'}}"
    )
    int_expr = f"CAST({dialect.day_number.format(column)} AS BIGINT)"
    return SplitAxis(
        column, int_expr, lambda value: template.format(_format_day(value))
    )


def _format_day(day_number: int) -> str:
    months, day = divmod(day_number - 32, 31)
    year, month = divmod(months, 12)
    return f"{year:04d}-{month + 1:02d}-{day + 1:02d}"
