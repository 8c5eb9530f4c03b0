"""Lossless string conversion and exact sums for decimals at full 38-digit precision."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_DIGITS = 19
_HALF_BASE = Decimal(10**_HALF_DIGITS)
_TOTAL_DIGITS = 38 + _HALF_DIGITS


def to_plain_string(value: Column) -> Column:
    """Format a decimal at its full scale, without scientific notation.

    A plain cast produces 0E-18 when ANSI mode is off; `try_cast` never does.
    """
    return value.try_cast("string")


def exceeds_scale(value: Column, scale: int, max_scale: int) -> Column:
    """Return whether a decimal of the given scale has non-zero digits past `max_scale` places."""
    return F.right(to_plain_string(value), F.lit(scale - max_scale)) != "0" * (
        scale - max_scale
    )


def exact_sum(value: Column, scale: int) -> Column:
    """Sum decimals of the given scale and return the total as a string, even beyond 38 digits.

    The high and low 19 digits are summed separately, giving each sum headroom for 10^19 rows.
    The result is null if there are no non-null values.
    """
    text = to_plain_string(value)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.lpad(
        F.replace(F.ltrim(text, F.lit("-")), F.lit(".")), 2 * _HALF_DIGITS, "0"
    )

    def sum_half(start: int) -> Column:
        return F.sum(
            F.concat(sign, F.substring(digits, start, _HALF_DIGITS)).cast(
                "decimal(28,0)"
            )
        )

    high = sum_half(1)
    low = sum_half(_HALF_DIGITS + 1)
    is_negative = _carry(high, low)[0] < 0
    return F.when(
        is_negative, F.concat(F.lit("-"), _format_unsigned(-high, -low, scale))
    ).otherwise(_format_unsigned(high, low, scale))


def _carry(high: Column, low: Column) -> tuple[Column, Column]:
    """Propagate the carry into the high half so the low half is between 0 and 10^19 - 1."""
    base = F.lit(_HALF_BASE)
    remainder = F.pmod(low, base)
    return high + ((low - remainder) / base).cast("decimal(38,0)"), remainder


def _format_unsigned(high: Column, low: Column, scale: int) -> Column:
    high, low = _carry(high, low)
    digits = F.concat(
        to_plain_string(high), F.lpad(to_plain_string(low), _HALF_DIGITS, "0")
    )
    return F.regexp_replace(
        F.lpad(digits, _TOTAL_DIGITS, "0"),
        rf"\A0*([0-9]+)([0-9]{{{scale}}})\z",
        "$1.$2" if scale else "$1",
    )
