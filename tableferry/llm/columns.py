"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.columns import column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, filling nulls with an empty string and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def text_bytes(name: str) -> Column:
    """Return the raw bytes of a text column, or empty bytes for null."""
    return F.coalesce(column(name).cast("binary"), F.lit(b""))


def word_count(name: str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(column(name), F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `body` uses it repeatedly or in nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array, in log2(n) passes over it."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset)))

    return let(
        numbers,
        lambda values: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")),
            values,
            add_shifted,
        ),
    )


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values. The casts preserve bytes, even invalid UTF-8."""
    return F.array_join(parts.cast("array<string>"), "").cast("binary")
