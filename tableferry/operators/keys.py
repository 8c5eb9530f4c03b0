"""Profile and convert a table's partition key, detecting the key format per row."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tableferry.errors import TableRejectedError
from tableferry.functions.columns import (
    column,
    columns,
    resolve_column_name,
    make_unique_column_name,
)
from tableferry.functions.instants import truncate_date, utc_date
from tableferry.functions.keys import (
    KEY_DIGITS,
    is_invalid_date_key,
    key_date,
    key_format,
)

# Default granularity for a table that has no partition key values yet.
FALLBACK_GRANULARITY = "MONTH"


@dataclass(frozen=True)
class KeyStats:
    """Row counts and partition granularity that a load needs before writing."""

    n_rows: int
    n_bad_keys: int = 0
    granularity: str | None = None


def convert_key(df: DataFrame, key: str) -> DataFrame:
    """Convert the key column to a date and move it last. Unparseable keys become null."""
    key = resolve_column_name(df, key)
    other_cols = [name for name in df.columns if name != key]
    return df.select(*columns(other_cols), _key_to_date(df, key).alias(key))


def has_valid_key(df: DataFrame, key: str) -> bool:
    """Return whether any key is a valid date. Scans only that column, up to the first match."""
    return not df.filter(_key_to_date(df, key).isNotNull()).isEmpty()


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return the row count, invalid key count and min and max key for each `key_format`."""
    raw_key = F.col("raw")
    # Partition keys have low cardinality, so aggregate first to parse each value only once.
    key_counts = df.groupBy(column(key).alias("raw")).agg(F.count("*").alias("n"))
    return key_counts.groupBy(key_format(raw_key).alias("key_format")).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(is_invalid_date_key(raw_key), F.col("n")).otherwise(0)).alias(
            "n_bad"
        ),
        F.min(raw_key.cast("string")).alias("min_key"),
        F.max(raw_key.cast("string")).alias("max_key"),
    )


def collect_key_stats(
    df: DataFrame,
    key: str | None,
    row_filter: Column | None = None,
    needs_valid_key: bool = True,
) -> KeyStats:
    """Count the rows matching `row_filter` and their invalid keys, and infer the granularity.

    The granularity is the finest format among all valid keys, regardless of the filter, so it
    still applies when the remaining rows are loaded. With `needs_valid_key`, a table that has
    non-null keys but no valid ones is rejected.
    """
    row_filter = F.lit(True) if row_filter is None else row_filter
    if key is None:
        return KeyStats(df.filter(row_filter).count())
    if _is_date_key(df, key):
        return KeyStats(df.filter(row_filter).count(), granularity="DAY")
    raw_key = F.col("raw")
    n_rows, n_bad_keys, n_distinct_keys, max_digits = (
        df.groupBy(column(key).cast("string").alias("raw"))
        .agg(F.count_if(row_filter).alias("n"))
        .agg(
            F.sum("n"),
            F.sum(F.when(is_invalid_date_key(raw_key), F.col("n"))),
            F.count(raw_key),
            F.max(F.when(key_date(raw_key).isNotNull(), F.length(raw_key))),
        )
        .first()
    )
    if needs_valid_key and n_distinct_keys and max_digits is None:
        raise TableRejectedError(f"no value of the partition key {key} is a date")
    granularity = next(
        (name for name, length in KEY_DIGITS.items() if length == max_digits),
        FALLBACK_GRANULARITY,
    )
    return KeyStats(n_rows or 0, n_bad_keys or 0, granularity)


def split_bad_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split into converted rows with a valid or null key, and raw rejected rows with a `reason`.

    The `reason` column is added last, with underscores appended if that name is already taken.
    """
    is_invalid = column(key).isNotNull() & _key_to_date(df, key).isNull()
    reason = F.when(key_format(column(key)) == "INVALID", "bad_format").otherwise(
        "no_such_date"
    )
    rejected_df = df.filter(is_invalid).withColumn(
        make_unique_column_name(df.columns, "reason"), reason
    )
    return convert_key(df.filter(~is_invalid), key), rejected_df


def find_mispartitioned_rows(df: DataFrame, key: str, timestamp_col: str) -> DataFrame:
    """Return the rows whose partition key does not match the period of their timestamp.

    Adds `problem` (no_key, bad_key or wrong_period) and `proper_date`, the timestamp's UTC date.
    Rows with a null timestamp cannot be checked and are excluded.
    """
    raw_key = column(key)
    expected_date = utc_date(column(timestamp_col))
    expected_period = F.coalesce(
        *(
            F.when(
                F.length(raw_key.cast("string")) == digits,
                truncate_date(expected_date, granularity),
            )
            for granularity, digits in KEY_DIGITS.items()
        )
    )
    problem = (
        F.when(raw_key.isNull(), "no_key")
        .when(is_invalid_date_key(raw_key), "bad_key")
        .otherwise("wrong_period")
    )
    in_expected_partition = F.coalesce(
        key_date(raw_key) == expected_period, F.lit(False)
    )
    return df.filter(
        column(timestamp_col).isNotNull() & ~in_expected_partition
    ).withColumns({"problem": problem, "proper_date": expected_date})


def _is_date_key(df: DataFrame, key: str) -> bool:
    return isinstance(df.schema[resolve_column_name(df, key)].dataType, DateType)


def _key_to_date(df: DataFrame, key: str) -> Column:
    """Parse the key as a date, passing DATE keys through. Date strings with dashes are invalid."""
    return column(key) if _is_date_key(df, key) else key_date(column(key))
