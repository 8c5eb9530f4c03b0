"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported time partition granularities, finest first.
GRANULARITIES = ("HOUR", "DAY", "MONTH", "YEAR")

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400
_DATETIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def check_granularity(granularity: str) -> None:
    if granularity not in GRANULARITIES:
        raise ValueError(
            f"granularity must be one of {GRANULARITIES}, not {granularity!r}"
        )


def format_utc_timestamp(instant: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, dropping fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * _SECONDS_PER_DAY)


def truncate_date(date_col: Column, granularity: str) -> Column:
    """Truncate a date to DAY, MONTH or YEAR granularity."""
    return date_col if granularity == "DAY" else F.trunc(date_col, granularity)


def truncate_timestamp(instant: Column, granularity: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour, day, month or year."""
    check_granularity(granularity)
    if granularity == "HOUR":
        seconds = F.unix_seconds(instant)
        return F.timestamp_seconds(seconds - F.pmod(seconds, _SECONDS_PER_HOUR))
    return utc_midnight(truncate_date(utc_date(instant), granularity))


def parse_instant(text: Column) -> Column:
    """Strictly parse `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss` as UTC; null for any other input."""
    utc_text = F.concat(F.rpad(text, 19, " 00:00:00"), F.lit("Z"))
    return F.when(text.rlike(_DATETIME_PATTERN), utc_text.try_cast("timestamp"))
