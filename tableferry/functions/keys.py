"""Parse partition keys in yyyyMMdd, yyyyMM or yyyy format.

Keys of any type are cast to string without trimming. Only ASCII digits are accepted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of digits in each key format, finest granularity first.
KEY_DIGITS = {"DAY": 8, "MONTH": 6, "YEAR": 4}

# Use `\z` rather than `$`, which would accept a trailing newline.
_DIGITS_ONLY = r"\A[0-9]+\z"
_DATE_KEY_PATTERN = (
    r"\A(?!0000)[0-9]{4}(?:(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])?)?\z"
)


def key_format(key: Column) -> Column:
    """Classify the key's format as DAY, MONTH, YEAR, INVALID, or the string NULL.

    This does not validate the date: 20230229 has the DAY format but is not a valid date.
    """
    text = key.cast("string")
    format_expr = F.when(text.isNull(), "NULL").when(
        ~text.rlike(_DIGITS_ONLY), "INVALID"
    )
    for format_name, num_digits in KEY_DIGITS.items():
        format_expr = format_expr.when(F.octet_length(text) == num_digits, format_name)
    return format_expr.otherwise("INVALID")


def key_date(key: Column) -> Column:
    """Return the start date of the key's period, or null if the key is invalid."""
    text = key.cast("string")
    day_key = F.rpad(text, 8, "01")
    # Unlike a format pattern, a cast does not depend on the time zone or the time parser policy.
    iso_date = F.concat_ws(
        "-",
        F.substring(day_key, 1, 4),
        F.substring(day_key, 5, 2),
        F.substring(day_key, 7, 2),
    )
    return F.when(text.rlike(_DATE_KEY_PATTERN), iso_date.try_cast("date"))


def is_invalid_date_key(key: Column) -> Column:
    """Return whether the key is non-null but cannot be parsed as a date. Never returns null."""
    return key.isNotNull() & key_date(key).isNull()
