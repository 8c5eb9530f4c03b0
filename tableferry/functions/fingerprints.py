"""Row checksums: portable digests that any SQL engine can reproduce, and fast Spark-only hashes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from tableferry.functions.columns import column
from tableferry.functions.decimals import to_plain_string

_SUMMED_HEX_DIGITS = 15
_NESTED_TYPES = (StructType, ArrayType, MapType)
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def value_text(field: StructField) -> Column:
    """Serialize a field so that distinct values produce distinct strings."""
    value = column(field.name)
    match field.dataType:
        case DecimalType():
            return to_plain_string(value)
        case TimestampType():
            return F.unix_micros(value).cast("string")
        case BinaryType():
            return F.hex(value)
        case StructType() | ArrayType() | MapType():
            return F.to_json(value, _JSON_OPTIONS)
        case _:
            return value.cast("string")


def row_digest(fields: Iterable[StructField]) -> Column:
    """Return the MD5 hex digest of the serialized row.

    Nulls are encoded as `N` and other values are length-prefixed as `<bytes>:<text>`, so the
    encoding is unambiguous and no delimiter needs escaping.
    """
    encoded_values = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("N")
        )
        for text in map(value_text, fields)
    ]
    return F.md5(F.concat(*encoded_values))


def digest_sum(digest: Column) -> Column:
    """Sum the first 60 bits of each digest into an exact, order-independent checksum."""
    hex_prefix = F.substring(digest, 1, _SUMMED_HEX_DIGITS)
    return F.sum(F.conv(hex_prefix, 16, 10).cast("long").cast("decimal(28,0)"))


def row_hashes(fields: Iterable[StructField]) -> list[Column]:
    """Return two 64-bit row hashes. Several times faster than `row_digest`, but Spark-specific.

    Spark's hash skips nulls, so each value gets a null flag and nested values are hashed as JSON.
    """
    hash_inputs = []
    for field in fields:
        value = (
            value_text(field)
            if isinstance(field.dataType, _NESTED_TYPES)
            else column(field.name)
        )
        hash_inputs += [column(field.name).isNull(), value]
    return [F.xxhash64(F.lit(seed), *hash_inputs) for seed in (0, 1)]
