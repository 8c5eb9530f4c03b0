"""Column name validation and type mapping for the cloud warehouse."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum digits before and after the decimal point in the warehouse's NUMERIC type.
NUMERIC_MAX_INTEGER_DIGITS = 29
NUMERIC_MAX_SCALE = 9

MAX_COLUMN_NAME_LENGTH = 300
_RESERVED_PREFIX_PATTERN = "(?i:[0-9]|_table_|_file_|_partition)"

# Hive primitive types mapped to their cloud warehouse equivalents.
PRIMITIVE_TYPE_MAP = {
    "string": "string",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp",
    "tinyint": "int64",
    "smallint": "int64",
    "int": "int64",
    "bigint": "int64",
    "float": "float64",
    "double": "float64",
    "binary": "bytes",
    "struct<>": "struct<>",
}

# A token is a field name and colon, a type name with optional parameters or `<`, or one character.
_TYPE_TOKEN_PATTERN = (
    r"(?s)(?:(?:`[^`]*`)+|[^<>,:`]+):|struct<>|[a-z]+(?:<|\([0-9,]*\))?|."
)

# Pushdown parser transitions: (top of stack, token) -> (output text, symbols to push).
# Each stack symbol is the input expected next: T a type, F a field name, M more fields or the end
# of a struct, V a map value, and E the end of a map.
_TYPE_PARSER_TRANSITIONS = {
    ("T", "array<"): ("array<", "T>"),
    ("T", "struct<"): ("struct<", "FTM"),
    ("T", "map<"): ("array<struct<key:", "TVTE"),
    (">", ">"): (">", ""),
    ("M", ","): (",", "FTM"),
    ("M", ">"): (">", ""),
    ("V", ","): (",value:", ""),
    ("E", ">"): (">>", ""),
}


def is_valid_column_name(name: Column) -> Column:
    return name.rlike(
        rf"\A(?!{_RESERVED_PREFIX_PATTERN})[A-Za-z0-9_]{{1,{MAX_COLUMN_NAME_LENGTH}}}\z"
    )


def sanitize_column_name(name: Column, suffix: Column) -> Column:
    """Convert `name` to a valid column name ending in `_<suffix>`."""
    sanitized = F.regexp_replace(name, "[^A-Za-z0-9_]+", "_")
    prefixed = F.regexp_replace(sanitized, r"\A(?![A-Za-z])", "c_")
    return F.concat_ws(
        "_", F.left(prefixed, MAX_COLUMN_NAME_LENGTH - 1 - F.length(suffix)), suffix
    )


def normalize_type(data_type: Column) -> Column:
    """Lowercase a type string and remove its spaces."""
    return F.replace(F.lower(data_type), F.lit(" "))


def requires_bignumeric(normalized_type: Column) -> Column:
    """Return whether a normalized decimal(p,s) exceeds the NUMERIC limits; null for other types."""
    precision, scale = (
        F.regexp_extract(
            normalized_type, r"\Adecimal\(([0-9]+),([0-9]+)\)\z", group
        ).try_cast("double")
        for group in (1, 2)
    )
    return (scale > NUMERIC_MAX_SCALE) | (
        precision - scale > NUMERIC_MAX_INTEGER_DIGITS
    )


def to_cloud_type(data_type: Column) -> Column:
    """Convert a possibly nested Hive type to a cloud type; null if unsupported or malformed.

    The warehouse has no map type, so maps become arrays of key-value structs.
    """

    def make_state(text: Column | str, stack: Column | str) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(stack).alias("awaited"))

    def consume_token(state: Column, token: Column) -> Column:
        expected = F.left(state["awaited"], F.lit(1))
        transition = F.coalesce(
            *(
                F.when((expected == symbol) & (token == literal), make_state(*action))
                for (symbol, literal), action in _TYPE_PARSER_TRANSITIONS.items()
            ),
            F.when(expected == "T", make_state(_map_primitive_type(token), "")),
            F.when((expected == "F") & token.endswith(":"), make_state(token, "")),
        )
        remaining_stack = F.substr(state["awaited"], F.lit(2))
        return make_state(
            F.concat(state["text"], transition["text"]),
            F.concat(transition["awaited"], remaining_stack),
        )

    tokens = F.regexp_extract_all(
        normalize_type(data_type), F.lit(_TYPE_TOKEN_PATTERN), 0
    )
    return F.aggregate(
        tokens,
        make_state("", "T"),
        consume_token,
        lambda state: F.when(state["awaited"] == "", state["text"]),
    )


def _map_primitive_type(token: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(name) for pair in PRIMITIVE_TYPE_MAP.items() for name in pair)
    )
    return (
        F.when(token.rlike(r"\A(var)?char\([0-9]+\)\z"), "string")
        .when(requires_bignumeric(token), "bignumeric")
        .when(token.rlike(r"\Adecimal(\([0-9]+(,[0-9]+)?\))?\z"), "numeric")
        .otherwise(type_map[token])
    )
