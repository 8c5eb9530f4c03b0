"""Parse table layouts and column types from a warehouse's exported table descriptions.

The input has one row per line of `DESCRIBE FORMATTED`: `table_id`, `line_no`, `col_name` and
`data_type`. Columns come first, then an optional partition section, then a blank line and the
properties. Lines are processed in blocks to distribute very long descriptions across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.cloud_columns import normalize_type, requires_bignumeric
from tableferry.operators.skew import lookup_join

# Labels that mark the partition and bucket columns in `DESCRIBE FORMATTED` output.
PARTITION_HEADING = "# Partition Information"
BUCKET_PROPERTY = "Bucket Columns"

_LOG2_LINES_PER_BLOCK = 12
BLOCK_KEYS = ["table_id", "block"]


def parse_layouts(descriptions: DataFrame) -> DataFrame:
    """Return each table's `partition_columns` and `bucket_columns` as ordered, non-null arrays."""
    lines = _trim_lines(descriptions)
    name = F.col("col_name")
    line_no = F.col("line_no")
    table_window = Window.partitionBy("table_id")

    blank_after_heading = F.array_min(
        F.filter("blanks", lambda blank: blank > F.col("heading"))
    )
    blocks = (
        lines.groupBy(BLOCK_KEYS)
        .agg(
            F.min(F.when(name == PARTITION_HEADING, line_no)).alias("heading"),
            F.collect_list(F.when(name == "", line_no)).alias("blanks"),
            F.max(
                F.when(name == BUCKET_PROPERTY, F.struct(line_no, "data_type"))
            ).alias("buckets"),
        )
        # Only a block's first blank line, or its first after the heading, can end the section.
        .withColumn("blanks", F.array(F.array_min("blanks"), blank_after_heading))
        .withColumn("heading", F.min("heading").over(table_window))
        .withColumn("section_end", F.min(blank_after_heading).over(table_window))
        .drop("blanks")
    )
    candidates = lines.filter((name != "") & ~name.startswith("#")).drop("data_type")
    in_section = (line_no > F.col("heading")) & _precedes(line_no, F.col("section_end"))
    partition_lines = F.sort_array(
        F.collect_list(F.when(in_section, F.struct(line_no, name)))
    )
    return (
        blocks.join(candidates, BLOCK_KEYS, "left")
        .groupBy("table_id")
        .agg(
            partition_lines["col_name"].alias("partition_columns"),
            _parse_name_list(F.max("buckets")["data_type"]).alias("bucket_columns"),
        )
    )


def extract_column_lines(descriptions: DataFrame) -> DataFrame:
    """Return the trimmed column definitions: the lines before the first heading or blank line."""
    lines = _trim_lines(descriptions)
    name = F.col("col_name")
    separators = lines.filter((name == "") | name.startswith("#"))
    section_ends = separators.groupBy("table_id").agg(F.min("line_no").alias("end"))
    joined_df = lookup_join(lines, section_ends, ["table_id"], "left")
    return joined_df.filter(_precedes(F.col("line_no"), F.col("end"))).drop("end")


def count_column_types(descriptions: DataFrame) -> DataFrame:
    """Return `n_columns` and `n_tables` per `type_family`.

    Decimals that require BIGNUMERIC are classified as wide_decimal. Nested types are counted
    under their outer type.
    """
    name = F.col("col_name")
    line_no = F.col("line_no")
    end = F.col("end")
    is_separator = (name == "") | name.startswith("#")
    # Count each block as if it were the table's first. Blocks after the first heading or blank
    # line are filtered out later, once the lines have been aggregated to counts.
    return (
        _trim_lines(descriptions)
        .withColumn(
            "end",
            F.min(F.when(is_separator, line_no)).over(Window.partitionBy(BLOCK_KEYS)),
        )
        .groupBy(
            *BLOCK_KEYS,
            end,
            F.when(_precedes(line_no, end), _type_family()).alias("type_family")
        )
        .agg(F.count("*").alias("n"), F.min(line_no).alias("line_no"))
        .withColumn("end", F.min(end).over(Window.partitionBy("table_id")))
        .filter(_precedes(line_no, end))
        .groupBy("type_family")
        .agg(
            F.sum("n").alias("n_columns"),
            F.count_distinct("table_id").alias("n_tables"),
        )
    )


def _trim_lines(descriptions: DataFrame) -> DataFrame:
    return descriptions.select(
        "table_id",
        F.shiftright("line_no", _LOG2_LINES_PER_BLOCK).alias("block"),
        "line_no",
        F.trim("col_name").alias("col_name"),
        F.trim("data_type").alias("data_type"),
    )


def _precedes(line_no: Column, end: Column) -> Column:
    return end.isNull() | (line_no < end)


def _parse_name_list(text: Column) -> Column:
    """Parse a string such as [`a`, `b`] into an array of names."""
    stripped = F.translate(F.coalesce(text, F.lit("")), "[]`", "")
    return F.array_remove(F.split(F.trim(stripped), " *, *"), "")


def _type_family() -> Column:
    data_type = normalize_type(F.col("data_type"))
    decimal_family = F.when(requires_bignumeric(data_type), "wide_decimal").otherwise(
        "decimal"
    )
    return (
        F.when(data_type.rlike(r"\Adecimal\([0-9]+,[0-9]+\)\z"), decimal_family)
        .when(data_type.rlike(r"\A[a-z]"), F.regexp_extract(data_type, r"\A[a-z]+", 0))
        .otherwise("unknown")
    )
