"""Detect schema drift across a warehouse and map its schemas to the cloud warehouse.

The inputs are exported table descriptions; see the `descriptions` module.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.cloud_columns import (
    normalize_type,
    to_cloud_type,
    is_valid_column_name,
    sanitize_column_name,
)
from tableferry.operators.descriptions import (
    BLOCK_KEYS,
    parse_layouts,
    extract_column_lines,
)
from tableferry.operators.frames import union_with_label
from tableferry.operators.skew import lookup_join
from tableferry.sinks.cloud import MAX_CLUSTER_FIELDS, UNCLUSTERABLE_TYPES

_FOLDED_NAME_KEYS = ["table_id", "folded"]


def detect_column_drift(planning_df: DataFrame, cutover_df: DataFrame) -> DataFrame:
    """Return the columns that were added, dropped or retyped between two exports.

    Case and spaces are ignored, and only the first occurrence of a duplicate column name is
    compared. `described_in` shows which exports contain the table: planning, cutover or both.
    """
    exports = {"planning": planning_df, "cutover": cutover_df}
    side = F.col("side")
    type_struct = F.struct("line_no", normalize_type(F.col("data_type")).alias("type"))
    old, new = F.col("planning"), F.col("cutover")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(~old["type"].eqNullSafe(new["type"]), "retyped")
    )
    changed_df = (
        union_with_label(
            {name: extract_column_lines(df) for name, df in exports.items()}, "side"
        )
        .groupBy("table_id", F.lower("col_name").alias("column_name"))
        .agg(
            *(F.min(F.when(side == name, type_struct)).alias(name) for name in exports)
        )
        .filter(change_type.isNotNull())
    )
    described_in = F.when(F.min(side) == F.max(side), F.min(side)).otherwise("both")
    tables_df = (
        union_with_label(exports, "side")
        .groupBy("table_id")
        .agg(described_in.alias("described_in"))
    )
    return lookup_join(changed_df, tables_df, ["table_id"]).select(
        "table_id",
        "column_name",
        change_type.alias("column_change"),
        old["type"].alias("old_type"),
        new["type"].alias("new_type"),
        "described_in",
    )


def find_cloud_incompatibilities(descriptions_df: DataFrame) -> DataFrame:
    """Return each reason a table would be rejected, as `obstacle` and the offending `column_name`."""
    col_name = F.col("col_name")
    columns_df = extract_column_lines(descriptions_df).withColumn(
        "folded", F.lower(col_name)
    )
    is_clusterable = ~F.lower("data_type").rlike(
        rf"\A({'|'.join(UNCLUSTERABLE_TYPES)}|uniontype)"
    )
    names_df = columns_df.groupBy(_FOLDED_NAME_KEYS).agg(
        F.count("*").alias("n"),
        F.bool_and(is_clusterable.eqNullSafe(True)).alias("clusterable"),
    )
    invalid_names_df = names_df.filter(
        (F.col("n") > 1) | ~is_valid_column_name(F.col("folded"))
    )

    layouts_df = parse_layouts(descriptions_df)
    over_limit_df = layouts_df.filter(F.size("bucket_columns") > MAX_CLUSTER_FIELDS)
    bucket_cols_df = layouts_df.select(
        "table_id", F.explode("bucket_columns").alias("col_name")
    )
    bucket_cols_df = bucket_cols_df.withColumn("folded", F.lower(col_name))
    unclusterable_df = lookup_join(
        bucket_cols_df, names_df.filter("clusterable"), _FOLDED_NAME_KEYS, "anti"
    )
    check_results = {
        "too_many_buckets": over_limit_df.withColumn(
            "col_name", F.lit(None).cast("string")
        ),
        "unclusterable_bucket": unclusterable_df,
        "illegal_name": lookup_join(
            columns_df, invalid_names_df, _FOLDED_NAME_KEYS, "semi"
        ),
    }
    violations_by_check = {
        check: df.select("table_id", col_name) for check, df in check_results.items()
    }
    violations_df = union_with_label(violations_by_check, "obstacle")
    return violations_df.select(
        "table_id", "obstacle", col_name.alias("column_name")
    ).distinct()


def build_cloud_schemas(descriptions_df: DataFrame) -> DataFrame:
    """Return each column's `field_no`, `target_name` and `target_type` in the cloud warehouse.

    If a table has exactly one partition column, it moves last and becomes a date. The first
    occurrence of a valid name, ignoring case, is preserved. Invalid and duplicate names are
    sanitized and suffixed with their `field_no`.
    """
    fields_df = _with_target_names(_with_target_order(descriptions_df))
    target_type = F.when(F.col("is_key"), "date").otherwise(
        to_cloud_type(F.col("data_type"))
    )
    return fields_df.select(
        "table_id",
        "line_no",
        "field_no",
        F.col("col_name").alias("source_name"),
        "target_name",
        target_type.alias("target_type"),
    )


def _with_target_order(descriptions_df: DataFrame) -> DataFrame:
    """Add `is_key`, `field_no` and `salt`, a hash of the table's column names to avoid collisions."""
    keys_df = parse_layouts(descriptions_df).filter(F.size("partition_columns") == 1)
    keys_df = keys_df.select("table_id", F.col("partition_columns")[0].alias("key"))
    columns_df = extract_column_lines(descriptions_df)
    line_no = F.col("line_no")
    table_window = Window.partitionBy("table_id")
    blocks_df = (
        lookup_join(columns_df, keys_df, ["table_id"], "left")
        .groupBy(BLOCK_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.min(F.when(F.col("col_name") == F.col("key"), line_no)).alias("key_line"),
            F.bit_xor(F.xxhash64(line_no, "col_name")).alias("salt"),
        )
        .select(
            *BLOCK_KEYS,
            (F.sum("n").over(table_window.orderBy("block")) - F.col("n")).alias(
                "n_before"
            ),
            F.sum("n").over(table_window).alias("n_fields"),
            F.min("key_line").over(table_window).alias("key_line"),
            F.hex(F.bit_xor("salt").over(table_window)).alias("salt"),
        )
    )
    is_key = line_no.eqNullSafe(F.col("key_line"))
    position = F.col("n_before") + F.row_number().over(
        Window.partitionBy(BLOCK_KEYS).orderBy(line_no)
    )
    shift = (line_no > F.col("key_line")).eqNullSafe(True).cast("int")
    field_no = F.when(is_key, F.col("n_fields")).otherwise(position - shift).cast("int")
    return lookup_join(columns_df, blocks_df, BLOCK_KEYS).withColumns(
        {"is_key": is_key, "field_no": field_no}
    )


def _with_target_names(fields_df: DataFrame) -> DataFrame:
    col_name = F.col("col_name")
    field_no = F.col("field_no").cast("string")
    valid_df = fields_df.filter(is_valid_column_name(col_name)).withColumn(
        "folded", F.lower(col_name)
    )
    first_occurrences_df = valid_df.groupBy(_FOLDED_NAME_KEYS).agg(
        F.min("line_no").alias("owner")
    )

    def join_first_occurrence(df: DataFrame) -> DataFrame:
        candidates_df = df.drop("owner").withColumn("folded", F.lower("target_name"))
        return lookup_join(
            candidates_df, first_occurrences_df, _FOLDED_NAME_KEYS, "left"
        )

    is_first_occurrence = F.col("owner") == F.col("line_no")
    candidate_name = F.when(is_first_occurrence, col_name).otherwise(
        sanitize_column_name(col_name, field_no)
    )
    fields_df = join_first_occurrence(fields_df.withColumn("target_name", col_name))
    fields_df = join_first_occurrence(
        fields_df.withColumn("target_name", candidate_name)
    )
    salted_name = F.when(
        ~is_first_occurrence,
        sanitize_column_name(col_name, F.concat_ws("_", "salt", field_no)),
    )
    return fields_df.withColumn("target_name", F.coalesce(salted_name, "target_name"))
