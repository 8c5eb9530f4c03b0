"""Compute exact column statistics and detect duplicate IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tableferry.functions.columns import column, columns


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with `n_rows`, `n_null`, `n_distinct` and string metrics.

    `n_empty`, `n_padded` and `max_bytes` are null for non-string columns. All columns are
    profiled in a single scan, with partial aggregation before the shuffle.
    """
    fields = df.schema.fields
    value_cols_by_type = {"string": "text"}
    for field in fields:
        value_cols_by_type.setdefault(
            field.dataType.simpleString(), f"slot_{len(value_cols_by_type)}"
        )

    def build_unpivot_struct(col_index: int, field: StructField) -> Column:
        """Store a value in the struct field for its type, to avoid casting everything to string."""
        field_type = field.dataType.simpleString()
        values = (
            (column(field.name) if data_type == field_type else F.lit(None)).alias(
                value_col
            )
            for data_type, value_col in value_cols_by_type.items()
        )
        is_not_null = column(field.name).isNotNull().alias("is_set")
        return F.struct(F.lit(col_index).alias("column_no"), is_not_null, *values)

    value_counts = (
        df.select(
            F.inline(
                F.array(*(build_unpivot_struct(*entry) for entry in enumerate(fields)))
            )
        )
        .groupBy("column_no", "is_set", *value_cols_by_type.values())
        .agg(F.count("*").alias("n"))
        .select("column_no", "is_set", F.col("text").cast("string"), "n")
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    placeholder_df = df.sparkSession.range(len(fields), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(False), F.lit(None), F.lit(0)
    )

    col_index = F.col("column_no")
    text = F.col("text")
    is_string = F.lit([isinstance(field.dataType, StringType) for field in fields])[
        col_index
    ]
    is_padded = text.startswith(" ") | text.endswith(" ")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        value_counts.union(placeholder_df)
        .groupBy(col_index)
        .agg(
            F.lit(df.columns)[col_index].alias("column_name"),
            F.sum("n").alias("n_rows"),
            count_rows_where(~F.col("is_set")).alias("n_null"),
            F.count_if("is_set").alias("n_distinct"),
            F.when(is_string, count_rows_where(text == "")).alias("n_empty"),
            F.when(is_string, count_rows_where(is_padded)).alias("n_padded"),
            F.max(F.octet_length(text)).cast("long").alias("max_bytes"),
        )
        .drop("column_no")
    )


def find_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Return each `row_id` that occurs more than once, with `n_rows` and `n_variants`.

    One variant means exact duplicates; more mean conflicting records. Grouping by all columns
    first avoids skew by distributing an ID with many variants across tasks.
    """
    return (
        df.groupBy(columns(df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(column(key).alias("row_id"))
        .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants"))
        .filter(F.col("n_rows") > 1)
    )
