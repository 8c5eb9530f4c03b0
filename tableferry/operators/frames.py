"""DataFrame construction and reshaping helpers shared across reports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer knows is empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).limit(0).select(null_columns)


def literal_frame(
    spark: SparkSession, records: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    if not records:
        return empty_frame(spark, struct_type)
    rows = [F.struct(*map(F.lit, record)).cast(struct_type) for record in records]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def union_with_label(
    dfs_by_name: Mapping[object, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column with each one's name."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def aggregate_per_column(
    df: DataFrame, aggregates_by_column: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute all named aggregates in one pass and return one row per `column_name`."""
    entries = [
        F.struct(F.lit(name).alias("column_name"), *aggregates)
        for name, aggregates in aggregates_by_column.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
