"""Read file-based tables with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.functions.columns import columns
from tableferry.storage import Folder


def read_partitioned_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "orc"
) -> DataFrame:
    """Read a table with Hive-style `key=value` partitions, in the schema's column order.

    Without an explicit schema, Spark would infer the partition column's type from the folder
    names and read the string 0024 as the number 24.
    """
    return (
        spark.read.schema(schema)
        .format(file_format)
        .load(path)
        .select(columns(schema.names))
    )


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that land in a folder, or a single file, oldest first."""
    if Folder(spark, path).is_file():
        # The streaming file source only accepts a folder or a glob, so match the file with a glob.
        parent, _, name = path.rpartition("/")
        path = f"{parent or '.'}/{{{name}}}"
    reader = spark.readStream.schema(schema).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)
