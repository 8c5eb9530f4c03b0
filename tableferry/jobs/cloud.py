"""Load the operator's tables into the managed cloud warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.jobs import sql_parts as sql
from tableferry.jobs.tables import INVOICES_BY_MONTH, read_table
from tableferry.operators.keys import convert_key
from tableferry.sinks.cloud import CloudDataset, CloudProject
from tableferry.storage import scratch_folder

LOADED_MONTHS_SQL = f"""
    SELECT 'dwh.invoices' AS destination, month_key, count(*) AS n_rows,
        max(base_amount) AS max_base_amount, false AS is_loaded
    FROM {sql.DATED_INVOICES} GROUP BY month_key
"""


def load_cloud_warehouse(
    spark: SparkSession, data_dir: str, cloud: CloudProject | None = None
) -> DataFrame:
    """Load invoices with native partitioning, clustering and wide decimals; summarize by month.

    Without a `cloud` project this is a dry run: Parquet files are written to a scratch directory
    instead of the bucket, the warehouse is not called, and `is_loaded` is false. `load_options`
    shows the options passed to the connector.
    """
    invoices_df = convert_key(read_table(spark, data_dir, "invoices"), "month_key")
    if cloud:
        table = CloudDataset(spark, cloud, "dwh").table("invoices")
        table.overwrite(invoices_df, INVOICES_BY_MONTH)
        loaded_df = table.read()
    else:
        bucket = scratch_folder(spark, "bucket")
        table = CloudDataset(
            spark, CloudProject("rehearsal", bucket.name), "dwh"
        ).table("invoices")
        loaded_df = table.rehearse(invoices_df, INVOICES_BY_MONTH, bucket)
    options = " ".join(map("=".join, table.load_options(INVOICES_BY_MONTH).items()))
    return loaded_df.groupBy(F.lit(table.name).alias("destination"), "month_key").agg(
        F.count("*").alias("n_rows"),
        F.max("base_amount").alias("max_base_amount"),
        F.lit(cloud is not None).alias("is_loaded"),
        F.lit(options).alias("load_options"),
    )
