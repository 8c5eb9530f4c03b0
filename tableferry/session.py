"""Spark session setup for the CLI. Library functions accept any session."""

from pyspark.sql import SparkSession

# Applied only when not already set by spark-submit or spark-defaults.conf.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, these timestamps have Parquet statistics, so cutoff filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def start_session(app_name: str, hive: bool = False) -> SparkSession:
    """Get or create a Spark session, using the Hive metastore as the catalog if `hive` is set."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = (builder.enableHiveSupport() if hive else builder).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
