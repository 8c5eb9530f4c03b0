"""Create scratch output locations for jobs and register source tables in the catalog."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tableferry.jobs.tables import SCHEMAS, table_path
from tableferry.settings import Settings
from tableferry.sinks.target import Dataset, Target
from tableferry.sources.control import ControlTable
from tableferry.sources.warehouse import LAYOUT_PROPERTY, SourceLayout
from tableferry.storage import Folder, scratch_folder


def create_scratch_target(spark: SparkSession, name: str) -> Target:
    """Return an unpublished target in the shared scratch space."""
    return Target(spark, scratch_folder(spark, name).path)


def create_scratch_dataset(
    spark: SparkSession, name: str, view_schema: str | None = None
) -> Dataset:
    """Return an empty dataset in the shared scratch space."""
    return Dataset(spark, scratch_folder(spark, name).path, view_schema)


def create_scratch_settings(spark: SparkSession, **settings) -> Settings:
    """Return settings with staging, log and target paths under a new shared scratch directory."""
    root = scratch_folder(spark, "migration")
    return Settings((root / "work").path, (root / "targets").path, **settings)


def get_control_table(data_dir: str) -> ControlTable:
    return ControlTable(table_path(data_dir, "ctl_offsets"), format="parquet")


@contextmanager
def temporary_schema(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a catalog schema, yield its name and drop it on exit."""
    schema = f"{purpose}_{uuid.uuid4().hex}"
    location = scratch_folder(spark, "catalog").uri()
    spark.sql(f"CREATE SCHEMA {schema} LOCATION :home", {"home": location})
    try:
        yield schema
    finally:
        spark.sql(f"DROP SCHEMA {schema} CASCADE")


@contextmanager
def attached_warehouse(
    spark: SparkSession, data_dir: str, layouts: Mapping[str, SourceLayout]
) -> Iterator[str]:
    """Register tables and their layouts in a temporary catalog schema and yield its name.

    The tables are external: no data is copied, and dropping them does not delete their files.
    """
    with temporary_schema(spark, "warehouse") as schema:
        for name, layout in layouts.items():
            location = Folder(spark, table_path(data_dir, name)).uri()
            spark.sql(
                f"CREATE EXTERNAL TABLE {schema}.{name} ({SCHEMAS[name]}) USING parquet"
                f" LOCATION :files TBLPROPERTIES ('{LAYOUT_PROPERTY}' = :layout)",
                {"files": location, "layout": layout.to_property()},
            )
        yield schema
