"""BigQuery targets, loaded through the Spark BigQuery connector.

The connector is not bundled; pass it with `spark-submit --packages` or `--jars`.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import LoadRejectedError, RowCountMismatchError
from tableferry.sinks.evolution import validate_not_null
from tableferry.sinks.layout import UNPARTITIONED, Layout
from tableferry.storage import Folder, materialize

# Connector options for every load: Parquet staged in a bucket, wide decimals, schema evolution.
LOAD_OPTIONS = {
    "writeMethod": "indirect",
    "intermediateFormat": "parquet",
    "useBignumericType": "true",
    "allowFieldAddition": "true",
    "allowFieldRelaxation": "true",
    "enableListInference": "true",
}

# BigQuery's limits on the number and types of clustering columns.
MAX_CLUSTER_FIELDS = 4
UNCLUSTERABLE_TYPES = ("float", "double", "binary", "array", "map", "struct")


@dataclass(frozen=True)
class CloudProject:
    """The billing project and temporary bucket used for load jobs."""

    project: str
    temporary_bucket: str
    connector: str = "bigquery"


@dataclass(frozen=True)
class CloudTable:
    """A BigQuery table, with `name` in the form `<dataset>.<table>`."""

    spark: SparkSession
    cloud: CloudProject
    name: str

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.cloud.connector)
        return reader.option("parentProject", self.cloud.project).load(self.name)

    def load_options(self, layout: Layout) -> dict[str, str]:
        """Return connector options that apply `layout` as native partitioning and clustering."""
        options = {
            "parentProject": self.cloud.project,
            "temporaryGcsBucket": self.cloud.temporary_bucket,
            "partitionField": layout.partition_field,
            "partitionType": layout.partition_field and layout.granularity,
            "clusteredFields": ",".join(layout.cluster_fields),
        }
        return LOAD_OPTIONS | {name: value for name, value in options.items() if value}

    def overwrite(
        self,
        df: DataFrame,
        layout: Layout = UNPARTITIONED,
        required: Collection[str] = (),
        expected_rows: int | None = None,
    ) -> None:
        """Overwrite the table in a single load job.

        BigQuery handles partitioning and clustering, so no shuffle is needed. The load is atomic
        but its commit cannot be deferred, so a row count mismatch is detected only after the data
        is visible.
        """
        _validate_load(df, layout, required)
        writer = df.write.format(self.cloud.connector).options(
            **self.load_options(layout)
        )
        writer.save(self.name, mode="overwrite")
        if (
            expected_rows is not None
            and (row_count := self.read().count()) != expected_rows
        ):
            raise RowCountMismatchError(
                f"{self.name} now holds {row_count} rows instead of {expected_rows}"
            )

    def discard_unpublished(self) -> None:
        """Do nothing, since an aborted load job leaves no data in BigQuery."""

    def rehearse(
        self,
        df: DataFrame,
        layout: Layout,
        folder: Folder,
        required: Collection[str] = (),
    ) -> DataFrame:
        """Dry-run a load without calling BigQuery, and return the rows that would be loaded.

        Validates the input as `overwrite` does, then writes the Parquet files to the new `folder`.
        """
        _validate_load(df, layout, required)
        return materialize(df, folder)


@dataclass(frozen=True)
class CloudDataset:
    """A BigQuery dataset that a migration can use in place of a Parquet `Dataset`."""

    spark: SparkSession
    cloud: CloudProject
    name: str

    def table(self, name: str, run_id: str | None = None) -> CloudTable:
        """Return the named table. `run_id` is ignored because load jobs are atomic."""
        return CloudTable(self.spark, self.cloud, f"{self.name}.{name}")


def _validate_load(df: DataFrame, layout: Layout, required: Collection[str]) -> None:
    """Fail fast on a load that BigQuery would reject only after the full upload."""
    if len(layout.cluster_fields) > MAX_CLUSTER_FIELDS:
        raise LoadRejectedError(
            f"the warehouse clusters by at most {MAX_CLUSTER_FIELDS} fields; choose among"
            f" {', '.join(layout.cluster_fields)} with the table option cluster"
        )
    for name in layout.cluster_fields:
        type_name = df.schema[name].dataType.typeName()
        if type_name in UNCLUSTERABLE_TYPES:
            raise LoadRejectedError(
                f"the warehouse cannot cluster by the {type_name} field {name}"
            )
    validate_not_null(df, required)
