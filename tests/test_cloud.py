"""Tests for cloud warehouse loads, using a fake connector that records each request."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tableferry.errors import LoadRejectedError
from tableferry.jobs.workspace import temporary_schema
from tableferry.plans.migration import WarehouseMigration
from tableferry.settings import Settings
from tableferry.sinks.cloud import CloudDataset, CloudProject
from tableferry.sinks.layout import UNPARTITIONED, Layout
from tableferry.storage import Folder


@pytest.fixture
def cloud(spark, tmp_path):
    """Return a project whose connector records each load and its options as JSON in the bucket."""
    bucket = str(tmp_path)

    class RecordingWriter(DataSourceWriter):
        def __init__(self, request):
            self.request = request

        def write(self, rows):
            message = WriterCommitMessage()
            message.rows = [[str(value) for value in row] for row in rows]
            return message

        def commit(self, messages):
            load = self.request | {
                "rows": [row for message in messages for row in message.rows]
            }
            Path(bucket, load["path"]).write_text(json.dumps(load))

    class RecordedLoadReader(DataSourceReader):
        def __init__(self, name):
            self.name = name

        def read(self, partition):
            return (
                (row,)
                for row in json.loads(Path(bucket, self.name).read_text())["rows"]
            )

    class RecordingConnector(DataSource):
        def schema(self):
            return "row array<string>"

        def reader(self, schema):
            return RecordedLoadReader(self.options["path"])

        def writer(self, schema, overwrite):
            return RecordingWriter(dict(self.options) | {"overwrite": overwrite})

    spark.dataSource.register(RecordingConnector)
    return CloudProject("example-project", bucket, RecordingConnector.name())


@pytest.fixture
def table(spark):
    return CloudDataset(
        spark, CloudProject("example-project", "example-bucket"), "out"
    ).table("t")


def test_migration_passes_source_layout_to_connector(spark, cloud, tmp_path):
    with temporary_schema(spark, "source") as schema:
        df = spark.sql("SELECT '202402' AS month, 1 AS a, 2 AS b")
        df.write.partitionBy("month").bucketBy(1, "b", "a").saveAsTable(
            f"{schema}.sales"
        )
        settings = Settings(str(tmp_path / "work"), cloud=cloud)
        WarehouseMigration(spark, settings, schema, "out").migrate_table("sales")
    assert json.loads((tmp_path / "out.sales").read_text()) == {
        "path": "out.sales",
        "overwrite": True,
        "parentproject": "example-project",
        "temporarygcsbucket": str(tmp_path),
        "writemethod": "indirect",
        "intermediateformat": "parquet",
        "enablelistinference": "true",
        "usebignumerictype": "true",
        "allowfieldaddition": "true",
        "allowfieldrelaxation": "true",
        "partitionfield": "month",
        "partitiontype": "MONTH",
        "clusteredfields": "b,a",
        "rows": [["1", "2", str(date(2024, 2, 1))]],
    }


def test_load_options_omit_unset_layout_fields(table):
    base_options = table.load_options(UNPARTITIONED)
    assert (
        not {"partitionField", "partitionType", "clusteredFields"} & base_options.keys()
    )
    clustered_options = table.load_options(Layout(cluster_fields=tuple("abcd")))
    assert clustered_options == base_options | {"clusteredFields": "a,b,c,d"}


def test_rejects_more_than_four_cluster_fields(spark, table):
    df = spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c, 4 AS d, 5 AS e")
    with pytest.raises(LoadRejectedError, match="at most 4"):
        table.overwrite(df, Layout(cluster_fields=tuple("abcde")))


def test_rejects_invalid_load_before_upload(spark, table, tmp_path):
    df = spark.sql("SELECT 0.5D AS ratio, int(NULL) AS id")
    bucket = tmp_path / "bucket"
    with pytest.raises(LoadRejectedError, match="cluster"):
        table.overwrite(df, Layout(cluster_fields=("ratio",)))
    with pytest.raises(LoadRejectedError, match="required"):
        table.rehearse(df, UNPARTITIONED, Folder(spark, str(bucket)), required=["id"])
    assert not bucket.exists()
