"""Read a warehouse schema through the Spark catalog."""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import TableRejectedError
from tableferry.functions.columns import find_column_name, quoted
from tableferry.operators.inventory import STAGE_SUFFIX
from tableferry.operators.snapshots import ChangeLog, get_table_rows
from tableferry.sources.database import Database
from tableferry.storage import Folder

# The table property in which a view, a flat export or a change log declares its layout.
LAYOUT_PROPERTY = "tableferry.layout"


@dataclass(frozen=True)
class SourceLayout:
    """The layout of a source table. `change_log` is set if the table stores every row version.

    An ACID table stores its row versions in files that only Hive can merge correctly.
    """

    partition_columns: tuple[str, ...] = ()
    bucket_columns: tuple[str, ...] = ()
    change_log: ChangeLog | None = None
    is_acid: bool = False
    is_view: bool = False

    def date_key(self, column_name: str | None = None) -> str | None:
        """Return the date partition column. With several candidates, `column_name` is required."""
        if column_name is not None:
            if key := find_column_name(self.partition_columns, column_name):
                return key
            raise TableRejectedError(
                f"{column_name} is not among the partition columns"
            )
        if len(self.partition_columns) > 1:
            raise TableRejectedError(
                f"choose the date key among {', '.join(self.partition_columns)}"
            )
        return next(iter(self.partition_columns), None)

    def to_property(self) -> str:
        """Serialize this layout as the JSON value of `LAYOUT_PROPERTY`."""
        return json.dumps(asdict(self))


class WarehouseSchema:
    """The tables and views of one catalog schema. ACID tables require a Hive `server`."""

    def __init__(self, spark: SparkSession, name: str, server: Database | None = None):
        self.spark = spark
        self.name = name
        self._server = server

    def tables(self) -> list[str]:
        """Return the table and view names, excluding temporary views and leftover staging tables."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return sorted(
            row.tableName
            for row in table_rows
            if not row.isTemporary and not row.tableName.lower().endswith(STAGE_SUFFIX)
        )

    def layout(self, table: str) -> SourceLayout:
        """Return a table's layout from catalog metadata, falling back to `LAYOUT_PROPERTY`."""
        description_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.full_name(table)} AS JSON"
        )
        metadata = json.loads(description_df.first()[0])
        properties = metadata.get("table_properties", {})
        declared_layout = json.loads(properties.get(LAYOUT_PROPERTY, "{}"))
        merged_metadata = declared_layout | metadata
        log = declared_layout.get("change_log")
        return SourceLayout(
            partition_columns=tuple(merged_metadata.get("partition_columns", ())),
            bucket_columns=tuple(merged_metadata.get("bucket_columns", ())),
            change_log=ChangeLog(**log | {"keys": tuple(log["keys"])}) if log else None,
            is_acid=properties.get("transactional", "").lower() == "true",
            is_view=metadata.get("type") == "VIEW",
        )

    def shape(self, table: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.table(self.full_name(table)).limit(0)

    def read(self, table: str, layout: SourceLayout) -> DataFrame:
        """Return the table's current rows."""
        if layout.is_acid:
            raise TableRejectedError(f"Spark would misread the ACID table {table}")
        df = self.spark.table(self.full_name(table))
        return get_table_rows(df, layout.change_log) if layout.change_log else df

    def needs_export(self, layout: SourceLayout) -> bool:
        """Return whether the table must be exported through Hive.

        This applies to ACID tables and, if a server is configured, to views, which may select from
        ACID tables. A view that declares a change log is read by Spark.
        """
        is_hive_view = (
            layout.is_view and layout.change_log is None and self._server is not None
        )
        return layout.is_acid or is_hive_view

    def export(self, table: str, folder: Folder) -> DataFrame:
        """Export a table's current rows through Hive to a new Parquet folder and read them back.

        Only Hive knows which files of an ACID table belong to open or aborted transactions.
        """
        if self._server is None:
            raise TableRejectedError(
                f"the ACID table {table} needs the hive_server settings"
            )
        # Dropping an external table keeps its files. The staging suffix hides it from listings.
        staging_table = self.full_name(f"export_{uuid.uuid4().hex}{STAGE_SUFFIX}")
        self._server.execute(
            self.spark,
            f"CREATE EXTERNAL TABLE {staging_table} STORED AS PARQUET LOCATION {folder.uri()!r}"
            f" AS SELECT * FROM {self.full_name(table)}",
        )
        self._server.execute(self.spark, f"DROP TABLE {staging_table}")
        return self.spark.read.schema(self.shape(table).schema).parquet(folder.path)

    def full_name(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"
