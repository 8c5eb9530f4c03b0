"""The control table, where ongoing loads record their offsets."""

from collections.abc import Iterable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import describe_error
from tableferry.operators.offsets import (
    CONTROL_COLUMNS,
    CUTOFF_COLUMN,
    FULL_LOAD,
    Offset,
    find_offsets,
)


@dataclass(frozen=True)
class Offsets:
    """Per-table offsets for a run, with a warning if the lookup failed."""

    by_table: dict[str, Offset] = field(default_factory=dict)
    warning: str | None = None


@dataclass(frozen=True)
class ControlTable:
    """The control table's location, the job type to filter on and the source's cutoff column.

    Without a `format`, `name` is a catalog table. With one, such as parquet or bigquery, `name` is
    the path or identifier that the Spark data source loads with `options`.
    """

    name: str
    format: str | None = None
    options: dict[str, str] = field(default_factory=dict, repr=False)
    job_type: str = FULL_LOAD
    cutoff_column: str = CUTOFF_COLUMN

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the four offset columns."""
        reader = spark.read.options(**self.options)
        df = (
            reader.load(self.name, self.format)
            if self.format
            else reader.table(self.name)
        )
        return df.select(*CONTROL_COLUMNS)

    def offsets(self, spark: SparkSession, tables: Iterable[str]) -> Offsets:
        """Look up all offsets in one query. An unreadable control table is treated as empty."""
        try:
            return Offsets(find_offsets(self.read(spark), tables, self.job_type))
        except (PySparkException, Py4JJavaError) as error:
            reason = describe_error(error)
            return Offsets(
                warning=f"no cutoff, as the control table cannot be read: {reason}"
            )
