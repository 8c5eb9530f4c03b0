"""Partitioning and clustering for target tables."""

from collections.abc import Set
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tableferry.functions.columns import column, columns, make_unique_column_name
from tableferry.functions.instants import check_granularity, format_utc_timestamp

# A partition value as a string, such as "2024-03-05". None represents the null partition, or the
# single partition of an unpartitioned table.
Partition = str | None

# Spark's folder name placeholder for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Caps file size even when a single task writes an entire oversized partition.
_MAX_ROWS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class Layout:
    """One folder per value of `partition_field`, and rows sorted by `cluster_fields` in each file.

    `granularity` is the time period that each partition covers.
    """

    partition_field: str | None = None
    granularity: str | None = None
    cluster_fields: tuple[str, ...] = ()

    def __post_init__(self):
        if self.granularity is not None:
            check_granularity(self.granularity)
        object.__setattr__(self, "cluster_fields", tuple(self.cluster_fields))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort rows so that each task writes a small number of evenly sized files.

        Files in an oversized partition cover clustering key ranges that overlap only at their
        boundaries, so filters on the clustering columns can skip most files.
        """
        partition_cols = columns([self.partition_field] if self.partition_field else [])
        if not self.cluster_fields:
            # Unlike `repartition`, a rebalance splits an oversized partition across many tasks.
            return df.hint("rebalance", *partition_cols) if partition_cols else df
        # Salt with the input partition id to break ties, so a hot key can span several ranges.
        sort_cols = partition_cols + columns(self.cluster_fields)
        salt_col = make_unique_column_name(df.columns, "_split")
        return (
            df.withColumn(salt_col, F.spark_partition_id())
            .repartitionByRange(*sort_cols, salt_col)
            .drop(salt_col)
            .sortWithinPartitions(*sort_cols)
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` as Parquet in this layout. `path` must not already exist."""
        writer = self.arrange(df).write
        if self.partition_field:
            writer = writer.partitionBy(self.partition_field)
        writer.options(timeZone="UTC", maxRecordsPerFile=_MAX_ROWS_PER_FILE).parquet(
            path
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partitions in `df`. They are time-based, so the count is bounded."""
        if not self.partition_field:
            return set() if df.isEmpty() else {None}
        distinct_df = df.select(column(self.partition_field)).distinct()
        return {
            value for (value,) in distinct_df.select(self._partition_text(df)).collect()
        }

    def partition_sizes(self, df: DataFrame) -> dict[Partition, int]:
        """Return the row count of each non-empty partition."""
        return dict(df.groupBy(self._partition_text(df)).count().collect())

    def rows_in(self, df: DataFrame, partitions: Set[Partition]) -> DataFrame:
        """Filter `df` to the given partitions. Target scans prune all other partitions."""
        return df.filter(self._lies_in(df, partitions))

    def rows_outside(self, df: DataFrame, partitions: Set[Partition]) -> DataFrame:
        return df.filter(~self._lies_in(df, partitions))

    def _lies_in(self, df: DataFrame, partitions: Set[Partition]) -> Column:
        value = self._partition_text(df)
        is_listed = value.isin(sorted(partitions - {None}))
        return F.when(value.isNull(), None in partitions).otherwise(is_listed)

    def _partition_text(self, df: DataFrame) -> Column:
        if not self.partition_field:
            return F.lit(None).cast("string")
        value = column(self.partition_field)
        is_timestamp = isinstance(
            df.schema[self.partition_field].dataType, TimestampType
        )
        return format_utc_timestamp(value) if is_timestamp else value.cast("string")


UNPARTITIONED = Layout()


def partition_in(folder: str) -> Partition:
    """Parse the partition value from a `<load>` or `<load>/<field>=<value>` folder path."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION_VALUE) else unquote(value)
