"""Estimate a table's staging and target size in bytes by writing a sample."""

from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import columns, make_unique_column_name
from tableferry.operators.keys import convert_key
from tableferry.operators.snapshots import ChangeLog, get_table_rows
from tableferry.sinks.layout import UNPARTITIONED, Layout, Partition
from tableferry.storage import scratch_folder, scratch_tables

_SAMPLE_BITS = 53


class SizeEstimate(NamedTuple):
    est_rows: int
    sample_rows: int
    stage_bytes: int
    target_bytes: int


def estimate_size(
    rows: DataFrame,
    layout: Layout,
    change_log: ChangeLog | None = None,
    share: float = 0.01,
    least_rows: int = 2_000,
) -> SizeEstimate:
    """Write a fraction `share` of the rows, or `least_rows` if larger, and extrapolate the size.

    Whole partitions are sampled where they fit. Taking a few rows from many partitions would
    measure only per-file overhead, not how well a full file compresses.
    """
    if not 0 < share <= 1:
        raise ValueError("the share must lie above 0 and not above 1")
    if layout.partition_field:
        rows = convert_key(rows, layout.partition_field)
    row_counts = layout.partition_sizes(rows)
    n_rows = sum(row_counts.values())
    share = min(max(share, least_rows / max(n_rows, 1)), 1.0)
    sampled_partitions = _sample_partitions(row_counts, share * n_rows)
    row_fraction = min(
        max(share * n_rows, 1) / max(sum(sampled_partitions.values()), 1), 1.0
    )
    rand_col = make_unique_column_name(rows.columns, "_lot")
    sample_df = layout.rows_in(rows, sampled_partitions.keys()).withColumn(
        rand_col, _lot(change_log) / row_fraction
    )
    sample_df = sample_df.filter(F.col(rand_col) < 1)
    if change_log:
        sample_df = get_table_rows(sample_df, change_log)
        n_rows = round(
            get_table_rows(rows.filter(_lot(change_log) < share), change_log).count()
            / share
        )
    with scratch_tables(rows.sparkSession, "sample") as materialize:
        # Without a shuffle, every scan task would write its own small file.
        rebalanced_df = materialize(sample_df.hint("rebalance"))
        full_df = rebalanced_df.drop(rand_col)
        half_df = rebalanced_df.filter(F.col(rand_col) < 0.5).drop(rand_col)
        n_full, n_half = rebalanced_df.agg(
            F.count("*"), F.count_if(F.col(rand_col) < 0.5)
        ).first()

        def extrapolate_bytes(write_layout: Layout, file_count_ratio: float) -> int:
            """Derive per-row size and file overhead from the full and half samples; scale each."""
            sample_bytes = _measure_written_bytes(full_df, write_layout)
            if n_full == n_rows:
                return sample_bytes
            marginal_bytes = sample_bytes - _measure_written_bytes(
                half_df, write_layout
            )
            bytes_per_row = min(
                max(marginal_bytes, 0) / max(n_full - n_half, 1),
                sample_bytes / max(n_full, 1),
            )
            return round(
                bytes_per_row * n_rows
                + (sample_bytes - bytes_per_row * n_full) * file_count_ratio
            )

        target_bytes = extrapolate_bytes(
            layout, len(row_counts) / max(len(sampled_partitions), 1)
        )
        return SizeEstimate(
            n_rows, n_full, extrapolate_bytes(UNPARTITIONED, 1), target_bytes
        )


def _sample_partitions(
    row_counts: dict[Partition, int], rows_needed: float
) -> dict[Partition, int]:
    """Sample partitions, weighted by row count, until they contain at least `rows_needed` rows."""

    def get_sort_key(partition: Partition) -> float:
        return (
            int.from_bytes(sha256(str(partition).encode()).digest()[:8])
            / row_counts[partition]
        )

    sampled_partitions = {}
    for partition in sorted(row_counts, key=get_sort_key):
        sampled_partitions[partition] = row_counts[partition]
        if (rows_needed := rows_needed - row_counts[partition]) <= 0:
            break
    return sampled_partitions


def _lot(change_log: ChangeLog | None) -> Column:
    """Return a pseudorandom sampling value in [0, 1), identical for all changes to the same key."""
    if change_log is None:
        return F.rand(seed=0)
    return (
        F.pmod(F.xxhash64(*columns(change_log.keys)), 2**_SAMPLE_BITS) / 2**_SAMPLE_BITS
    )


def _measure_written_bytes(rows: DataFrame, layout: Layout) -> int:
    temp_dir = scratch_folder(rows.sparkSession, "trial")
    try:
        layout.write(rows, temp_dir.path)
        return temp_dir.size()
    finally:
        temp_dir.remove()
