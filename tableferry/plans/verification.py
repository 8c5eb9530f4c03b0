"""Validate migrated tables against their sources before the sources are decommissioned."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableferry.errors import describe_error
from tableferry.functions.columns import columns
from tableferry.operators.frames import literal_frame, union_with_label
from tableferry.operators.offsets import Offset
from tableferry.operators.reconcile import compare_partitions
from tableferry.parallel import parallel_map
from tableferry.plans.migration import Migration

_COMPARISON_SCHEMA = (
    "table_name string, source_rows long, target_rows long, is_equal boolean"
)

logger = logging.getLogger(__name__)


def compare_with_source(
    migration: Migration, table: str, offset: Offset | None
) -> DataFrame:
    """Compare a table's values and return one row of `source_rows`, `target_rows` and `is_equal`.

    The source is read with the same offset cutoff and key conversion a migration would apply now.
    """
    expected_df = migration.expected_rows(table, offset)
    # Select the source's columns so that a column missing from the target raises an error.
    target_df = migration.target(table).read().select(columns(expected_df.columns))
    return compare_partitions(expected_df, target_df, by=[])


def compare_tables(migration: Migration, tables: Sequence[str]) -> DataFrame:
    """Compare a few tables in one query, and return one row per `table_name`."""
    if not tables:
        return literal_frame(migration.spark, [], _COMPARISON_SCHEMA)
    offsets = migration.find_offsets(tables).by_table
    return union_with_label(
        {
            name: compare_with_source(migration, name, offsets.get(name))
            for name in tables
        }
    )


def find_mismatched_tables(migration: Migration, tables: Sequence[str]) -> list[str]:
    """Compare any number of tables, and return those that differ or cannot be compared."""
    offsets = migration.find_offsets(tables).by_table

    def matches_source(table: str) -> bool:
        try:
            comparison_df = compare_with_source(migration, table, offsets.get(table))
            source_count, target_count, is_equal = comparison_df.first()
        except Exception as error:
            logger.error("%s cannot be compared: %s", table, describe_error(error))
            return False
        result_text = "equals" if is_equal else "differs from"
        logger.info(
            "%s (%d rows) %s its source (%d rows)",
            table,
            target_count,
            result_text,
            source_count,
        )
        return is_equal

    results = parallel_map(
        migration.spark, matches_source, tables, migration.settings.tables_at_once
    )
    return [
        table for table, is_equal in zip(tables, results, strict=True) if not is_equal
    ]
