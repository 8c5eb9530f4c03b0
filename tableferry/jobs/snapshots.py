"""Snapshots, net changes and version history of the transactional usage table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.jobs import sql_parts as sql
from tableferry.jobs.tables import USAGE_CHANGE_LOG, read_table
from tableferry.jobs.workspace import create_scratch_target
from tableferry.operators.history import build_version_history
from tableferry.operators.snapshots import get_snapshot, compute_net_changes

CUTOVER = datetime(2024, 3, 1, tzinfo=UTC)
MONTH_AFTER_CUTOVER = datetime(2024, 4, 1, tzinfo=UTC)

# Excludes the cutoff column: a change to it alone should not update a target row.
COMPARED_COLUMNS = [
    "account_id",
    "service_code",
    "cell_code",
    "used_at",
    "quantity",
    "charge",
    "remark",
    "day_key",
]

_CUTOVER_SNAPSHOT = sql.usage_snapshot(f"committed_at <= TIMESTAMPTZ '{CUTOVER}'")
_NEXT_MONTH_SNAPSHOT = sql.usage_snapshot(
    f"committed_at <= TIMESTAMPTZ '{MONTH_AFTER_CUTOVER}'"
)

LIVE_USAGE_SQL = f"SELECT * FROM {sql.usage_snapshot()}"


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each usage row, excluding deleted rows."""
    return get_snapshot(read_table(spark, data_dir, "usage_changes"), USAGE_CHANGE_LOG)


USAGE_AT_CUTOVER_SQL = f"SELECT * FROM {_CUTOVER_SNAPSHOT}"


def snapshot_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = CUTOVER
) -> DataFrame:
    """Return a point-in-time usage snapshot, so that a copy can be reproduced or audited."""
    return get_snapshot(
        read_table(spark, data_dir, "usage_changes"), USAGE_CHANGE_LOG, instant
    )


_ROW_CHANGED_CONDITION = " OR ".join(
    f"a.{name} IS DISTINCT FROM b.{name}" for name in COMPARED_COLUMNS
)
NET_USAGE_CHANGES_SQL = f"""
    SELECT usage_id,
        CASE WHEN a.write_id IS NULL THEN 'I' WHEN b.write_id IS NULL THEN 'D'
            ELSE 'U' END AS net_op,
        a.write_id AS old_write_id, b.write_id AS new_write_id,
        a.day_key AS old_day_key, b.day_key AS new_day_key
    FROM {_CUTOVER_SNAPSHOT} a FULL JOIN {_NEXT_MONTH_SNAPSHOT} b USING (usage_id)
    WHERE net_op <> 'U' OR {_ROW_CHANGED_CONDITION}
"""


def net_changes_between_snapshots(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = CUTOVER,
    later: datetime = MONTH_AFTER_CUTOVER,
) -> DataFrame:
    """Return the net inserts, updates and deletes between two snapshots."""
    changes_df = read_table(spark, data_dir, "usage_changes")
    return compute_net_changes(
        changes_df, USAGE_CHANGE_LOG, earlier, later, COMPARED_COLUMNS
    ).select(
        "usage_id",
        "net_op",
        F.col("old.write_id").alias("old_write_id"),
        F.col("new.write_id").alias("new_write_id"),
        F.col("old.day_key").alias("old_day_key"),
        F.col("new.day_key").alias("new_day_key"),
    )


USAGE_VERSIONS_SQL = f"""
    SELECT usage_id, write_id, committed_at AS valid_from,
        lead(committed_at) OVER (PARTITION BY usage_id ORDER BY write_id) AS valid_to,
        {sql.USAGE_VALUE_COLUMNS}, day_key
    FROM (SELECT DISTINCT ON (usage_id, write_id) * FROM usage_changes ORDER BY stmt_id DESC)
    QUALIFY op <> 'D'
"""


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each usage row with its validity interval (SCD Type 2)."""
    target = create_scratch_target(spark, "usage_history")
    target.overwrite(
        build_version_history(
            read_table(spark, data_dir, "usage_changes"), USAGE_CHANGE_LOG
        )
    )
    return target.read()
