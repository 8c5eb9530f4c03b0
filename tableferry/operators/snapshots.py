"""Build snapshots of a transactional table from its change log of inserts, updates and deletes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column, columns
from tableferry.operators.skew import first_row_per_group


@dataclass(frozen=True)
class ChangeLog:
    """Column mapping for a change data capture (CDC) log.

    `keys` identify a row, and its versions are ordered by `write`, then `statement`. Changes that
    match on all of these are duplicates. Any operation other than `delete_code` is an upsert.
    """

    keys: tuple[str, ...]
    write: str = "write_id"
    statement: str = "stmt_id"
    operation: str = "op"
    committed_at: str = "committed_at"
    delete_code: str = "D"

    @property
    def identity(self) -> list[str]:
        """The columns that uniquely identify a change."""
        return [*self.keys, self.write, self.statement]

    @property
    def bookkeeping(self) -> list[str]:
        """The CDC metadata columns."""
        return [self.write, self.statement, self.operation, self.committed_at]

    def version(self) -> Column:
        return F.struct(column(self.write), column(self.statement))

    def is_delete(self) -> Column:
        return column(self.operation).eqNullSafe(self.delete_code)

    def committed_by(self, as_of: datetime) -> Column:
        if as_of.tzinfo is None:
            raise ValueError("the instant must carry a time zone")
        return column(self.committed_at) <= as_of


def get_latest_changes(changes_df: DataFrame, change_log: ChangeLog) -> DataFrame:
    """Deduplicate to the latest change per key, including deletes."""
    newest_first = [
        column(change_log.write).desc(),
        column(change_log.statement).desc(),
    ]
    return first_row_per_group(changes_df, change_log.keys, newest_first)


def get_snapshot(
    changes_df: DataFrame, change_log: ChangeLog, as_of: datetime | None = None
) -> DataFrame:
    """Return the active rows with their version columns, optionally as of a point in time."""
    if as_of is not None:
        changes_df = changes_df.filter(change_log.committed_by(as_of))
    active_df = get_latest_changes(changes_df, change_log).filter(
        ~change_log.is_delete()
    )
    return active_df.drop(change_log.operation, change_log.committed_at)


def get_table_rows(changes_df: DataFrame, change_log: ChangeLog) -> DataFrame:
    """Return the current snapshot without CDC metadata columns."""
    return get_snapshot(changes_df, change_log).drop(
        change_log.write, change_log.statement
    )


def compute_net_changes(
    changes_df: DataFrame,
    change_log: ChangeLog,
    start: datetime,
    end: datetime,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the net inserts, updates and deletes between the snapshots at `start` and `end`.

    Each row has the keys, `net_op` (I, U or D), and the full change records in the `old` and `new`
    structs, which are null if the row is absent from that snapshot. Only differences in
    `compare_cols` count as updates. Both snapshots are computed with one scan and one shuffle.
    """
    if end < start:
        raise ValueError("the later snapshot precedes the earlier one")
    row_image = F.when(~change_log.is_delete(), F.struct(columns(changes_df.columns)))
    row_images_df = (
        changes_df.filter(change_log.committed_by(end))
        .groupBy(columns(change_log.keys))
        .agg(
            F.max_by(
                row_image, F.when(change_log.committed_by(start), change_log.version())
            ).alias("old"),
            F.max_by(row_image, change_log.version()).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")

    def select_compare_cols(image: Column) -> Column:
        return F.struct(*(image[name].alias(name) for name in compare_cols))

    net_op = (
        F.when(old.isNull() & new.isNotNull(), "I")
        .when(old.isNotNull() & new.isNull(), "D")
        .when(~select_compare_cols(old).eqNullSafe(select_compare_cols(new)), "U")
    )
    return row_images_df.select(
        *columns(change_log.keys), net_op.alias("net_op"), old, new
    ).filter(F.col("net_op").isNotNull())
