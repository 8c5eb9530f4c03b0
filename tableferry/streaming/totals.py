"""Maintain daily control totals for a CDC stream with at-least-once delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.columns import column, columns
from tableferry.functions.instants import utc_date
from tableferry.operators.frames import empty_frame
from tableferry.operators.snapshots import ChangeLog
from tableferry.plans.upkeep import compact
from tableferry.sinks.layout import Layout
from tableferry.sinks.target import Dataset
from tableferry.sinks.versions import IdempotencyKey
from tableferry.streaming.batches import MAX_LOADS, start_foreach_batch

_DAY_COLUMN = "commit_day"
# Writer ID under which the totals table records the last ledger version it includes.
_LEDGER = "ledger"


class ChangeTotals:
    """Deduplicates changes into a ledger table and maintains totals of its `amount` column.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict Spark's streaming
    state, and stateful deduplication would send every duplicate of a change to one task. Here,
    duplicates are collapsed before the shuffle. They share a commit day and write ID, so each batch
    scans only the matching ledger files, and only new changes are added to the totals.
    """

    def __init__(self, dataset: Dataset, log: ChangeLog, amount: str):
        self._ledger = dataset.table("seen_changes")
        self._totals = dataset.table("change_totals")
        self._log = log
        self._amount = amount

    def start(
        self, changes_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        if not self._totals.exists():
            empty_df = self._entries(
                empty_frame(changes_df.sparkSession, changes_df.schema)
            )
            self._ledger.overwrite(
                empty_df, Layout(_DAY_COLUMN, "DAY", (self._log.write,))
            )
            self._totals.overwrite(self._summarize(empty_df))
        return start_foreach_batch(changes_df, self.apply, checkpoint, interval)

    def apply(
        self, changes_df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append a batch's new changes to the ledger and update the totals."""
        incoming_df = self._entries(changes_df)
        base = self._ledger.current()
        write_id = column(self._log.write)
        by_day = incoming_df.groupBy(F.col(_DAY_COLUMN).cast("string"))
        ranges = by_day.agg(F.min(write_id), F.max(write_id)).collect()
        seen_df = self._ledger.read_stored(base, {day for day, _, _ in ranges})
        seen_df = seen_df.filter(
            _any_of([write_id.between(low, high) for _, low, high in ranges])
        )
        new_df = incoming_df.distinct().join(seen_df, self._log.identity, "anti")
        self._count_up_to(
            self._ledger.append(new_df, receipt=idempotency_key, base=base).number
        )
        compact(self._ledger, MAX_LOADS)

    def totals(self) -> DataFrame:
        """Return the change count, total amount and max write ID per commit day and operation."""
        return self._totals.read()

    def _count_up_to(self, end_version: int) -> None:
        """Add all pending ledger appends to the totals, including any from an interrupted run."""
        max_write_col = f"max_{self._log.write}"
        agg_funcs = {
            "n_changes": F.sum,
            f"total_{self._amount}": F.sum,
            max_write_col: F.max,
        }
        for number in range(
            self._totals.current().receipts.get(_LEDGER, 0) + 1, end_version + 1
        ):
            version, stored_df = self._ledger.version(number), self._totals.read()
            if version.operation == "append":
                union_df = stored_df.unionByName(
                    self._summarize(self._ledger.read_added(version))
                )
                aggs = (
                    agg_func(column(name))
                    .cast(stored_df.schema[name].dataType)
                    .alias(name)
                    for name, agg_func in agg_funcs.items()
                )
                totals_df = union_df.groupBy(
                    _DAY_COLUMN, column(self._log.operation)
                ).agg(*aggs)
                self._totals.overwrite(
                    totals_df, receipt=IdempotencyKey(_LEDGER, number)
                )

    def _entries(self, changes_df: DataFrame) -> DataFrame:
        log = self._log
        commit_day = utc_date(column(log.committed_at)).alias(_DAY_COLUMN)
        return changes_df.select(
            *columns([*log.identity, log.operation, self._amount]), commit_day
        )

    def _summarize(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy(_DAY_COLUMN, column(self._log.operation)).agg(
            F.count("*").alias("n_changes"),
            F.sum(column(self._amount)).alias(f"total_{self._amount}"),
            F.max(column(self._log.write)).alias(f"max_{self._log.write}"),
        )


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, so years of daily predicates stay shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
