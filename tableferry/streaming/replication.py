"""Keep date-partitioned targets in sync with CDC streams or append-only streams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableferry.operators.frames import empty_frame
from tableferry.operators.keys import convert_key, collect_key_stats
from tableferry.plans.replica import Replica
from tableferry.plans.upkeep import compact
from tableferry.sinks.layout import Layout
from tableferry.sinks.target import Target
from tableferry.sinks.versions import IdempotencyKey
from tableferry.streaming.batches import MAX_LOADS, start_foreach_batch


def replicate(
    changes_df: DataFrame,
    replica: Replica,
    checkpoint: str,
    interval: str | None = None,
    most_deltas: int = MAX_LOADS,
) -> StreamingQuery:
    """Merge a CDC stream into a replica, compacting it after more than `most_deltas` batches.

    No watermark or streaming state is used. Conflicts are resolved by the replica's row versions
    and tombstones, so late-arriving changes are never dropped.
    """
    if not replica.target.exists():
        replica.merge(empty_frame(changes_df.sparkSession, changes_df.schema))

    def merge_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        replica.merge(batch_df, idempotency_key)
        replica.compact(most_deltas)

    return start_foreach_batch(changes_df, merge_batch, checkpoint, interval)


def append_stream(
    df: DataFrame,
    target: Target,
    layout: Layout,
    checkpoint: str,
    interval: str | None = None,
    most_loads: int = MAX_LOADS,
) -> StreamingQuery:
    """Convert a stream's raw partition keys and append each row to a target exactly once.

    Each batch is committed with its row count and invalid key count, which appear in the target's
    `history`. A partition is compacted once it holds small files from more than `most_loads`
    batches.
    """
    key = layout.partition_field
    if not target.exists():
        target.overwrite(
            convert_key(empty_frame(df.sparkSession, df.schema), key), layout
        )

    def append_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        stats = collect_key_stats(batch_df, key, needs_valid_key=False)
        metrics = {
            "batch": idempotency_key.batch,
            "n_rows": stats.n_rows,
            "n_bad_keys": stats.n_bad_keys,
        }
        target.append(
            convert_key(batch_df, key), receipt=idempotency_key, facts=metrics
        )
        compact(target, most_loads)

    return start_foreach_batch(df, append_batch, checkpoint, interval)
