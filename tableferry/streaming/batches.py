"""Write each micro-batch of a stream to a target exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableferry.sinks.versions import IdempotencyKey

# A stream compacts a partition once it holds small files from more than this many batches.
MAX_LOADS = 100


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, IdempotencyKey], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and its idempotency key.

    With a trigger `interval` such as "5 minutes", the query runs until stopped. Otherwise it
    processes the available data and terminates. After a restart, Spark replays the last batch with
    the same key, which lets the target detect the replay.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is per checkpoint, so a new checkpoint's batch 0 is not treated as a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, IdempotencyKey(query_id or checkpoint, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
