"""Stream the progress logs of schema runs and keep each run's status up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.operators.frames import empty_frame
from tableferry.operators.progress import parse_events
from tableferry.sinks.layout import Layout
from tableferry.sinks.target import Dataset
from tableferry.sinks.versions import IdempotencyKey
from tableferry.streaming.batches import start_foreach_batch

_SHARD_COLUMN = "shard"
_SHARD_LAYOUT = Layout(_SHARD_COLUMN)


class RunMonitor:
    """Tracks the state of each table per run, and the run status derived from those states.

    Both tables are hash-partitioned by run ID into `num_shards` shards, and a batch rewrites only
    the shards of the runs it contains. The shard count must stay fixed for a dataset. States are
    aggregated with max, so duplicates, late log lines and replayed batches cannot corrupt them.
    """

    def __init__(self, dataset: Dataset, num_shards: int = 16):
        self._tables = dataset.table("table_states")
        self._runs = dataset.table("run_status")
        self._shards = num_shards

    def start(
        self, lines_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        if not self._runs.exists():
            empty_states_df = self._states(
                empty_frame(lines_df.sparkSession, lines_df.schema)
            )
            self._tables.overwrite(empty_states_df, _SHARD_LAYOUT)
            self._runs.overwrite(_summarize(empty_states_df), _SHARD_LAYOUT)
        return start_foreach_batch(lines_df, self.apply, checkpoint, interval)

    def apply(
        self, lines_df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Update the table states and run statuses from one batch of log lines."""
        incoming_df = self._states(lines_df)
        affected_shards = _SHARD_LAYOUT.partitions_of(incoming_df)
        base = self._tables.current()
        states_df = (
            incoming_df.unionByName(self._tables.read_stored(base, affected_shards))
            .groupBy(_SHARD_COLUMN, "run_id", "table_name")
            .agg(
                F.max("line_no").alias("line_no"),
                F.max_by("state", "line_no").alias("state"),
                F.max("logged_at").alias("logged_at"),
            )
        )
        version = self._tables.replace_partitions(
            states_df, affected_shards, idempotency_key, base
        )
        status_df = _summarize(self._tables.read_stored(version, affected_shards))
        self._runs.replace_partitions(status_df, affected_shards, idempotency_key)

    def status(self) -> DataFrame:
        """Return each run's table counts by state, its `run_status` and its last event time."""
        return self._runs.read().drop(_SHARD_COLUMN)

    def _states(self, lines_df: DataFrame) -> DataFrame:
        shard = F.pmod(F.hash("run_id"), self._shards).alias(_SHARD_COLUMN)
        return parse_events(lines_df).select(
            shard, "run_id", "table_name", "line_no", "state", "logged_at"
        )


def _summarize(states_df: DataFrame) -> DataFrame:
    n_success, n_failed, n_running = (
        F.count_if(F.col("state") == state)
        for state in ("success", "failed", "running")
    )
    status = (
        F.when(n_failed > 0, "failed")
        .when(n_running > 0, "running")
        .otherwise("success")
    )
    return states_df.groupBy(_SHARD_COLUMN, "run_id").agg(
        n_success.alias("n_success"),
        n_failed.alias("n_failed"),
        n_running.alias("n_running"),
        status.alias("run_status"),
        F.max("logged_at").alias("last_event_at"),
    )
