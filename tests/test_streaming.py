"""Streaming tests over small files of shuffled rows, including crash recovery from checkpoints."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tableferry.jobs import streams
from tableferry.jobs.tables import (
    INVOICES_BY_MONTH,
    SCHEMAS,
    USAGE_BY_DAY,
    USAGE_CHANGE_LOG,
    read_table,
)
from tableferry.plans.replica import Replica
from tableferry.sinks.layout import partition_in
from tableferry.sinks.target import Dataset, Target
from tableferry.sinks.versions import VersionLog
from tableferry.sources.files import read_file_stream
from tableferry.streaming.monitor import RunMonitor
from tableferry.streaming.replication import append_stream, replicate
from tableferry.streaming.totals import ChangeTotals
from tests.helpers import assert_matches_sql
from tests.hostile_tables import generate_adversarial_rows, write_tables

N_FILES = 3


@pytest.fixture(scope="module")
def whole_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("whole"), generate_adversarial_rows(2))


@pytest.fixture
def arriving(spark, whole_tables, tmp_path):
    """Return a function that randomly splits a table into files and streams one file per batch."""

    def create_stream(table_name):
        table = pq.read_table(whole_tables / f"{table_name}.parquet")
        landing_dir = tmp_path / "landing"
        shuffled_indices = Random(0).sample(range(len(table)), len(table))
        landing_dir.mkdir()
        for i in range(N_FILES):
            pq.write_table(
                table.take(shuffled_indices[i::N_FILES]), landing_dir / f"{i}.parquet"
            )
        return read_file_stream(
            spark, str(landing_dir), SCHEMAS[table_name], files_per_batch=1
        )

    return create_stream


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture(params=["before publishing", "after publishing"])
def run_with_a_crash(request, monkeypatch, tmp_path):
    """Return a function that crashes a query in its second batch, then resumes it to completion."""
    original_add = VersionLog.add

    def crash_in_second_batch(log, version):
        is_second_batch = 1 in version.receipts.values()
        if not is_second_batch or request.param == "after publishing":
            original_add(log, version)
        if is_second_batch:
            raise OSError("power cut")

    def crash_and_restart(start_query):
        checkpoint = str(tmp_path / "checkpoint")
        with monkeypatch.context() as patch:
            patch.setattr(VersionLog, "add", crash_in_second_batch)
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_query(checkpoint).awaitTermination()
        start_query(checkpoint).awaitTermination()

    return crash_and_restart


def test_replication_recovers_from_crash(
    arriving, target, run_with_a_crash, whole_tables
):
    changes_df = arriving("usage_changes")
    replica = Replica(target, USAGE_CHANGE_LOG, USAGE_BY_DAY)
    run_with_a_crash(
        lambda checkpoint: replicate(changes_df, replica, checkpoint, most_deltas=1)
    )
    assert_matches_sql(target.read(), streams.REPLICATED_USAGE_SQL, whole_tables)
    uncompacted_version = target.version(target.current().number - 1)
    assert len(uncompacted_version.deltas) == 2 and not target.current().deltas
    assert_matches_sql(
        target.read(uncompacted_version), streams.REPLICATED_USAGE_SQL, whole_tables
    )


def test_append_stream_writes_and_logs_each_batch_once(
    arriving, target, run_with_a_crash, whole_tables
):
    stream_df = arriving("invoices")
    run_with_a_crash(
        lambda checkpoint: append_stream(
            stream_df, target, INVOICES_BY_MONTH, checkpoint
        )
    )
    assert_matches_sql(target.read(), streams.LANDED_INVOICES_SQL, whole_tables)
    batch_metrics = [
        row.facts for row in target.history().filter("operation = 'append'").collect()
    ]
    month_keys = pq.read_table(whole_tables / "invoices.parquet")["month_key"]
    n_null_keys = target.read().filter("month_key IS NULL").count()
    assert len(batch_metrics) == N_FILES
    assert sum(int(metrics["n_rows"]) for metrics in batch_metrics) == len(month_keys)
    assert (
        sum(int(metrics["n_bad_keys"]) for metrics in batch_metrics)
        == n_null_keys - month_keys.null_count
    )


def test_change_totals_recover_from_crash(
    spark, arriving, run_with_a_crash, whole_tables, tmp_path
):
    changes_df = arriving("usage_changes")
    aggregator = ChangeTotals(
        Dataset(spark, str(tmp_path / "totals")), USAGE_CHANGE_LOG, "charge"
    )
    run_with_a_crash(lambda checkpoint: aggregator.start(changes_df, checkpoint))
    assert_matches_sql(
        aggregator.totals(), streams.DAILY_CHANGE_TOTALS_SQL, whole_tables
    )


def test_change_totals_recover_from_crash_after_ledger_write(
    spark, whole_tables, tmp_path, monkeypatch
):
    aggregator = ChangeTotals(
        Dataset(spark, str(tmp_path / "totals")), USAGE_CHANGE_LOG, "charge"
    )
    (tmp_path / "landing").mkdir()
    empty_stream_df = read_file_stream(
        spark, str(tmp_path / "landing"), SCHEMAS["usage_changes"]
    )
    aggregator.start(empty_stream_df, str(tmp_path / "checkpoint")).awaitTermination()
    changes_df = read_table(spark, str(whole_tables), "usage_changes")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Target, "overwrite")
        aggregator.apply(changes_df.filter("write_id < 5"))
    aggregator.apply(changes_df.filter("write_id > 2"))
    assert_matches_sql(
        aggregator.totals(), streams.DAILY_CHANGE_TOTALS_SQL, whole_tables
    )


def test_run_monitor_recovers_from_crash(
    spark, arriving, run_with_a_crash, whole_tables, tmp_path
):
    lines_df = arriving("run_lines")
    monitor = RunMonitor(Dataset(spark, str(tmp_path / "monitor")))
    run_with_a_crash(lambda checkpoint: monitor.start(lines_df, checkpoint))
    assert_matches_sql(monitor.status(), streams.RUN_STATUS_SQL, whole_tables)


def test_batches_from_new_checkpoint_are_not_skipped_as_replays(
    arriving, target, tmp_path
):
    stream_df, row_counts = arriving("invoices"), []
    for checkpoint in (tmp_path / "first", tmp_path / "second"):
        append_stream(
            stream_df, target, INVOICES_BY_MONTH, str(checkpoint)
        ).awaitTermination()
        row_counts.append(target.read().count())
    assert row_counts[1] == 2 * row_counts[0]


def test_append_stream_compacts_fragmented_partitions(
    arriving, target, whole_tables, tmp_path
):
    stream_df = arriving("invoices")
    checkpoint = str(tmp_path / "checkpoint")
    append_stream(
        stream_df, target, INVOICES_BY_MONTH, checkpoint, most_loads=2
    ).awaitTermination()
    assert max(Counter(map(partition_in, target.current().folders)).values()) == 2
    assert_matches_sql(target.read(), streams.LANDED_INVOICES_SQL, whole_tables)
