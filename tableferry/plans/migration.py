"""Migrate one table or a whole schema, from the warehouse or a relational database."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext, suppress
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

from tableferry.errors import (
    MigrationFailed,
    SettingsError,
    RowCountMismatchError,
    describe_error,
)
from tableferry.functions.columns import find_column_name, quoted
from tableferry.operators.inventory import RELATIONAL, WAREHOUSE
from tableferry.operators.keys import (
    KeyStats,
    convert_key,
    has_valid_key,
    split_bad_keys,
    collect_key_stats,
)
from tableferry.operators.offsets import CUTOFF_COLUMN, Offset, within_offset
from tableferry.operators.progress import format_progress_line
from tableferry.parallel import parallel_map
from tableferry.plans.publishing import publish_by_key, publish_with_quarantine
from tableferry.settings import Settings, TableOptions
from tableferry.sinks.claims import TableLock
from tableferry.sinks.cloud import CloudDataset, CloudTable
from tableferry.sinks.release import Release
from tableferry.sinks.run_log import FAILED, SUCCESS, WITHHELD, Outcome, RunLog
from tableferry.sinks.stage import Stage
from tableferry.sinks.target import Dataset, Target
from tableferry.sources.control import Offsets
from tableferry.sources.relational import Extract, RelationalSchema
from tableferry.sources.warehouse import SourceLayout, WarehouseSchema
from tableferry.storage import Folder, new_run_id, encode_path_segment, list_run_ids

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CopyStats:
    """Statistics for a published table, recorded in the run log."""

    n_rows: int
    n_columns: int
    n_bad_keys: int = 0
    granularity: str | None = None
    offset_value: str | None = None


@dataclass(frozen=True)
class WriteDestinations:
    """The staging area, target and quarantine for one table migration attempt."""

    table: str
    stage: Stage
    target: Target | CloudTable
    quarantine: Target | CloudTable


@dataclass(frozen=True)
class SchemaReport:
    """The tables migrated, and those skipped because they finished before the run was resumed."""

    migrated: list[str]
    skipped: list[str]


class _Attempt:
    """Tracks the duration and outcome of one table migration attempt."""

    def __init__(self, run_id: str, table: str, warning: str | None):
        self._clock = time.monotonic()
        started_at = datetime.now(UTC).isoformat()
        self.outcome = Outcome(
            run_id, table, FAILED, started_at, 0.0, warning_text=warning
        )

    @contextmanager
    def watching(self) -> Iterator[None]:
        """Record the elapsed time and any error raised by the block. Errors are re-raised."""
        logger.info(format_progress_line("running", self.outcome.table_name))
        try:
            yield
        except Exception as error:
            self.outcome = replace(
                self.outcome, status=FAILED, error_text=describe_error(error)
            )
            raise
        finally:
            self.outcome = replace(self.outcome, seconds=time.monotonic() - self._clock)

    def succeed(self, stats: CopyStats) -> None:
        self.outcome = replace(self.outcome, status=SUCCESS, **asdict(stats))

    def withheld(self) -> Outcome:
        """Return the outcome to record when the table's group release is aborted."""
        return replace(
            self.outcome, status=FAILED if self.outcome.status == FAILED else WITHHELD
        )


class Migration(ABC):
    """A migration run from a source schema to a target dataset.

    Tables left in progress by a killed run are taken over, overwriting their staging data and
    partial output. Passing an interrupted run's `run_id` also skips the tables it completed.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        schema: str,
        dataset: str,
        run_id: str | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self.run_id = run_id or new_run_id()
        self.source = self._open_source(schema)
        self.dataset = open_dataset(spark, settings, dataset)
        self.quarantines = open_quarantines(spark, settings, dataset)
        work_dir = (
            Folder(spark, settings.work_root)
            / encode_path_segment(dataset)
            / encode_path_segment(schema)
        )
        self.stages = work_dir / "stages"
        self.claims = work_dir / "claims"
        self.log = RunLog(spark, (work_dir / "run_log").path)

    def migrate_table(self, table: str) -> Outcome:
        """Migrate one table. Errors are logged and re-raised unchanged."""
        [table] = self.listed_names([table])
        return self._attempt(table, self.find_offsets([table]))

    def migrate_group(self, tables: Sequence[str]) -> list[Outcome]:
        """Migrate tables in one atomic release, so readers never see a mix of old and new tables.

        If any table fails, raises `MigrationFailed` after logging all outcomes.
        """
        if self.settings.cloud:
            raise SettingsError(
                "the cloud warehouse cannot switch several tables together"
            )
        tables = self.listed_names(tables)
        offsets, attempts = self.find_offsets(tables), {}

        def copy_table(dest: WriteDestinations) -> None:
            attempts[dest.table] = attempt = _Attempt(
                self.run_id, dest.table, offsets.warning
            )
            with suppress(Exception), attempt.watching():
                attempt.succeed(self._copy(dest, offsets.by_table.get(dest.table)))

        try:
            with ExitStack() as stack:
                destinations = [
                    stack.enter_context(self.workplace(table)) for table in tables
                ]
                release = stack.enter_context(Release(self.dataset.folder))
                destinations = [
                    _bind_to_release(release, dest) for dest in destinations
                ]
                parallel_map(
                    self.spark, copy_table, destinations, self.settings.tables_at_once
                )
                if failed := [
                    name for name in tables if attempts[name].outcome.status == FAILED
                ]:
                    raise MigrationFailed(self.run_id, failed)
        except Exception:
            for attempt in attempts.values():
                self._record(attempt.withheld())
            raise
        return [self._record(attempts[table].outcome) for table in tables]

    def migrate_schema(self) -> SchemaReport:
        """Migrate all unfinished tables concurrently, continuing past failures.

        If any table fails, raises `MigrationFailed` at the end, after logging all outcomes.
        """
        source_tables = self.source.tables()
        if not source_tables:
            logger.warning("the schema %s lists no tables", self.source.name)
        finished = self.log.finished_tables(self.run_id)
        tables = [table for table in source_tables if table not in finished]
        offsets = self.find_offsets(tables)

        def try_migrate(table: str) -> bool:
            try:
                self._attempt(table, offsets)
            except Exception:
                logger.debug("details of the failure of %s", table, exc_info=True)
                return False
            return True

        results = parallel_map(
            self.spark, try_migrate, tables, self.settings.tables_at_once
        )
        if failed := [
            table for table, success in zip(tables, results, strict=True) if not success
        ]:
            raise MigrationFailed(self.run_id, failed)
        return SchemaReport(
            tables, [table for table in source_tables if table in finished]
        )

    def target(self, table: str) -> Target | CloudTable:
        return self.dataset.table(table, self.run_id)

    def quarantine(self, table: str) -> Target | CloudTable:
        """Return the quarantine table for rows with invalid partition keys."""
        return self.quarantines.table(table, self.run_id)

    def listed_names(self, tables: Sequence[str]) -> list[str]:
        """Normalize names to the source's spelling and deduplicate, so no table gets two targets."""
        try:
            source_tables = self.source.tables()
        except (PySparkException, Py4JJavaError) as error:
            # Listing may need more privileges than reading. Read failures are logged separately.
            logger.warning(
                "cannot list %s: %s", self.source.name, describe_error(error)
            )
            source_tables = []
        return list(
            dict.fromkeys(
                find_column_name(source_tables, table) or table for table in tables
            )
        )

    @contextmanager
    def workplace(self, table: str) -> Iterator[WriteDestinations]:
        """Lock a table, take over from any killed run, and clean up its staging area on exit."""
        with TableLock(self.claims, table, self.run_id) as lock:
            outputs = [
                dataset.table(table, lock.run_id)
                for dataset in (self.dataset, self.quarantines)
            ]
            if lock.continues:
                logger.info(
                    "continuing the work of the stopped run %s on %s",
                    lock.run_id,
                    table,
                )
                for output in outputs:
                    output.discard_unpublished()
            with Stage(self.stages, table, lock.run_id) as stage:
                yield WriteDestinations(table, stage, *outputs)

    def unfinished_runs(self) -> list[str]:
        """Return the IDs of other runs with staging data, which are still running or were killed."""
        return sorted(list_run_ids(self.stages) - {self.run_id})

    def find_offsets(self, tables: Sequence[str]) -> Offsets:
        """Return the cutoff offsets for the given tables."""
        return Offsets()

    @abstractmethod
    def expected_rows(self, table: str, offset: Offset | None) -> DataFrame:
        """Return the rows the target would contain if the table were migrated now."""

    def _attempt(self, table: str, offsets: Offsets) -> Outcome:
        attempt = _Attempt(self.run_id, table, offsets.warning)
        try:
            with attempt.watching(), self.workplace(table) as dest:
                attempt.succeed(self._copy(dest, offsets.by_table.get(table)))
        except Exception:
            self._record(attempt.outcome)
            raise
        return self._record(attempt.outcome)

    def _record(self, outcome: Outcome) -> Outcome:
        if outcome.status == SUCCESS:
            logger.info(format_progress_line(SUCCESS, outcome.table_name))
        else:
            message = outcome.error_text or "withheld, as its group was not released"
            logger.error(format_progress_line(FAILED, outcome.table_name, message))
        self.log.append(outcome)
        return outcome

    @abstractmethod
    def _open_source(self, schema: str) -> WarehouseSchema | RelationalSchema:
        """Open the named schema in the source system."""

    @abstractmethod
    def _copy(self, dest: WriteDestinations, offset: Offset | None) -> CopyStats:
        """Overwrite the target table. On failure, raise and leave it unchanged."""


class WarehouseMigration(Migration):
    """Stages each table, cuts it off at its offset, and publishes it by date and bucket columns."""

    def find_offsets(self, tables: Sequence[str]) -> Offsets:
        control = self.settings.control
        offsets = control.offsets(self.spark, tables) if control else Offsets()
        if offsets.warning:
            logger.warning(offsets.warning)
        return offsets

    def expected_rows(self, table: str, offset: Offset | None) -> DataFrame:
        options = self.settings.options_for(table)
        layout = self.source.layout(table)
        partition_key = layout.date_key(options.key)
        df = self.source.read(table, layout)
        df = df.filter(self._is_kept(df, offset))
        if partition_key and options.on_bad_key == "quarantine":
            valid_df, _ = split_bad_keys(df, partition_key)
            return valid_df
        return convert_key(df, partition_key) if partition_key else df

    def _open_source(self, schema: str) -> WarehouseSchema:
        return WarehouseSchema(self.spark, schema, self.settings.hive_server)

    def _copy(self, dest: WriteDestinations, offset: Offset | None) -> CopyStats:
        table = dest.table
        options = self.settings.options_for(dest.table)
        # Fail fast: run metadata and partition key checks before writing anything.
        layout = self.source.layout(table)
        partition_key = layout.date_key(options.key)
        cutoff_filter = self._is_kept(self.source.shape(table), offset)
        if self.source.needs_export(layout):
            df = self.source.export(table, dest.stage.cleared())
        else:
            df = self.source.read(table, layout)
            if options.staged:
                if partition_key and options.needs_valid_key:
                    self._refuse_if_undated(table, layout, partition_key)
                df = dest.stage.write(df)
        cluster_cols = (
            layout.bucket_columns if options.cluster is None else options.cluster
        )
        key_stats = self._publish(dest, df, partition_key, cluster_cols, cutoff_filter)
        offset_value = offset.text if offset else None
        return CopyStats(
            n_columns=len(df.columns), offset_value=offset_value, **asdict(key_stats)
        )

    def _refuse_if_undated(
        self, table: str, layout: SourceLayout, partition_key: str
    ) -> None:
        """Check for a valid date key, scanning all row versions first to avoid a shuffle."""
        if not has_valid_key(
            self.source.read(table, replace(layout, change_log=None)), partition_key
        ):
            collect_key_stats(self.source.read(table, layout), partition_key)

    def _publish(
        self,
        dest: WriteDestinations,
        df: DataFrame,
        partition_key: str | None,
        cluster_cols: Sequence[str],
        cutoff_filter: Column,
    ) -> KeyStats:
        options = self.settings.options_for(dest.table)
        if partition_key and options.on_bad_key == "quarantine":
            publish = partial(publish_with_quarantine, df, dest.target, dest.quarantine)
        else:
            fail_on_bad_keys = options.on_bad_key == "error"
            publish = partial(
                publish_by_key, df, dest.target, refuse_bad_keys=fail_on_bad_keys
            )
        return publish(
            partition_key,
            cluster_cols,
            cutoff_filter,
            needs_valid_key=options.needs_valid_key,
        )

    def _is_kept(self, df: DataFrame, offset: Offset | None) -> Column:
        control = self.settings.control
        return within_offset(
            df, offset, control.cutoff_column if control else CUTOFF_COLUMN
        )


class RelationalMigration(Migration):
    """Copies each table in full and unchanged, with no partitioning, clustering or cutoff."""

    def expected_rows(self, table: str, offset: Offset | None) -> DataFrame:
        return self._extract(table, self.settings.options_for(table)).rows

    def _open_source(self, schema: str) -> RelationalSchema:
        if self.settings.database is None:
            raise SettingsError("a relational source needs the database settings")
        return RelationalSchema(self.spark, self.settings.database, schema)

    def _copy(self, dest: WriteDestinations, offset: Offset | None) -> CopyStats:
        table = dest.table
        options = self.settings.options_for(dest.table)
        with (
            self.source.frozen(table) if options.live else nullcontext(table)
        ) as source_table:
            extract = self._extract(source_table, options)
            try:
                dest.target.overwrite(extract.rows, expected_rows=extract.n_rows)
            except RowCountMismatchError as error:
                hint = "a table that takes writes needs the option live = true"
                raise RowCountMismatchError(f"{error}; {hint}") from None
        return CopyStats(extract.n_rows, len(extract.rows.columns))

    def _extract(self, table: str, options: TableOptions) -> Extract:
        return self.source.extract(table, options.ranges, options.split_column)


MIGRATIONS = {WAREHOUSE: WarehouseMigration, RELATIONAL: RelationalMigration}


def open_dataset(
    spark: SparkSession, settings: Settings, name: str
) -> Dataset | CloudDataset:
    """Return the named dataset at the configured target location."""
    if settings.cloud:
        return CloudDataset(spark, settings.cloud, name)
    if settings.catalog_views and not spark.catalog.databaseExists(quoted(name)):
        raise SettingsError(f"catalog_views needs a catalog schema named {name}")
    path = (Folder(spark, settings.target_root) / encode_path_segment(name)).path
    return Dataset(spark, path, name if settings.catalog_views else None)


def open_quarantines(
    spark: SparkSession, settings: Settings, name: str
) -> Dataset | CloudDataset:
    """Return the dataset for quarantine tables, located where it cannot collide with a target.

    This is the `_quarantine` subfolder, or the `<name>_quarantine` dataset in the cloud warehouse.
    """
    if settings.cloud:
        return CloudDataset(spark, settings.cloud, f"{name}_quarantine")
    folder = (
        Folder(spark, settings.target_root) / encode_path_segment(name) / "_quarantine"
    )
    return Dataset(spark, folder.path)


def _bind_to_release(release: Release, dest: WriteDestinations) -> WriteDestinations:
    target = release.hold(dest.target)
    quarantine = release.hold(dest.quarantine)
    return replace(dest, target=target, quarantine=quarantine)
