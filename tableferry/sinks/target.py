"""Versioned Parquet targets with atomic commits.

Spark's own overwrite deletes a table before it writes the new one. Here each load is an ordinary
Parquet write to a separate folder, and becomes visible once a small version file references it:

    <table>/data/_load=2.run-<id>/day_key=2024-03-05/part-00000.parquet
    <table>/versions/00000002.json
"""

from __future__ import annotations

from collections.abc import Collection, Container, Mapping
from copy import copy
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import (
    ConcurrentWriteError,
    LoadRejectedError,
    VersionNotFoundError,
    RowCountMismatchError,
)
from tableferry.functions.columns import (
    columns,
    find_column_name,
    quoted,
    make_unique_column_name,
)
from tableferry.sinks.deltas import RowVersions
from tableferry.sinks.evolution import (
    conform_to_schema,
    declare_required_fields,
    evolve_schema,
    validate_not_null,
    get_required_names,
)
from tableferry.sinks.layout import UNPARTITIONED, Layout, Partition, partition_in
from tableferry.sinks.versions import IdempotencyKey, Version, VersionLog
from tableferry.sinks.views import point_view
from tableferry.storage import Folder, RunFolder, new_run_id, encode_path_segment


class Target:
    """A versioned Parquet table at one path.

    Retrying with the same `run_id` after a crash overwrites that run's partial output.
    Published files are never modified or deleted, so every version stays readable. If a catalog
    `view` is given, it is updated to each version that this writer publishes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        run_id: str | None = None,
        view: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._run_id = run_id or new_run_id()
        self._marker: Folder | None = None
        self._view = view
        self._data = self.folder / "data"
        self._versions = VersionLog(self.folder / "versions")

    def exists(self) -> bool:
        return self.current().is_published

    def current(self) -> Version:
        """Return the version currently visible to readers."""
        number = self._versions.latest_number()
        return self.version(number) if number else Version()

    def version(self, number: int) -> Version:
        return self._versions.read(number)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version of the table, defaulting to the current one."""
        version = self._published(version)
        base_df = self.read_stored(version)
        if version.row_versions is None:
            return base_df
        deltas_df = self.read_deltas(version) if version.deltas else None
        return version.row_versions.resolve(base_df, deltas_df)

    def read_stored(
        self,
        version: Version | None = None,
        partitions: Container[Partition] | None = None,
    ) -> DataFrame:
        """Read the given partitions (default: all), including tombstones and excluding deltas."""
        version = self._published(version)
        folders = (
            version.folders if partitions is None else version.folders_in(partitions)
        )
        return self._scan(folders, version)

    def read_deltas(self, version: Version) -> DataFrame:
        """Read the row versions that have not yet been compacted into the partitions."""
        return self._scan(version.deltas, version)

    def read_added(self, version: Version) -> DataFrame:
        """Read the partition folders added since the previous version."""
        previous = set(
            self.version(version.number - 1).folders if version.number > 1 else ()
        )
        return self._scan(
            [name for name in version.folders if name not in previous], version
        )

    def history(self) -> DataFrame:
        """Return one row per version: its `number`, `operation` and commit metadata (`facts`)."""
        schema = "number long, operation string, facts map<string, string>"
        return self.spark.read.schema(schema).json(self._versions.folder.path)

    def overwrite(
        self,
        df: DataFrame,
        layout: Layout = UNPARTITIONED,
        required: Collection[str] = (),
        expected_rows: int | None = None,
        receipt: IdempotencyKey | None = None,
        row_versions: RowVersions | None = None,
    ) -> Version:
        """Replace the data, schema and layout, and clear all idempotency keys except `receipt`.

        Nothing is published if the written row count differs from `expected_rows`, or if a
        `required` field contains a null.
        """
        base = self.current()
        empty_version = Version(
            base.number,
            schema=declare_required_fields(df.schema, required),
            layout=layout,
            load_field=make_unique_column_name(df.columns, Version.load_field),
            row_versions=row_versions,
            release=base.release,
        )
        return self._load(
            df, empty_version.successor("overwrite", receipt), expected_rows
        )

    def append(
        self,
        df: DataFrame,
        required: Collection[str] | None = None,
        receipt: IdempotencyKey | None = None,
        facts: Mapping[str, object] | None = None,
        base: Version | None = None,
    ) -> Version:
        """Append rows with schema evolution, skipping a batch that is already committed.

        `required` lists this load's non-nullable fields; all others become nullable. It defaults
        to the target's required fields. `base` is the version that `df` was derived from.
        """
        base = self._published(base)
        if base.has_taken(receipt):
            return base
        required = get_required_names(base.schema) if required is None else required
        schema = evolve_schema(
            base.schema, declare_required_fields(df.schema, required)
        )
        return self._load(
            df, base.successor("append", receipt, schema=schema, facts=facts or {})
        )

    def add_delta(
        self, df: DataFrame, receipt: IdempotencyKey | None, base: Version
    ) -> Version:
        """Write row versions to unpartitioned delta files alongside the partitions."""
        schema = evolve_schema(
            base.schema,
            declare_required_fields(df.schema, get_required_names(base.schema)),
        )
        return self._load(
            df, base.successor("delta", receipt, schema=schema), is_delta=True
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Container[Partition],
        receipt: IdempotencyKey | None = None,
        base: Version | None = None,
    ) -> Version:
        """Overwrite the given partitions with `df`, leaving all other files unchanged."""
        base = self._published(base)
        if base.has_taken(receipt):
            return base
        schema = evolve_schema(
            base.schema,
            declare_required_fields(df.schema, get_required_names(base.schema)),
        )
        retained = base.folders_outside(partitions)
        draft = base.successor(
            "replace_partitions", receipt, schema=schema, folders=retained
        )
        return self._load(df, draft, allowed=partitions)

    def rollback(self, number: int | None = None) -> Version:
        """Restore an earlier version. This is a metadata-only operation.

        By default this reverts the currently visible write, so each call goes back one more write.
        """
        visible = latest = self.current()
        while visible.operation in ("rollback", "withheld") and number is None:
            visible = self.version(visible.facts["restored"])
        earlier = self._published(
            self.version(visible.number - 1 if number is None else number)
        )
        restored = replace(earlier, number=latest.number, release=latest.release)
        return self._publish(
            restored.successor("rollback", facts={"restored": earlier.number})
        )

    def unused_loads(self, keep_versions: int = 2) -> list[str]:
        """Return the load folders not referenced by the latest versions, for a retention job.

        The result includes any load that is still being written.
        """
        if keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        numbers = range(1, self._versions.latest_number() + 1)[-keep_versions:]
        referenced = {load for number in numbers for load in self.version(number).loads}
        return [
            (self._data / name).path
            for name in self._data.names()
            if name not in referenced
        ]

    def discard_unpublished(self) -> None:
        """Delete the loads from this writer's run that never became visible to readers."""
        self._versions.abandon_release(self.current())
        for name in self._data.names():
            prefix = name.partition(".")[0]
            load = RunFolder(self._data, prefix, self._run_id)
            number = prefix.partition("=")[2]
            if load.name == name and not self._has_shown(int(number), name):
                load.remove()

    def waiting_for(self, marker: Folder) -> Target:
        """Return a copy of this writer whose versions stay hidden until `marker` is released."""
        writer = copy(self)
        writer._marker = marker
        return writer

    def point_view(self) -> None:
        """Update the catalog view, if configured, to the current version."""
        if self._view and (version := self.current()).is_published:
            point_view(self._view, self._data, version)

    def _has_shown(self, number: int, load_name: str) -> bool:
        return number in self._versions and load_name in self.version(number).loads

    def _load(
        self,
        df: DataFrame,
        draft: Version,
        expected_rows: int | None = None,
        allowed: Container[Partition] | None = None,
        is_delta: bool = False,
    ) -> Version:
        """Write `df`, validate the files, then add them to the draft version and publish it."""
        if draft.number in self._versions:
            raise ConcurrentWriteError(
                f"{self.folder.path} has moved on to version {draft.number}"
            )
        if conflict := find_column_name(draft.schema.names, draft.load_field):
            raise LoadRejectedError(
                f"a field named {conflict} can come only with an overwrite"
            )
        layout = UNPARTITIONED if is_delta else draft.layout
        load = RunFolder(self._data, f"{draft.load_field}={draft.number}", self._run_id)
        load.remove()
        try:
            layout.write(conform_to_schema(df, draft.schema), load.path)
            new_folders = [load.name]
            if layout.partition_field:
                new_folders = [
                    f"{load.name}/{name}" for name in load.names() if "=" in name
                ]
            self._check(new_folders, draft, expected_rows, allowed)
        except Exception:
            load.remove()
            raise
        # From here on the files may be visible to readers, so do not delete them on failure.
        if is_delta:
            return self._publish(replace(draft, deltas=(*draft.deltas, *new_folders)))
        return self._publish(replace(draft, folders=(*draft.folders, *new_folders)))

    def _check(
        self,
        folders: list[str],
        draft: Version,
        expected_rows: int | None,
        allowed: Container[Partition] | None,
    ) -> None:
        """Validate a load's written files. Most checks only need the Parquet footers."""
        if allowed is not None:
            if unexpected := [
                name for name in map(partition_in, folders) if name not in allowed
            ]:
                raise LoadRejectedError(
                    f"the load has rows outside the replaced partitions: {unexpected}"
                )
        required = get_required_names(draft.schema)
        if expected_rows is None and not required:
            return
        written_df = self._scan(folders, draft)
        if (
            expected_rows is not None
            and (n_rows := written_df.count()) != expected_rows
        ):
            raise RowCountMismatchError(
                f"{n_rows} rows were written where {expected_rows} were expected"
            )
        validate_not_null(written_df, required)

    def _publish(self, draft: Version) -> Version:
        # A draft based on a withheld version would undo part of its release, so abandon it first.
        self._versions.abandon_release(draft)
        version = replace(
            draft, release=self._marker and self._versions.way_to(self._marker)
        )
        self._versions.add(version)
        if not self._marker:
            self.point_view()
        return version

    def _published(self, version: Version | None) -> Version:
        version = version or self.current()
        if not version.is_published:
            raise VersionNotFoundError(
                f"nothing has been published at {self.folder.path}"
            )
        return version

    def _scan(self, folders: Collection[str], version: Version) -> DataFrame:
        """Read any number of loads in a single scan that supports partition pruning."""
        schema = version.schema
        reader = self.spark.read.schema(
            schema.toNullable().add(version.load_field, "string")
        )
        if folders:
            reader = reader.options(basePath=self._data.path, timeZone="UTC")
        paths = (f"{self._data.path}/{folder}" for folder in folders)
        return reader.parquet(*paths).select(columns(schema.names))


class Dataset:
    """A folder containing one `Target` per table.

    If `view_schema` names an existing catalog schema, each table is also exposed there as a view.
    """

    def __init__(self, spark: SparkSession, path: str, view_schema: str | None = None):
        self.folder = Folder(spark, path)
        self._view_schema = view_schema

    def table(self, name: str, run_id: str | None = None) -> Target:
        view = self._view_schema and f"{quoted(self._view_schema)}.{quoted(name)}"
        return Target(
            self.folder.spark,
            (self.folder / encode_path_segment(name)).path,
            run_id,
            view,
        )

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        return [
            name
            for name in map(unquote, self.folder.names())
            if self.table(name).exists()
        ]

    def snapshot(self, names: Collection[str]) -> dict[str, Version]:
        """Return a consistent point-in-time snapshot of the given tables' versions."""
        previous = None
        while previous != (
            current := {name: self.table(name).current() for name in names}
        ):
            previous = current
        return previous
