"""A target's version log. Each version is a small JSON file listing the folders to read."""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections.abc import Container, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql.types import StructType

from tableferry.errors import ConcurrentWriteError, VersionNotFoundError
from tableferry.sinks.deltas import RowVersions
from tableferry.sinks.layout import UNPARTITIONED, Layout, Partition, partition_in
from tableferry.storage import Folder

# Outcomes that a release marker can record.
RELEASED = "released"
ABANDONED = "abandoned"
_OUTCOME_FILE = "outcome"


class IdempotencyKey(NamedTuple):
    """Identifies a batch by writer and batch number, so that a target commits it only once."""

    writer: str
    batch: int


@dataclass(frozen=True)
class Version:
    """A complete snapshot of a target. Version 0 is the empty state before the first load.

    `receipts` maps each writer to its last committed batch, and `facts` holds commit metadata.
    Spark reads the `<load_field>=` folder prefix as a partition column, so that name is reserved.
    Only replicas have `row_versions` and `deltas`. `release` is a pending release marker's path.
    """

    number: int = 0
    operation: str = ""
    schema: StructType = field(default_factory=StructType)
    layout: Layout = UNPARTITIONED
    folders: tuple[str, ...] = ()
    receipts: Mapping[str, int] = field(default_factory=dict)
    facts: Mapping[str, object] = field(default_factory=dict)
    load_field: str = "_load"
    row_versions: RowVersions | None = None
    deltas: tuple[str, ...] = ()
    release: str | None = None

    @property
    def is_published(self) -> bool:
        return bool(self.schema.fields)

    @property
    def loads(self) -> set[str]:
        """The names of the load folders that this version references."""
        return {folder.partition("/")[0] for folder in (*self.folders, *self.deltas)}

    def has_taken(self, key: IdempotencyKey | None) -> bool:
        last_batch = self.receipts.get(key.writer) if key else None
        return last_batch is not None and key.batch <= last_batch

    def folders_in(self, partitions: Container[Partition]) -> tuple[str, ...]:
        return tuple(
            folder for folder in self.folders if partition_in(folder) in partitions
        )

    def folders_outside(self, partitions: Container[Partition]) -> tuple[str, ...]:
        return tuple(
            folder for folder in self.folders if partition_in(folder) not in partitions
        )

    def successor(
        self, operation: str, key: IdempotencyKey | None = None, **changes
    ) -> Version:
        """Return the next version, with the idempotency key recorded and `changes` applied."""
        last_batches = dict(self.receipts)
        if key:
            last_batches[key.writer] = key.batch
        next_state = {
            "number": self.number + 1,
            "receipts": last_batches,
            "facts": {},
            **changes,
        }
        return replace(self, operation=operation, **next_state)

    def to_json(self) -> str:
        return json.dumps(
            vars(self) | {"schema": self.schema.jsonValue()}, default=asdict
        )

    @classmethod
    def from_json(cls, text: str) -> Version:
        raw = json.loads(text)
        parsed_fields = {
            "schema": StructType.fromJson(raw["schema"]),
            "layout": Layout(**raw["layout"]),
            "folders": tuple(raw["folders"]),
            "row_versions": raw.get("row_versions")
            and RowVersions(**raw["row_versions"]),
            "deltas": tuple(raw.get("deltas", ())),
        }
        return cls(**(raw | parsed_fields))


class VersionLog:
    """The folder of a target's version files, numbered from 1 without gaps."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def __contains__(self, number: int) -> bool:
        return (self.folder / _file_name(number)).exists()

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty.

        Uses exponential search, since a stream adds one version per batch.
        """
        upper = 1
        while upper in self:
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            candidates, True, key=lambda number: number not in self
        )

    def read(self, number: int) -> Version:
        """Read a version. An unreleased version resolves to the previous version's state."""
        if number not in self:
            raise VersionNotFoundError(f"{self.folder.path} has no version {number}")
        version = Version.from_json(self.folder.read_text(_file_name(number)))
        if (
            version.release is None
            or _read_outcome(self.folder / version.release) == RELEASED
        ):
            return replace(version, release=None)
        prior = self.read(number - 1) if number > 1 else Version()
        return prior.successor(
            "withheld", release=version.release, facts={"restored": number - 1}
        )

    def add(self, version: Version) -> None:
        try:
            self.folder.create_text(_file_name(version.number), version.to_json())
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another writer has published {error}"
            ) from None

    def abandon_release(self, version: Version) -> None:
        """Abandon any release that was pending when `version` was read, so it can never commit."""
        if version.release:
            record_outcome(self.folder / version.release, ABANDONED)

    def way_to(self, marker: Folder) -> str:
        """Return the marker's path relative to the log, so it stays valid if the dataset moves."""
        return posixpath.relpath(marker.uri(), self.folder.uri())


def record_outcome(marker: Folder, outcome: str) -> None:
    """Record a release's outcome, or raise if another writer has recorded a conflicting one."""
    try:
        marker.create_text(_OUTCOME_FILE, outcome)
    except FileExistsError:
        if (recorded := _read_outcome(marker)) != outcome:
            raise ConcurrentWriteError(
                f"another writer has {recorded} {marker.path}"
            ) from None


def _read_outcome(marker: Folder) -> str | None:
    return (
        marker.read_text(_OUTCOME_FILE) if (marker / _OUTCOME_FILE).exists() else None
    )


def _file_name(number: int) -> str:
    return f"{number:08d}.json"
