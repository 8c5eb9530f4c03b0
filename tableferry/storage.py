"""Folders on any Hadoop-compatible file system, and the cluster's shared scratch space.

Only a `RunFolder` can be deleted. It is always a subfolder that this package names after the run
that writes it, so a path supplied by a caller, a setting or the data is never deleted.
"""

from __future__ import annotations

import itertools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from hashlib import sha256
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import SettingsError

_RUN_MARKER = ".run-"
_MAX_LABEL_LENGTH = 80

Materializer = Callable[[DataFrame], DataFrame]

_cleanup_scopes: list[list[RunFolder]] = []


def new_run_id() -> str:
    """Return a unique run ID that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def encode_path_segment(name: str) -> str:
    """Percent-encode a name as a single path segment that Hadoop does not treat as hidden."""
    if not name:
        raise ValueError("an empty name cannot be stored")
    return re.sub(r"\A_", "%5F", quote(name, safe="").replace(".", "%2E"))


def table_label(table: str) -> str:
    """Return a short path segment for a table, with a hash so truncated names do not collide."""
    return f"{encode_path_segment(table)[:_MAX_LABEL_LENGTH]}-{sha256(table.encode()).hexdigest()[:12]}"


def was_interrupted(error: BaseException | None) -> bool:
    """Return whether `error` is an interrupt or exit rather than an ordinary failure.

    Tasks may still be writing after an interrupt, so folder cleanup is deferred until the run
    is resumed.
    """
    return error is not None and not isinstance(error, Exception)


class Folder:
    """A folder that may or may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r})"

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._location).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def modification_times(self) -> dict[str, float]:
        """Return the modification time of each direct child, in seconds since the epoch."""
        with _translate_file_not_found():
            entries = self._files.listStatus(self._location)
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def touch(self, name: str) -> None:
        """Create an empty file, overwriting any existing one."""
        self._files.create(self._location.suffix(f"/{name}"), True).close()

    def read_text(self, name: str) -> str:
        with _translate_file_not_found():
            stream = self._files.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, or raise `FileExistsError` if it already exists."""
        final_path = self._location.suffix(f"/{name}")
        temp_path = self._location.suffix(f"/_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


@contextmanager
def _translate_file_not_found() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() == "java.io.FileNotFoundException":
            raise FileNotFoundError(error.java_exception.getMessage()) from None
        raise


class RunFolder(Folder):
    """A subfolder of `parent` that a single run owns and may delete."""

    def __init__(self, parent: Folder, prefix: str, run_id: str | None = None):
        self.name = (
            f"{prefix}{_RUN_MARKER}{encode_path_segment(run_id or new_run_id())}"
        )
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_child(self, name: str) -> None:
        if name in self.names():
            self._files.delete((self / name)._location, True)


def list_run_ids(parent: Folder, prefix: str | None = None) -> set[str]:
    """Return the IDs of runs with a `RunFolder` under `parent`, optionally filtered by prefix."""
    parts = (name.partition(_RUN_MARKER) for name in parent.names())
    return {
        unquote(run_id)
        for head, marker, run_id in parts
        if marker and prefix in (None, head)
    }


def scratch_root(spark: SparkSession) -> Folder:
    """Return this package's corner of the shared folder named by `spark.checkpoint.dir`.

    A single-machine session without that setting gets a temporary folder. A cluster does not,
    because its executors could not see one another's files.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableferry-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / "tableferry"


def scratch_folder(spark: SparkSession, purpose: str) -> RunFolder:
    """Return a new folder in the shared scratch space."""
    folder = RunFolder(scratch_root(spark), encode_path_segment(purpose))
    for scope in _cleanup_scopes:
        scope.append(folder)
    return folder


@contextmanager
def scratch_tidied() -> Iterator[None]:
    """On exit, delete every scratch folder that this process created inside the block.

    DataFrames returned by jobs may be backed by these folders, so write them out inside the block.
    """
    _cleanup_scopes.append([])
    try:
        yield
    finally:
        for folder in _cleanup_scopes.pop():
            folder.remove()


def materialize(
    df: DataFrame, folder: Folder, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new folder as Parquet and read it back.

    The result survives executor loss, has truncated lineage and has accurate size statistics, so
    Spark chooses broadcast joins from the actual size rather than an estimate.
    """
    df.write.parquet(folder.path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str, compression: str | None = None
) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate DataFrames; delete their files on exit."""
    folder = scratch_folder(spark, purpose)
    step_counter = itertools.count()
    try:
        yield lambda df: materialize(
            df, folder / f"step-{next(step_counter)}", compression
        )
    finally:
        folder.remove()


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a result for the caller. Its files are kept until `scratch_tidied` exits."""
    return materialize(df, scratch_folder(df.sparkSession, purpose))
