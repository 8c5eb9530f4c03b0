"""Exception types that callers are expected to handle separately."""

from collections.abc import Iterable


class TableferryError(Exception):
    """Base class for all expected errors raised by this package."""


class SettingsError(TableferryError):
    """A setting is missing, unknown or out of range."""


class TableRejectedError(TableferryError):
    """A table cannot be migrated in its current state. Its target was not modified."""


class InvalidOffsetError(TableRejectedError):
    """A load offset cannot be parsed, or the table has no cutoff column of the offset's type."""


class LoadRejectedError(TableferryError):
    """A load is incompatible with its target. A Parquet target still serves its last version."""


class RowCountMismatchError(LoadRejectedError):
    """The loaded row count does not match the source row count."""


class ConcurrentWriteError(LoadRejectedError):
    """Another writer changed the target while this load was being prepared."""


class VersionNotFoundError(TableferryError):
    """The target has never been published, or the requested version does not exist."""


class MigrationFailed(TableferryError):
    """One or more tables failed in a multi-table run. Their error messages are in the run log."""

    def __init__(self, run_id: str, tables: Iterable[str]):
        self.run_id = run_id
        self.tables = sorted(tables)
        super().__init__(f"run {run_id} failed for: {', '.join(self.tables)}")


class TargetMismatchError(TableferryError):
    """Verification found targets that differ from what their sources would currently produce."""


def describe_error(error: BaseException) -> str:
    """Return the full error message, prefixed with its type unless it is a `TableferryError`."""
    if isinstance(error, TableferryError):
        return str(error)
    cause = getattr(error, "java_exception", None)
    return f"{type(error).__name__}: {error}" if cause is None else cause.toString()
