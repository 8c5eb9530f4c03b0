"""Run a built-in job on a directory of the operator's tables."""

import inspect
from collections.abc import Sequence
from types import ModuleType

from pyspark.sql import SparkSession

from tableferry.jobs import (
    catalog,
    cloud,
    dependencies,
    increments,
    migrations,
    offsets,
    partitioning,
    profiling,
    publishing,
    reconciliation,
    runs,
    snapshots,
    streams,
)
from tableferry.jobs.command import Job, JobCommand

# Listed in migration workflow order.
_JOB_MODULES = (
    catalog,
    dependencies,
    profiling,
    partitioning,
    offsets,
    snapshots,
    migrations,
    publishing,
    cloud,
    runs,
    reconciliation,
    increments,
    streams,
)


def get_all_jobs() -> dict[str, Job]:
    return _build_command().jobs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    _build_command().run(argv, spark)


def _build_command() -> JobCommand:
    jobs_by_topic = {
        module.__doc__ or module.__name__: _discover_jobs(module)
        for module in _JOB_MODULES
    }
    return JobCommand("tableferry-job", __doc__, jobs_by_topic)


def _discover_jobs(module: ModuleType) -> list[Job]:
    """Return the public functions defined in the module, each of which is treated as a job."""
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]
