"""Persistent log of each table's outcome in each run."""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.skew import first_row_per_group
from tableferry.storage import Folder, encode_path_segment

SUCCESS = "success"
FAILED = "failed"
# Written successfully, but not visible to readers because its group failed.
WITHHELD = "withheld"

_SCHEMA = """
    run_id string, table_name string, status string, started_at timestamp, seconds double,
    n_rows long, n_columns int, n_bad_keys long, granularity string, offset_value string,
    warning_text string, error_text string
"""


@dataclass(frozen=True)
class Outcome:
    """One row of the run log. Metrics are None for a failed table."""

    run_id: str
    table_name: str
    status: str
    started_at: str
    seconds: float
    n_rows: int | None = None
    n_columns: int | None = None
    n_bad_keys: int | None = None
    granularity: str | None = None
    offset_value: str | None = None
    warning_text: str | None = None
    error_text: str | None = None


class RunLog:
    """An append-only JSON table with one folder per run.

    Each outcome is written to its own file as soon as the table finishes, so completed outcomes
    survive a crash and concurrent writers cannot overwrite each other.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def append(self, outcome: Outcome) -> None:
        payload = json.dumps(asdict(outcome))
        self._run_folder(outcome.run_id).create_text(
            f"{uuid.uuid4().hex}.json", payload
        )

    def read(self, run_id: str | None = None) -> DataFrame:
        """Return all outcomes for `run_id`, or for every run if it is None."""
        folder = self.folder if run_id is None else self._run_folder(run_id)
        reader = folder.spark.read.schema(_SCHEMA).option("recursiveFileLookup", True)
        return reader.json([folder.path] if folder.exists() else [])

    def latest(self, run_id: str) -> DataFrame:
        """Return the latest outcome for each table across all attempts of a run."""
        return first_row_per_group(
            self.read(run_id), ["table_name"], [F.desc("started_at")]
        )

    def finished_tables(self, run_id: str) -> set[str]:
        """Return the tables that the run has already published."""
        if not self._run_folder(run_id).exists():
            return set()
        succeeded_df = (
            self.read(run_id).filter(F.col("status") == SUCCESS).select("table_name")
        )
        return {row.table_name for row in succeeded_df.collect()}

    def _run_folder(self, run_id: str) -> Folder:
        return self.folder / encode_path_segment(run_id)
