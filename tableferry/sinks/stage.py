"""Stage a source as a plain Parquet snapshot so that repeated reads are consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.storage import (
    Folder,
    RunFolder,
    materialize,
    table_label,
    was_interrupted,
)

# Default run id. Staging a table without a run id overwrites its previous default stage.
PERSISTENT_RUN_ID = "standing"


class Stage:
    """Staging area for one table and run, kept under `root` so the source schema does not list it.

    When used as a context manager, the stage is deleted on exit, even after a failure. A resumed
    run reuses the same folder and overwrites any leftover data.
    """

    def __init__(self, root: Folder, table: str, run_id: str = PERSISTENT_RUN_ID):
        self.folder = RunFolder(root, table_label(table), run_id)

    def cleared(self) -> Folder:
        """Delete any data this run left in the staging folder and return it for writing."""
        self.folder.remove()
        return self.folder

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the stage with `df` and return a DataFrame that reads the staged copy."""
        return materialize(df, self.cleared())

    def __enter__(self) -> Stage:
        return self

    def __exit__(self, kind, error, traceback) -> None:
        if not was_interrupted(error):
            self.folder.remove()
