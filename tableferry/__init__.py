"""Migrate warehouse and relational tables into partitioned, clustered targets with Spark."""

from tableferry.errors import MigrationFailed, TableferryError
from tableferry.operators.snapshots import ChangeLog
from tableferry.plans.migration import RelationalMigration, WarehouseMigration
from tableferry.plans.replica import Replica
from tableferry.settings import Settings, TableOptions
from tableferry.sinks.layout import Layout
from tableferry.sinks.release import Release
from tableferry.sinks.target import Dataset, Target

__version__ = "0.2.0"

__all__ = [
    "ChangeLog",
    "Dataset",
    "Layout",
    "MigrationFailed",
    "RelationalMigration",
    "Release",
    "Replica",
    "Settings",
    "TableOptions",
    "TableferryError",
    "Target",
    "WarehouseMigration",
]
