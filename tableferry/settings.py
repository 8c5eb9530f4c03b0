"""Migration settings that stay the same across runs."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Literal, get_args

from tableferry.errors import SettingsError
from tableferry.functions.columns import find_column_name
from tableferry.sinks.cloud import CloudProject
from tableferry.sources.control import ControlTable
from tableferry.sources.database import Database

PASSWORD_ENV_VAR = "TABLEFERRY_DATABASE_PASSWORD"

BadKeyAction = Literal["null", "error", "quarantine"]


@dataclass(frozen=True)
class TableOptions:
    """Per-table migration options.

    Warehouse tables: `key` selects the date column when there are several partition columns.
    Disable `staged` to skip the staging copy for a table that does not change while it is read.
    `on_bad_key` controls how a key that is not a valid date is handled: set the date to null, raise
    an error, or quarantine the row. Disable `needs_valid_key` to allow a table whose keys are
    populated but include no valid date yet. `cluster` sets the target's clustering columns,
    overriding the source's bucket columns.

    Relational tables: the read is split on `split_column` into about `ranges` parallel queries,
    regardless of table size. With `live`, the queries read a snapshot copy, so the result is
    point-in-time consistent even under concurrent writes.
    """

    key: str | None = None
    staged: bool = True
    on_bad_key: BadKeyAction = "null"
    needs_valid_key: bool = True
    cluster: Sequence[str] | None = None
    ranges: int = 8
    split_column: str | None = None
    live: bool = False

    def __post_init__(self):
        if self.on_bad_key not in get_args(BadKeyAction):
            raise SettingsError(f"on_bad_key must be one of {get_args(BadKeyAction)}")
        if self.ranges < 1:
            raise SettingsError("ranges must be at least 1")
        if isinstance(self.cluster, str):
            raise SettingsError("cluster must be a list of column names")


@dataclass(frozen=True)
class Settings:
    """Storage locations and connection settings.

    `work_root` holds staging data and run logs, and must be shared by all executors. Targets are
    written to the `cloud` warehouse if configured, otherwise under `target_root`. With
    `catalog_views`, each Parquet target is also registered as the view `<dataset>.<table>` in
    Spark's catalog.

    `database` is the relational source. `hive_server` is used to stage ACID tables and views.
    """

    work_root: str
    target_root: str | None = None
    catalog_views: bool = False
    cloud: CloudProject | None = None
    control: ControlTable | None = None
    database: Database | None = None
    hive_server: Database | None = None
    tables_at_once: int = 4
    defaults: TableOptions = TableOptions()
    tables: Mapping[str, TableOptions] = field(default_factory=dict)

    def __post_init__(self):
        if not self.work_root:
            raise SettingsError("work_root must not be empty")
        if bool(self.target_root) == bool(self.cloud):
            raise SettingsError("give either target_root or a cloud section")
        if self.cloud and self.catalog_views:
            raise SettingsError(
                "catalog_views applies only to targets below target_root"
            )
        if self.tables_at_once < 1:
            raise SettingsError("tables_at_once must be at least 1")

    def options_for(self, table: str) -> TableOptions:
        return self.tables.get(find_column_name(self.tables, table), self.defaults)

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file whose keys and sections match the field names.

        Set the `TABLEFERRY_DATABASE_PASSWORD` environment variable to keep the password out of it.
        """
        try:
            config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
            if "database" in config and PASSWORD_ENV_VAR in os.environ:
                config["database"]["password"] = os.environ[PASSWORD_ENV_VAR]
            defaults = config.get("defaults", {})
            config["tables"] = {
                table: TableOptions(**defaults | options)
                for table, options in config.get("tables", {}).items()
            }
            for name, section_cls in _SECTIONS.items():
                if name in config:
                    config[name] = section_cls(**config[name])
            return cls(**config)
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(
                f"cannot use the settings in {path}: {error}"
            ) from error


_SECTIONS = {
    "cloud": CloudProject,
    "control": ControlTable,
    "database": Database,
    "hive_server": Database,
    "defaults": TableOptions,
}
