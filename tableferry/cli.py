"""Migrate one table or a whole schema into a target dataset."""

import argparse
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tableferry.errors import (
    SettingsError,
    TableferryError,
    TargetMismatchError,
    describe_error,
)
from tableferry.operators.inventory import WAREHOUSE
from tableferry.plans.migration import MIGRATIONS, Migration
from tableferry.plans.verification import find_mismatched_tables
from tableferry.session import start_session
from tableferry.settings import Settings

SETTINGS_ENV_VAR = "TABLEFERRY_SETTINGS"

EXIT_SUCCESS = 0
EXIT_FAILED = 1
EXIT_USAGE = 2

logger = logging.getLogger(__name__)


def run(
    argv: Sequence[str] | None = None,
    settings: Settings | None = None,
    spark: SparkSession | None = None,
) -> int:
    """Run the CLI and return its exit code.

    Arguments and settings are validated before Spark starts, and so before anything is written.
    """
    try:
        args = _parser().parse_args(argv)
    except SystemExit as system_exit:
        return system_exit.code
    try:
        settings = settings or Settings.from_file(args.settings)
        needs_catalog = args.source_kind == WAREHOUSE or settings.catalog_views
        spark = spark or start_session("tableferry", hive=needs_catalog)
        migration = MIGRATIONS[args.source_kind](
            spark, settings, args.schema, args.dataset, args.run_id
        )
        tables = None if args.mode == "schema" else [args.table, *args.together_with]
        if args.verify:
            _verify(migration, tables)
        else:
            _migrate(migration, tables)
    except Exception as error:
        logger.error(
            describe_error(error), exc_info=not isinstance(error, TableferryError)
        )
        return EXIT_USAGE if isinstance(error, SettingsError) else EXIT_FAILED
    return EXIT_SUCCESS


def main() -> None:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)
    raise SystemExit(run())


def _migrate(migration: Migration, tables: list[str] | None) -> None:
    logger.info("run id %s", migration.run_id)
    if tables is None:
        migration.migrate_schema()
    elif len(tables) == 1:
        migration.migrate_table(*tables)
    else:
        migration.migrate_group(tables)
    for unfinished_run_id in migration.unfinished_runs():
        logger.warning(
            "run %s holds a stage; if it was killed, migrate its table again",
            unfinished_run_id,
        )


def _verify(migration: Migration, tables: list[str] | None) -> None:
    tables = (
        migration.source.tables() if tables is None else migration.listed_names(tables)
    )
    if mismatched_tables := find_mismatched_tables(migration, tables):
        raise TargetMismatchError(", ".join(mismatched_tables))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tableferry", description=__doc__)
    parser.add_argument(
        "mode", type=str.lower, help="'schema' for all tables; else one table"
    )
    parser.add_argument(
        "source_kind",
        type=str.upper,
        choices=sorted(MIGRATIONS),
        help="the warehouse, or the relational database of the settings",
    )
    parser.add_argument("schema", help="the source schema")
    parser.add_argument("dataset", help="the target dataset")
    parser.add_argument("table", help="the table to migrate; ignored in schema mode")
    parser.add_argument(
        "--settings",
        default=os.environ.get(SETTINGS_ENV_VAR, "tableferry.toml"),
        help=f"the settings file (default: ${SETTINGS_ENV_VAR}, else tableferry.toml)",
    )
    parser.add_argument(
        "--together-with",
        nargs="+",
        default=[],
        metavar="TABLE",
        help="further tables that readers must see change at the same moment as this one",
    )
    parser.add_argument(
        "--run-id", help="names the run; give it again to skip its finished tables"
    )
    parser.add_argument(
        "--verify",
        action="store_true",
        help="compare targets with sources instead of migrating",
    )
    return parser
