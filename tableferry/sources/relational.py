"""Read the tables of a relational database schema over JDBC."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableferry.errors import TableRejectedError
from tableferry.functions.columns import find_column_name
from tableferry.sources.axes import SPLIT_TYPES, SplitAxis, build_split_axis
from tableferry.sources.database import Database
from tableferry.sources.dialects import dialect_for
from tableferry.sources.ranges import plan_ranges
from tableferry.sources.text_ranges import TextRangePlanner

_FROZEN_PREFIX = "tableferry_frozen_"


@dataclass(frozen=True)
class Extract:
    """A table's rows and the source row count taken just before the read."""

    rows: DataFrame
    n_rows: int


class RelationalSchema:
    """The base tables of one schema. Identifiers are always quoted, so they are used verbatim."""

    def __init__(self, spark: SparkSession, database: Database, name: str):
        self.spark = spark
        self.database = database
        self.name = name
        self._dialect = dialect_for(database.url)

    def tables(self) -> list[str]:
        """List the schema's tables from the catalog, excluding views and snapshot tables."""
        query = self.database.catalog_query or self._dialect.catalog_query
        # Disable predicate pushdown, since the database may ignore case and trailing spaces.
        catalog_df = self._scan(f"({query}) listing", pushDownPredicate="false")
        tables_df = catalog_df.toDF("schema", "table").filter(
            (F.col("schema") == self.name) & ~F.col("table").startswith(_FROZEN_PREFIX)
        )
        return sorted({row.table for row in tables_df.collect()})

    def extract(
        self, table: str, n_ranges: int = 1, split_column: str | None = None
    ) -> Extract:
        """Count a table's rows and read each once, using about `n_ranges` parallel queries.

        Ranges are based on `split_column`, which defaults to the first integer column, then the
        first decimal, date or timestamp, then the text columns. Each query runs in its own
        transaction, so a table with concurrent writes must be read through `frozen`.
        """
        name = self.full_name(table)
        schema = self._scan(name).schema
        candidates = [
            f.name
            for dtype in SPLIT_TYPES
            for f in schema
            if isinstance(f.dataType, dtype)
        ]
        split_key = (
            find_column_name(candidates, split_column)
            if split_column
            else next(iter(candidates), None)
        )
        if split_column and not split_key:
            raise TableRejectedError(
                f"{table} has no number or date column {split_column} to split by"
            )

        def build_axis(column: str) -> SplitAxis:
            quoted = self._dialect.quote(column)
            return build_split_axis(
                quoted, schema[column].dataType, name, self._dialect, self._ask
            )

        row_hash = self._dialect.row_hash
        hash_exprs = (
            [row_hash]
            if row_hash
            else (build_axis(c).number for c in candidates if c != split_key)
        )
        plan = plan_ranges(
            self._ask, name, split_key and build_axis(split_key), n_ranges, hash_exprs
        )
        conditions = plan.conditions
        if n_ranges > 1 and not split_key and not row_hash:
            text_columns = [
                f.name for f in schema if isinstance(f.dataType, StringType)
            ]
            planner = TextRangePlanner(
                self._ask, name, self._dialect, max(plan.n_rows / n_ranges, 1)
            )
            conditions = planner.conditions(
                [*map(self._dialect.quote, text_columns)], plan.n_rows
            )
        return Extract(self._scan(name, conditions), plan.n_rows)

    @contextmanager
    def frozen(self, table: str) -> Iterator[str]:
        """Create a point-in-time snapshot table in the database and yield its name.

        The source table accepts writes while the snapshot is read. The snapshot is dropped on exit.
        """
        snapshot = _FROZEN_PREFIX + uuid.uuid4().hex
        names = {"table": self.full_name(table), "copy": self.full_name(snapshot)}
        # Fail fast on a missing table, and let Spark register the JDBC driver if none is specified.
        self._scan(names["table"])
        statements = (
            statement.format(**names) for statement in self._dialect.freeze_statements
        )
        self.database.execute(self.spark, *statements)
        try:
            yield snapshot
        finally:
            self.database.execute(self.spark, f"DROP TABLE {names['copy']}")

    def full_name(self, table: str) -> str:
        if table.endswith(" "):
            raise TableRejectedError(
                f"databases cannot tell {table!r} from {table.rstrip()!r}"
            )
        return f"{self._dialect.quote(self.name)}.{self._dialect.quote(table)}"

    def _ask(self, query: str) -> list[tuple]:
        return self._scan(f"({query}) answer").collect()

    def _scan(
        self, relation: str, conditions: list[str] | None = None, **options
    ) -> DataFrame:
        properties = self.database.properties() | options
        return self.spark.read.jdbc(
            self.database.url, relation, predicates=conditions, properties=properties
        )
