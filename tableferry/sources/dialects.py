"""SQL dialects for the supported relational databases."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL templates and JDBC settings.

    `catalog_query` returns the schema and table name of every base table.
    `freeze_statements` snapshot `{table}` into `{copy}` within one transaction.
    Setting `jdbc_class` lets Spark find the driver in a jar added through spark-submit.
    `day_number` converts the date `{0}` to 372 * year + 31 * month + day, and `row_hash`, where
    supported, hashes a whole row to an integer. `leading_text` returns the first `{1}`
    characters of the string `{0}` as a comparable type.
    """

    quotes: str
    catalog_query: str
    freeze_statements: tuple[str, ...]
    jdbc_class: str | None = None
    day_number: str = "372 * YEAR({0}) + 31 * MONTH({0}) + DAY({0})"
    row_hash: str | None = None
    leading_text: str = "CAST({0} AS VARCHAR({1}))"

    def quote(self, name: str) -> str:
        opening, closing = self.quotes
        return opening + name.replace(closing, closing * 2) + closing


STANDARD = Dialect(
    quotes='""',
    catalog_query=(
        "SELECT TABLE_SCHEMA, TABLE_NAME FROM INFORMATION_SCHEMA.TABLES"
        " WHERE TABLE_TYPE = 'BASE TABLE'"
    ),
    freeze_statements=("CREATE TABLE {copy} AS SELECT * FROM {table}",),
    day_number=(
        "372 * EXTRACT(YEAR FROM {0}) + 31 * EXTRACT(MONTH FROM {0}) + EXTRACT(DAY FROM {0})"
    ),
)

# Snapshot isolation does not block writers; the database must have ALLOW_SNAPSHOT_ISOLATION on.
SQL_SERVER = Dialect(
    quotes="[]",
    catalog_query=STANDARD.catalog_query,
    freeze_statements=(
        "SET TRANSACTION ISOLATION LEVEL SNAPSHOT",
        "SELECT * INTO {copy} FROM {table}",
    ),
    jdbc_class="com.microsoft.sqlserver.jdbc.SQLServerDriver",
    row_hash="BINARY_CHECKSUM(*)",
)

DERBY = Dialect(
    quotes='""',
    catalog_query=(
        "SELECT SCHEMANAME, TABLENAME FROM SYS.SYSTABLES JOIN SYS.SYSSCHEMAS USING (SCHEMAID)"
        " WHERE TABLETYPE = 'T'"
    ),
    freeze_statements=(
        "CREATE TABLE {copy} AS SELECT * FROM {table} WITH NO DATA",
        "LOCK TABLE {table} IN SHARE MODE",
        "INSERT INTO {copy} SELECT * FROM {table}",
    ),
    # SUBSTR fails past the end of a string, and a truncating cast emits a warning for every row.
    leading_text=(
        "CAST(CASE WHEN LENGTH({0}) > {1} THEN SUBSTR({0}, 1, {1}) ELSE {0} END AS VARCHAR({1}))"
    ),
)

_BY_URL_PREFIX = {"jdbc:sqlserver:": SQL_SERVER, "jdbc:derby:": DERBY}


def dialect_for(url: str) -> Dialect:
    matching = (
        dialect for prefix, dialect in _BY_URL_PREFIX.items() if url.startswith(prefix)
    )
    return next(matching, STANDARD)
