"""JDBC connection settings and statement execution."""

from collections.abc import Iterator
from contextlib import closing, contextmanager, nullcontext
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tableferry.sources.dialects import dialect_for


@dataclass(frozen=True)
class Database:
    """JDBC URL and credentials for a database.

    `catalog_query` overrides the dialect's table listing; it must return schema and table name.
    `options` are passed through to Spark's JDBC source.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    catalog_query: str | None = None
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def properties(self) -> dict[str, str]:
        properties = {
            "driver": dialect_for(self.url).jdbc_class,
            "fetchsize": 10_000,
            "user": self.user,
            "password": self.password,
            **self.options,
        }
        return {
            name: str(value) for name, value in properties.items() if value is not None
        }

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements that return no rows. Multiple statements run in one transaction."""
        with closing(self._connect(spark)) as connection:
            # A single statement uses autocommit, which also works on servers without transactions.
            scope = _transaction(connection) if len(statements) > 1 else nullcontext()
            with scope, closing(connection.createStatement()) as jdbc_statement:
                for statement in statements:
                    jdbc_statement.execute(statement)

    def _connect(self, spark: SparkSession) -> JavaObject:
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties())
        if class_name := self.properties().get("driver"):
            # DriverManager cannot see drivers in jars added through spark-submit.
            driver_class = (
                java.lang.Thread.currentThread()
                .getContextClassLoader()
                .loadClass(class_name)
            )
            if connection := driver_class.newInstance().connect(self.url, properties):
                return connection
        return java.sql.DriverManager.getConnection(self.url, properties)


@contextmanager
def _transaction(connection: JavaObject) -> Iterator[None]:
    connection.setAutoCommit(False)
    try:
        yield
    except BaseException:
        connection.rollback()
        raise
    connection.commit()
