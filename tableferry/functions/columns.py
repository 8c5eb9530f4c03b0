"""Quote and resolve column names that contain dots, spaces or backticks, or differ in case."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Return the name as a backtick-quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def find_column_name(names: Iterable[str], column_name: str) -> str | None:
    """Find `column_name` in `names` ignoring case, preferring an exact match; None if absent."""
    matches = [name for name in names if name.lower() == column_name.lower()]
    return column_name if column_name in matches else next(iter(matches), None)


def resolve_column_name(df: DataFrame, column_name: str) -> str:
    """Return `column_name` with the casing used in the DataFrame's schema."""
    resolved_name = find_column_name(df.columns, column_name)
    if resolved_name is None:
        raise ValueError(f"no column {column_name!r} among {df.columns}")
    return resolved_name


def make_unique_column_name(names: Iterable[str], candidate: str) -> str:
    """Return a helper column name that does not collide with any of `names`, ignoring case."""
    existing_names = {name.lower() for name in names}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
