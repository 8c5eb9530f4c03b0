"""Catalog views that let plain Spark SQL query a target by name, without this package."""

import re
from collections.abc import Sequence

from pyspark.sql.types import StructField, StructType

from tableferry.functions.columns import quoted
from tableferry.sinks.versions import Version
from tableferry.storage import Folder


def point_view(view: str, data_dir: Folder, version: Version) -> None:
    """Create or replace a view over one version of the target whose loads are in `data_dir`.

    `view` is a SQL identifier, quoted where necessary. Filters on the view still prune partitions.
    """
    base_sql = _build_select_sql(data_dir, version.folders, version.schema)
    query = f"SELECT * FROM {base_sql}"
    if version.row_versions:
        deltas_sql = (
            _build_select_sql(data_dir, version.deltas, version.schema)
            if version.deltas
            else None
        )
        query = version.row_versions.live_rows(
            version.schema.names, base_sql, deltas_sql
        )
    data_dir.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def _build_select_sql(
    data_dir: Folder, folders: Sequence[str], schema: StructType
) -> str:
    relation = (
        _build_relation_sql(data_dir, folders) if folders else "(SELECT 1 WHERE false)"
    )
    stored_columns = data_dir.spark.sql(f"SELECT * FROM {relation}").columns
    return f"(SELECT {', '.join(_build_field_sql(field, stored_columns) for field in schema)} FROM {relation})"


def _build_relation_sql(data_dir: Folder, folders: Sequence[str]) -> str:
    """Return a SQL relation over exactly these folders."""
    root = data_dir.uri()
    folder_glob = ",".join(re.sub(r"[,}]", r"\\\g<0>", folder) for folder in folders)
    # Schemas can only differ between loads, and schema merging reads every Parquet footer.
    loads = {folder.partition("/")[0] for folder in folders}
    options = {"basePath": root, "timeZone": "UTC", "mergeSchema": str(len(loads) > 1)}
    options_sql = ", ".join(f"{name!r} = {value!r}" for name, value in options.items())
    return f"parquet.{quoted(root + '/{' + folder_glob + '}')} WITH ({options_sql})"


def _build_field_sql(field: StructField, stored_columns: list[str]) -> str:
    """Cast a field to its declared type, which is not stored for partition or missing columns."""
    name = quoted(field.name)
    data_type = (
        StructType([StructField("value", field.dataType)])
        .toDDL()
        .removeprefix("value ")
    )
    return f"CAST({name if field.name in stored_columns else 'NULL'} AS {data_type}) AS {name}"
