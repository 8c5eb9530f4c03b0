"""Build the migration inventory from exported source catalogs.

`objects` has `table_id`, `schema_id`, `table_name`, `table_type`, `created_at` and `stat_bytes`.
`schemas` has `schema_id`, `schema_name` and `source_kind`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.descriptions import parse_layouts
from tableferry.operators.offsets import FULL_LOAD, with_offsets
from tableferry.operators.skew import lookup_join, with_global_row_index

# Source kinds, as they appear in catalogs and on the command line.
WAREHOUSE = "HIVE"
RELATIONAL = "SQL"

# Name suffix of staging tables that a tool has created in the source schema.
STAGE_SUFFIX = "_bigquery_temp"


def is_stage() -> Column:
    return F.lower("table_name").endswith(STAGE_SUFFIX)


def list_migratable_tables(objects: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return the objects migrated by schema-level runs, with their schema name and source kind."""
    return _tables_and_warehouse_views(objects, schemas).filter(~is_stage())


def leaked_stages(objects: DataFrame) -> DataFrame:
    """Return the staging tables left in the sources, with `source_table_id` and `held_bytes`.

    A staging table with no source table may hold the only copy of its data.
    """
    name = F.lower("table_name")
    staging_tables = objects.filter(
        (F.col("table_type") == "TABLE") & is_stage()
    ).withColumn("source_name", F.left(name, F.length(name) - len(STAGE_SUFFIX)))
    source_tables = objects.groupBy("schema_id", name.alias("source_name")).agg(
        F.min("table_id").alias("source_table_id")
    )
    return lookup_join(
        staging_tables, source_tables, ["schema_id", "source_name"], "left"
    ).select(
        "table_id",
        "schema_id",
        "table_name",
        "created_at",
        "source_table_id",
        F.when(F.col("stat_bytes") >= 0, F.col("stat_bytes")).alias("held_bytes"),
    )


def plan_warehouse(
    objects: DataFrame,
    schemas: DataFrame,
    descriptions: DataFrame,
    control_df: DataFrame,
    job_type: str = FULL_LOAD,
) -> DataFrame:
    """Return each warehouse table's partition and clustering columns, offset and `plan_action`.

    The action is skip_stage, no_description, choose_key (multiple partition columns) or migrate.
    """
    tables = _tables_and_warehouse_views(objects, schemas).filter(
        F.col("source_kind") == WAREHOUSE
    )
    empty_array = F.array().cast("array<string>")
    action = (
        F.when(is_stage(), "skip_stage")
        .when(F.col("partition_columns").isNull(), "no_description")
        .when(F.size("partition_columns") > 1, "choose_key")
        .otherwise("migrate")
    )
    return (
        with_offsets(tables, control_df, job_type)
        .join(parse_layouts(descriptions), "table_id", "left")
        .select(
            "table_id",
            "schema_name",
            "table_name",
            F.coalesce("partition_columns", empty_array).alias("partition_columns"),
            F.coalesce("bucket_columns", empty_array).alias("cluster_columns"),
            "offset_value",
            action.alias("plan_action"),
        )
    )


def balance_batches(objects: DataFrame, n_batches: int) -> DataFrame:
    """Assign each table a `batch_no` so batch sizes differ by at most the largest table's size.

    Tables are assigned round-robin from largest to smallest, reversing direction after each pass.
    A table of unknown size counts as one byte.
    """
    weights = objects.filter((F.col("table_type") == "TABLE") & ~is_stage()).select(
        "table_id", F.greatest("stat_bytes", F.lit(1)).alias("weight_bytes")
    )
    ranked_df = with_global_row_index(
        weights, [F.desc("weight_bytes"), F.asc("table_id")], "position"
    )
    cycle_index = (F.col("position") % (2 * n_batches)).cast("int")
    return ranked_df.select(
        "table_id",
        "weight_bytes",
        F.least(cycle_index + 1, 2 * n_batches - cycle_index).alias("batch_no"),
    )


def _tables_and_warehouse_views(objects: DataFrame, schemas: DataFrame) -> DataFrame:
    table_type = F.col("table_type")
    return objects.join(schemas, "schema_id").filter(
        (table_type == "TABLE")
        | ((table_type == "VIEW") & (F.col("source_kind") == WAREHOUSE))
    )
