"""Schema declaration, validation and evolution for target tables."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tableferry.errors import LoadRejectedError
from tableferry.functions.columns import column, find_column_name
from tableferry.operators.frames import aggregate_per_column


def declare_required_fields(
    schema: StructType, required: Collection[str] = ()
) -> StructType:
    """Return the schema with the `required` fields non-nullable and all others nullable.

    Spark's own nullability flags cannot be used because it reads every file column as nullable.
    """
    resolved_names = {name: find_column_name(schema.names, name) for name in required}
    if missing := [
        name for name, resolved in resolved_names.items() if resolved is None
    ]:
        raise LoadRejectedError(f"the load lacks the required fields {missing}")
    return StructType(
        [
            StructField(
                field.name, field.dataType, field.name not in resolved_names.values()
            )
            for field in schema.toNullable()
        ]
    )


def get_required_names(schema: StructType) -> list[str]:
    return [field.name for field in schema if not field.nullable]


def validate_not_null(df: DataFrame, required: Collection[str]) -> None:
    """Raise `LoadRejectedError` if any required field contains a null."""
    null_checks = [column(name).isNull() for name in required]
    if null_checks and not df.filter(reduce(or_, null_checks)).isEmpty():
        raise LoadRejectedError(
            f"the load has nulls in the required fields {list(required)}"
        )


def evolve_schema(existing: StructType, incoming: StructType) -> StructType:
    """Merge the existing and incoming schemas, matching fields by name.

    New fields are appended. A field stays required only if both schemas require it. Type changes
    are rejected.
    """
    fields = []
    for old in existing:
        name = find_column_name(incoming.names, old.name)
        new = incoming[name] if name else StructField(old.name, old.dataType)
        if new.dataType != old.dataType:
            raise LoadRejectedError(
                f"the load changes {old.name} from {old.dataType.simpleString()}"
                f" to {new.dataType.simpleString()}"
            )
        fields.append(StructField(old.name, old.dataType, old.nullable or new.nullable))
    added = [
        field for field in incoming if not find_column_name(existing.names, field.name)
    ]
    return StructType(
        fields + [StructField(field.name, field.dataType) for field in added]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align column names and order with the schema, filling missing columns with nulls."""
    input_cols = df.columns
    if input_cols == schema.names:
        return df

    def resolve_column(field: StructField) -> Column:
        name = find_column_name(input_cols, field.name)
        return column(name) if name else F.lit(None).cast(field.dataType)

    return df.select([resolve_column(field).alias(field.name) for field in schema])


def report_evolution(before: StructType, after: StructType, df: DataFrame) -> DataFrame:
    """Return one row per field of the evolved schema, with its change type and null count."""

    def classify_change(field: StructField) -> str:
        if field.name not in before.names:
            return "added"
        return "kept" if before[field.name].nullable == field.nullable else "relaxed"

    metrics = {
        field.name: [
            F.lit(position).alias("field_no"),
            F.lit(not field.nullable).alias("is_required"),
            F.lit(classify_change(field)).alias("field_change"),
            F.count_if(column(field.name).isNull()).alias("n_null"),
        ]
        for position, field in enumerate(after, start=1)
    }
    return aggregate_per_column(df, metrics).withColumnRenamed(
        "column_name", "field_name"
    )
