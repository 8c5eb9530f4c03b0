"""Look up load offsets in the control table, apply them as cutoffs, audit and advance them.

A control row matches a job type and a table if its mapping name contains `_<job type>_` and
ends in `_<table>`, ignoring case. A table has an offset only if exactly one row matches it.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.errors import InvalidOffsetError
from tableferry.functions.columns import column, find_column_name
from tableferry.functions.instants import parse_instant, utc_midnight
from tableferry.operators.frames import union_with_label
from tableferry.operators.skew import lookup_join

# Control table columns that define an offset.
CONTROL_COLUMNS = (
    "mapping_name",
    "ctl_ref_offset_type",
    "ctl_ref_offset_id",
    "ctl_ref_offset_date",
)
# Source column that holds the time or load ID of each row's last update.
CUTOFF_COLUMN = "ctl_last_source_update"
# Job type for full-table loads.
FULL_LOAD = "full"

_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class Offset:
    """The offset from the single control row that matches a table.

    `kind` is "date" or "id". `text` is the stored value, or None if unset. `number` is the load
    ID or the date in epoch seconds, or None if unset or unparseable.
    """

    kind: str
    text: str | None
    number: int | None


def offsets_by_name(control_df: DataFrame, job_type: str = FULL_LOAD) -> DataFrame:
    """Return one row per lowercase table `name` that a control row could match.

    `offset_kind`, `offset_value` and `offset_number` are set only where `n_matches` is 1.
    """
    # With a single match, max() just returns that row's value.
    offset_cols = ("offset_kind", "offset_value", "offset_number")
    return (
        _explode_name_suffixes(_select_mappings(control_df, job_type))
        .groupBy("name")
        .agg(
            F.count("*").alias("n_matches"),
            *(
                F.when(F.count("*") == 1, F.max(name)).alias(name)
                for name in offset_cols
            ),
        )
    )


def with_offsets(
    tables_df: DataFrame, control_df: DataFrame, job_type: str = FULL_LOAD
) -> DataFrame:
    """Add `n_matches`, `offset_kind` and `offset_value`, looked up by `table_name`."""
    keyed_df = tables_df.withColumn("name", F.lower("table_name"))
    joined_df = lookup_join(
        keyed_df, offsets_by_name(control_df, job_type), ["name"], "left"
    )
    return joined_df.drop("name", "offset_number").fillna({"n_matches": 0})


def find_offsets(
    control_df: DataFrame, tables: Iterable[str], job_type: str = FULL_LOAD
) -> dict[str, Offset]:
    """Return the offset of each given table that matches exactly one control row."""
    lower_names = {table: table.lower() for table in tables}
    # Pre-filter on the last name token so that only candidate rows are exploded.
    last_tokens = sorted({name.rpartition("_")[2] for name in lower_names.values()})
    candidates_df = control_df.filter(
        F.substring_index(F.lower("mapping_name"), "_", -1).isin(last_tokens)
    )
    matches_df = offsets_by_name(candidates_df, job_type).filter(
        F.col("name").isin(list(lower_names.values())) & (F.col("n_matches") == 1)
    )
    offsets = {
        row.name: Offset(row.offset_kind, row.offset_value, row.offset_number)
        for row in matches_df.collect()
    }
    return {
        table: offsets[name] for table, name in lower_names.items() if name in offsets
    }


def within_offset(
    df: DataFrame, offset: Offset | None, cutoff_col: str = CUTOFF_COLUMN
) -> Column:
    """Return whether a row was last updated at or before the offset, or null if unknown.

    Without an offset every row qualifies. The column is compared with a literal of the same type
    to allow predicate pushdown.
    """
    if offset is None or offset.text is None:
        return F.lit(True)
    if offset.number is None:
        raise InvalidOffsetError(f"the offset {offset.text!r} is not a readable date")
    data_type = _get_column_type(df, cutoff_col)
    if _offset_kind(data_type) != offset.kind:
        raise InvalidOffsetError(
            f"no column {cutoff_col} suits the {offset.kind} offset {offset.text}"
        )
    if offset.kind == "id":
        return column(cutoff_col) <= offset.number
    if isinstance(data_type, TimestampType):
        return column(cutoff_col) <= F.timestamp_seconds(F.lit(offset.number))
    return column(cutoff_col) <= F.lit(offset.text).cast(data_type)


def is_kept_by_migration(
    df: DataFrame, offset: Offset | None, cutoff_col: str = CUTOFF_COLUMN
) -> Column:
    """Return whether a migration would publish a row. Always false if the offset is invalid."""
    try:
        return within_offset(df, offset, cutoff_col)
    except InvalidOffsetError:
        return F.lit(False)


def count_rows_by_cutoff(
    df: DataFrame, offset: Offset | None, cutoff_col: str = CUTOFF_COLUMN
) -> DataFrame:
    """Return one row with `offset_value` and the counts of kept, deferred and null-cutoff rows.

    The counts are null if the offset is invalid.
    """
    try:
        is_kept = within_offset(df, offset, cutoff_col)
        counts = [
            F.count_if(is_kept),
            F.count_if(~is_kept),
            F.count_if(is_kept.isNull()),
        ]
    except InvalidOffsetError:
        counts = [F.lit(None).cast("long")] * 3
    offset_value = F.lit(offset and offset.text).cast("string")
    return df.agg(offset_value, *counts).toDF(
        "offset_value", "n_kept", "n_later", "n_null"
    )


def find_orphans(
    child_dfs: Mapping[str, DataFrame],
    parent_df: DataFrame,
    parent_filter: Column,
    key: str,
) -> DataFrame:
    """Return each child table's orphaned `key` values, with their `n_rows`.

    `reason` is cut_off if the parent exists but fails `parent_filter`, or unknown if it is missing.
    Child rows are aggregated before the join, so a hot key is looked up only once.
    """
    child_counts = union_with_label(
        {
            table: df.filter(column(key).isNotNull())
            .groupBy(column(key))
            .agg(F.count("*").alias("n_rows"))
            for table, df in child_dfs.items()
        }
    )
    parent_counts = parent_df.groupBy(column(key)).agg(
        F.count_if(parent_filter).alias("n_kept")
    )
    reason = F.when(F.col("n_kept").isNull(), "unknown").when(
        F.col("n_kept") == 0, "cut_off"
    )
    return (
        child_counts.join(parent_counts, key, "left")
        .select("table_name", column(key), "n_rows", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def audit_mappings(
    control_df: DataFrame, tables_df: DataFrame, job_type: str = FULL_LOAD
) -> DataFrame:
    """Return each control row of the job type with the `n_tables` it matches and a `verdict`.

    Verdicts, in order of precedence: unused, ambiguous (another row also matches one of its
    tables), no_value, unreadable, shared (matches multiple tables) and ok.
    """
    mappings_df = _select_mappings(control_df, job_type)
    table_counts = tables_df.groupBy(F.lower("table_name").alias("name")).agg(
        F.count("*").alias("n")
    )
    matches_df = table_counts.join(offsets_by_name(control_df, job_type), "name")
    suffixes_df = _explode_name_suffixes(mappings_df.select("mapping_name").distinct())
    match_counts = (
        lookup_join(suffixes_df, matches_df, ["name"])
        .groupBy("mapping_name")
        .agg(F.sum("n").alias("n_tables"), F.max("n_matches").alias("most_claims"))
    )
    verdict = (
        F.when(F.col("n_tables") == 0, "unused")
        .when(F.col("most_claims") > 1, "ambiguous")
        .when(F.col("offset_value").isNull(), "no_value")
        .when(F.col("offset_number").isNull(), "unreadable")
        .when(F.col("n_tables") > 1, "shared")
        .otherwise("ok")
    )
    return (
        lookup_join(mappings_df, match_counts, ["mapping_name"], "left")
        .fillna({"n_tables": 0})
        .select("mapping_name", "n_tables", verdict.alias("verdict"))
    )


def advance_control(
    control_df: DataFrame,
    loaded_dfs: Mapping[str, DataFrame],
    job_type: str = FULL_LOAD,
    cutoff_col: str = CUTOFF_COLUMN,
) -> DataFrame:
    """Return the control table with each loaded table's offset advanced to its high watermark.

    Offsets never decrease; unset or unparseable ones are replaced. A row whose offset kind does
    not match its table is left unchanged. `is_advanced` flags the updated rows.
    """
    current_offsets = find_offsets(control_df, loaded_dfs, job_type)
    mapping_name = F.lower("mapping_name")
    updates = {"id": F.lit(None).cast("long"), "date": F.lit(None).cast("string")}
    for table, watermark in _compute_high_watermarks(loaded_dfs, cutoff_col).items():
        current = current_offsets.get(table)
        if (
            current
            and current.kind == watermark.kind
            and (current.number is None or current.number < watermark.number)
        ):
            matches_table = _has_job_type(job_type) & mapping_name.endswith(
                f"_{table.lower()}"
            )
            value = watermark.number if watermark.kind == "id" else watermark.text
            updates[watermark.kind] = F.least(
                updates[watermark.kind], F.when(matches_table, value)
            )
    return control_df.withColumns(
        {
            "ctl_ref_offset_id": F.coalesce(updates["id"], "ctl_ref_offset_id"),
            "ctl_ref_offset_date": F.coalesce(updates["date"], "ctl_ref_offset_date"),
            "is_advanced": updates["id"].isNotNull() | updates["date"].isNotNull(),
        }
    )


def _compute_high_watermarks(
    loaded_dfs: Mapping[str, DataFrame], cutoff_col: str
) -> dict[str, Offset]:
    """Return each table's maximum cutoff value as an offset, truncating fractional seconds."""
    offset_kinds, max_dfs = {}, {}
    for table, df in loaded_dfs.items():
        data_type = _get_column_type(df, cutoff_col)
        if kind := _offset_kind(data_type):
            offset_kinds[table] = kind
            max_dfs[table] = df.agg(
                _to_offset_number(F.max(column(cutoff_col)), data_type).alias("number")
            )
    watermarks = {}
    for table, number in (
        union_with_label(max_dfs).dropna().collect() if max_dfs else ()
    ):
        value = (
            number
            if offset_kinds[table] == "id"
            else _EPOCH + timedelta(seconds=number)
        )
        watermarks[table] = Offset(offset_kinds[table], str(value), number)
    return watermarks


def _to_offset_number(value: Column, data_type: DataType) -> Column:
    match data_type:
        case TimestampType():
            return F.unix_seconds(value)
        case TimestampNTZType():
            return F.unix_seconds(
                parse_instant(F.substring(value.cast("string"), 1, 19))
            )
        case DateType():
            return F.unix_seconds(utc_midnight(value))
        case _:
            return value.cast("long")


def _get_column_type(df: DataFrame, col_name: str) -> DataType | None:
    resolved_name = find_column_name(df.columns, col_name)
    return None if resolved_name is None else df.schema[resolved_name].dataType


def _offset_kind(data_type: DataType | None) -> str | None:
    """Return the offset kind that is compatible with a cutoff column of this type."""
    match data_type:
        case TimestampType() | TimestampNTZType() | DateType():
            return "date"
        case IntegralType() | DecimalType(scale=0):
            return "id"
        case _:
            return None


def _has_job_type(job_type: str) -> Column:
    return F.lower("mapping_name").contains(f"_{job_type.lower()}_")


def _select_mappings(control_df: DataFrame, job_type: str) -> DataFrame:
    """Return the job type's control rows, each with the offset selected by its offset type."""
    is_date = F.lower("ctl_ref_offset_type") == "date"
    offset_date = F.col("ctl_ref_offset_date").cast("string")
    offset_id = F.col("ctl_ref_offset_id")
    return control_df.filter(_has_job_type(job_type)).select(
        "mapping_name",
        F.when(is_date, "date").otherwise("id").alias("offset_kind"),
        F.when(is_date, offset_date)
        .otherwise(offset_id.cast("string"))
        .alias("offset_value"),
        F.when(is_date, F.unix_seconds(parse_instant(offset_date)))
        .otherwise(offset_id.try_cast("long"))
        .alias("offset_number"),
    )


def _explode_name_suffixes(mappings_df: DataFrame) -> DataFrame:
    """Explode each row into its candidate table `name` values: the suffix after each underscore.

    This turns a suffix match into an equi-join, allowing a hash join instead of a nested loop join.
    """
    full_name = F.col("_whole")
    n_underscores = F.length(full_name) - F.length(F.replace(full_name, F.lit("_")))
    return (
        mappings_df.withColumn("_whole", F.lower("mapping_name"))
        .withColumn("_n_words", F.explode(F.sequence(F.lit(1), n_underscores)))
        .withColumn("name", F.expr("substring_index(_whole, '_', -_n_words)"))
        .drop("_whole", "_n_words")
    )
