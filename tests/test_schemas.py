"""Tests for schema drift detection and cloud warehouse schema compatibility."""

import re

from pyspark.sql import functions as F

from tableferry.functions.cloud_columns import to_cloud_type
from tableferry.jobs import catalog
from tableferry.operators.schemas import (
    find_cloud_incompatibilities,
    build_cloud_schemas,
    detect_column_drift,
)
from tests.helpers import row_multiset, collect_tuples

TYPE_MAPPINGS = {
    "VARCHAR (20)": "string",
    "tinyint": "int64",
    "decimal": "numeric",
    "decimal(38, 9)": "numeric",
    "decimal(30,0)": "bignumeric",
    "array<decimal(20,10)>": "array<bignumeric>",
    "struct<int:float,`a,b:`:binary>": "struct<int:float64,`a,b:`:bytes>",
    "map<char(1),map<int,date>>": (
        "array<struct<key:string,value:array<struct<key:int64,value:date>>>>"
    ),
    "struct<map:map<int,boolean>,at:timestamp>": (
        "struct<map:array<struct<key:int64,value:boolean>>,at:timestamp>"
    ),
}
UNSUPPORTED_TYPES = [
    None,
    "",
    "integer",
    "varchar",
    "int>",
    "array<int",
    "array<int,int>",
    "map<int>",
]
UNSUPPORTED_TYPES += [
    "struct<int>",
    "struct<a:uniontype<int,string>>",
    "int\n",
    "a:int",
    "int64",
]


def create_descriptions_df(spark, tables: dict[int, list[tuple]]):
    """Build table descriptions with line numbers spaced widely enough to span multiple blocks."""
    rows = [
        (table_id, 1_500 * line_no, *line)
        for table_id, table_lines in tables.items()
        for line_no, line in enumerate(table_lines, 1)
    ]
    return spark.createDataFrame(
        rows, "table_id long, line_no int, col_name string, data_type string"
    )


def assert_valid_field_names(fields):
    names = [(field.table_id, field.target_name.lower()) for field in fields]
    assert len(set(names)) == len(names)
    for _, name in names:
        assert re.fullmatch("(?![0-9]|_table_|_file_|_partition)[a-z0-9_]{1,300}", name)


def test_types_are_translated_at_all_nesting_levels(spark):
    expected = TYPE_MAPPINGS | dict.fromkeys(UNSUPPORTED_TYPES)
    types_df = spark.createDataFrame(list(zip(expected)), "type string")
    assert (
        dict(
            collect_tuples(
                types_df.select("type", to_cloud_type(F.col("type")).alias("new"))
            )
        )
        == expected
    )


def test_single_partition_column_becomes_trailing_date_column(spark):
    columns = [("a", "int"), (" dt ", "string"), ("b", "double"), ("c", "date")]
    partition_info = [
        ("# Partition Information", ""),
        ("# col_name", ""),
        ("dt", "string"),
    ]
    tables = {
        1: [*columns, *partition_info, ("", ""), ("Owner", "x")],
        2: [*columns, *partition_info, ("a", "")],
    }
    result_df = build_cloud_schemas(create_descriptions_df(spark, tables)).orderBy(
        "table_id", "field_no"
    )
    assert collect_tuples(
        result_df.select("field_no", "target_name", "target_type")
    ) == [
        *[(1, "a", "int64"), (2, "b", "float64"), (3, "c", "date"), (4, "dt", "date")],
        *[
            (1, "a", "int64"),
            (2, "dt", "string"),
            (3, "b", "float64"),
            (4, "c", "date"),
        ],
    ]


def test_valid_names_are_preserved_and_sanitized_names_are_unique(spark):
    names = [
        "a b",
        "A_B_1",
        "id",
        "ID",
        "9x",
        "_PARTITIONTIME",
        "_table",
        "é",
        "x" * 301,
        "y" * 300,
    ]
    fields = build_cloud_schemas(
        create_descriptions_df(spark, {1: [(name, "int") for name in names]})
    ).collect()
    assert_valid_field_names(fields)
    unchanged_names = {
        field.source_name for field in fields if field.target_name == field.source_name
    }
    assert unchanged_names == {"A_B_1", "id", "_table", "y" * 300}


def test_translated_schemas_have_valid_names_and_contiguous_positions(spark, tables):
    fields = catalog.translate_table_schemas(spark, str(tables)).collect()
    assert_valid_field_names(fields)
    positions = {(field.table_id, field.field_no) for field in fields}
    assert len(positions) == len(fields) and all(
        n == 1 or (table_id, n - 1) in positions for table_id, n in positions
    )


def test_finds_cloud_incompatibilities(spark):
    def make_bucket_rows(names):
        return [("", ""), ("Bucket Columns", names)]

    tables = {
        1: [("a", "int"), *make_bucket_rows("[`A`, `a`, `a`, `a`]")],
        2: [("a", "int"), *make_bucket_rows("[`a`, `a`, `a`, `a`, `a`]")],
        3: [("r", " DOUBLE"), ("n", None), *make_bucket_rows("[`R`, `n`, `gone`]")],
        4: [
            ("id", "int"),
            ("ID", "binary"),
            ("a b", "int"),
            ("_File_x", "int"),
            *make_bucket_rows("[id]"),
        ],
    }
    assert set(
        collect_tuples(
            find_cloud_incompatibilities(create_descriptions_df(spark, tables))
        )
    ) == {
        (2, "too_many_buckets", None),
        *((3, "unclusterable_bucket", name) for name in ("R", "n", "gone")),
        *((4, "illegal_name", name) for name in ("id", "ID", "a b", "_File_x")),
        (4, "unclusterable_bucket", "id"),
    }


def test_detects_added_dropped_and_retyped_columns(spark):
    planning = {
        1: [
            ("same", "DECIMAL(9, 2)"),
            ("old", "int"),
            ("n", "int"),
            ("N", "bigint"),
            ("u", None),
        ],
        2: [("gone", "int")],
        3: [("", "")],
    }
    cutover = {
        1: [
            ("n", "bigint"),
            (" SAME", "decimal(9,2)"),
            ("u", None),
            ("", ""),
            ("Owner", "x"),
        ],
        3: [("first", None)],
        4: [("new", "date")],
    }
    assert row_multiset(
        detect_column_drift(
            create_descriptions_df(spark, planning),
            create_descriptions_df(spark, cutover),
        )
    ) == row_multiset(
        [
            (1, "old", "dropped", "int", None, "both"),
            (1, "n", "retyped", "int", "bigint", "both"),
            (2, "gone", "dropped", "int", None, "planning"),
            (3, "first", "added", None, None, "both"),
            (4, "new", "added", None, "date", "cutover"),
        ]
    )
