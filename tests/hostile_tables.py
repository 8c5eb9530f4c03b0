"""Small tables that follow the source schemas and are filled with permitted edge-case values.

All names, messages and corrupted strings are synthetic test data.
"""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.jobs.tables import SCHEMAS
from tableferry.operators.offsets import CONTROL_COLUMNS
from tests.helpers import utc

Rows = list[dict]

PARTITION_KEYS = [
    *[
        "20240229",
        "20240301",
        "20231001",
        "20231231",
        "202310",
        "202312",
        "202401",
        "2023",
        "2024",
    ],
    *[
        "00010101",
        "0001",
        "15821010",
        "99991231",
        "20230229",
        "202413",
        "0000",
        "00000101",
    ],
    *[
        None,
        "",
        " 2024",
        "2024 ",
        "2024\n",
        "+2024",
        "2024-03-01",
        "٢٠٢٤",
        "a/b=c",
        "%41",
        "null",
    ],
    "__HIVE_DEFAULT_PARTITION__",
]
YEARS = [None, 0, 24, -2019, 1000, 2019, 2024, 20190, 202403, 20240229, 20230229]
TEXTS = [
    *[None, "", " ", "a", "A", "a ", " a", "NULL", "N", "1:a", "x\ty\n'\"", "😀"],
    *["\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"],
]
DAYS = [None, date(1753, 1, 1), date(2024, 2, 29), date(9999, 12, 31)]
INSTANTS = [
    utc(1, 1, 1),
    utc(1969, 12, 31, 23, 59, 59, 999_999),
    utc(2024, 2, 29, 23, 59, 59, 999_999),
    utc(2024, 3, 1),
    utc(2024, 3, 1, 0, 0, 0, 1),
    utc(2024, 3, 31, 12, 30),
    utc(2024, 4, 1),
    utc(2024, 4, 6, 14, 15),
    utc(9999, 12, 31, 23, 59, 59, 500_000),
]
OPTIONAL_INSTANTS = [None, *INSTANTS]
WIDE_DECIMALS = [
    None,
    *map(Decimal, ["0", "1e-18", "-1e-18", "1e-9", "-0.5", "12345.678901234567890123"]),
    *(Decimal(f"{sign}{'9' * 20}.{'9' * 18}") for sign in "++-"),
]
AMOUNTS = [None, *map(Decimal, ["0", "-0.50", "0.01", "99999999999999.99"])]
ACCOUNT_IDS = [None, -(2**63), -1, 0, 1, 2, 3, 4, 5, 2**53 + 1, 2**63 - 1]
LOAD_NUMBERS = [None, -1, 9, 10, 11, 100]

EDGE_CASE_NAMES = [
    "a",
    "A",
    "b",
    "c",
    "d",
    "e",
    "a_b",
    "a b",
    "a ",
    "",
    "t1",
    "full_a",
    "Ünï",
    "a.b",
]
STAGE_LIKE_NAMES = ["a_bigQuery_temp", "_bigquery_temp", "axbigquery_temp"]
TABLE_NAMES = [*EDGE_CASE_NAMES, *STAGE_LIKE_NAMES, "accounts", "payments"]
SOURCE_SCHEMAS = [
    (1, "dwh", "HIVE"),
    (2, "DWH", "HIVE"),
    (3, "crm", "SQL"),
    (4, "other", "FTP"),
]

USABLE_OFFSETS = [
    ("m_full_usage_changes", "Date", 5, "2024-03-01"),
    ("M_FULL_INVOICES", None, 10, "2024-03-01"),
    ("m_full_accounts", "date", None, "2024-03-01 00:00:00"),
    ("m_full_tickets", "date", 5, None),
    ("m_full_permits", "id", 1, None),
    ("m_full_permits", "id", 1, None),
]
BROKEN_OFFSETS = [
    ("m_full_usage_changes", "id", 5, "2024-03-01"),
    ("m_full_invoices", "date", 10, "2024-03-01"),
    ("m_full_invoices_prior", "id", 9, None),
    ("m_full_accounts", "date", None, "01/03/2024"),
    ("m_full_tickets", "date", None, "9999-12-31 23:59:59"),
    ("m_full_permits", "id", 1, None),
]
INVALID_DATE_KEYS = {
    "day_key": "x",
    "month_key": "202413",
    "period_key": "",
    "issue_year": 24,
    "archive_key": "0000",
}


class RandomRowGenerator(Random):
    def rows(self, count: int, unique: tuple[str, ...] = (), **pools) -> Rows:
        """Sample each column from its value pool, then deduplicate on the `unique` columns."""
        rows = [
            {name: self.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        if not unique:
            return rows
        return list({tuple(row[name] for name in unique): row for row in rows}.values())

    def with_copies(self, rows: Rows) -> Rows:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return rows


def generate_adversarial_rows(
    seed: int, offsets: list[tuple] = USABLE_OFFSETS
) -> dict[str, Rows]:
    """Generate rows for every table, using `offsets` as the control rows for the data tables."""
    rng = RandomRowGenerator(seed)
    invoices = _generate_invoices(rng, 150)
    return {
        "usage_changes": rng.with_copies(_generate_usage_changes(rng)),
        "invoices": rng.with_copies(invoices),
        "invoices_prior": rng.with_copies(
            _build_earlier_extract(invoices + _generate_invoices(rng, 30))
        ),
        "tickets": rng.with_copies(_generate_tickets(rng)),
        "permits": rng.with_copies(_generate_permits(rng)),
        "accounts": _generate_accounts(rng),
        "payments": rng.with_copies(_generate_payments(rng)),
        "ctl_offsets": _named(CONTROL_COLUMNS, offsets) + _generate_other_mappings(rng),
        "sys_schemas": _named(
            ("schema_id", "schema_name", "source_kind"), SOURCE_SCHEMAS
        ),
        "sys_tables": _generate_catalog_objects(rng),
        "table_descriptions": _generate_description_lines(rng),
        "run_lines": rng.with_copies(_generate_run_lines(rng)),
        "table_descriptions_cutover": _generate_description_lines(rng),
    }


def with_invalid_date_keys(tables: dict[str, Rows]) -> dict[str, Rows]:
    """Return the tables with every partition key set to an invalid date."""
    return {
        name: [row | INVALID_DATE_KEYS for row in rows] for name, rows in tables.items()
    }


def write_tables(folder: Path, tables: dict[str, Rows]) -> Path:
    """Write one Parquet file per table with its declared schema. Omitted tables are left empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return folder


def _named(column_names: tuple[str, ...], rows: list[tuple]) -> Rows:
    return [dict(zip(column_names, row, strict=True)) for row in rows]


def _generate_usage_changes(rng: RandomRowGenerator) -> Rows:
    return rng.rows(
        300,
        unique=("usage_id", "write_id", "stmt_id"),
        usage_id=range(-5, 60),
        write_id=range(8),
        stmt_id=range(3),
        op=["I", "U", "U", "D", "d", ""],
        committed_at=INSTANTS[1:-1],
        account_id=ACCOUNT_IDS,
        service_code=[None, "", " "],
        cell_code=[None, ""],
        used_at=OPTIONAL_INSTANTS,
        quantity=LOAD_NUMBERS,
        charge=AMOUNTS,
        remark=TEXTS,
        ctl_last_source_update=OPTIONAL_INSTANTS,
        day_key=PARTITION_KEYS,
    )


def _generate_invoices(rng: RandomRowGenerator, count: int) -> Rows:
    return rng.rows(
        count,
        invoice_id=range(150),
        account_id=ACCOUNT_IDS,
        invoice_status=TEXTS,
        currency_code=TEXTS,
        tax_code=TEXTS,
        amount=AMOUNTS,
        base_amount=WIDE_DECIMALS,
        due_on=DAYS,
        ctl_last_source_update=LOAD_NUMBERS,
        month_key=PARTITION_KEYS,
    )


def _build_earlier_extract(invoices: Rows) -> Rows:
    """Exclude the latest load and fill null statuses, as the earlier schema required a status."""
    prior_rows = [
        row for row in invoices if row["ctl_last_source_update"] != LOAD_NUMBERS[-1]
    ]
    return [row | {"invoice_status": row["invoice_status"] or ""} for row in prior_rows]


def _generate_tickets(rng: RandomRowGenerator) -> Rows:
    return rng.rows(
        120,
        ticket_id=range(90),
        account_id=ACCOUNT_IDS,
        channel_code=TEXTS,
        body_text=TEXTS,
        opened_at=OPTIONAL_INSTANTS,
        ctl_last_source_update=OPTIONAL_INSTANTS,
        period_key=PARTITION_KEYS,
    )


def _generate_permits(rng: RandomRowGenerator) -> Rows:
    return rng.rows(
        60,
        permit_id=range(30),
        issue_year=YEARS,
        account_id=ACCOUNT_IDS,
        site=[None, (None, None, None), ("x", 1.5, -2.0), ("X", 1.5, -2.0)],
        bands=[None, [], [None], [(None, None)], [(1, 2), (3, 4)], [(3, 4), (1, 2)]],
        fee=WIDE_DECIMALS,
        archive_key=[None, "2023", "202401", *rng.sample(PARTITION_KEYS, 3)],
    )


def _generate_accounts(rng: RandomRowGenerator) -> Rows:
    ids = [-(2**63), *range(2, 30), 2**63 - 1]
    rows = rng.rows(
        len(ids),
        parent_account_id=[None, *range(34)],
        display_name=TEXTS,
        segment_code=TEXTS,
        credit_limit=AMOUNTS,
        is_active=[None, True, False],
        opened_on=DAYS,
        row_stamp=[b"", b"\0", b"\xff "],
        ctl_last_source_update=OPTIONAL_INSTANTS,
    )
    return [
        row | {"account_id": account_id}
        for account_id, row in zip(ids, rows, strict=True)
    ]


def _generate_payments(rng: RandomRowGenerator) -> Rows:
    return rng.rows(
        100,
        payment_id=range(70),
        invoice_id=LOAD_NUMBERS,
        account_id=ACCOUNT_IDS,
        paid_at=OPTIONAL_INSTANTS,
        amount=AMOUNTS,
        memo=TEXTS,
        pay_method=TEXTS,
    )


def _generate_other_mappings(rng: RandomRowGenerator) -> Rows:
    prefixes = [
        "m_full_",
        "M_FULL_x_",
        "m_inc_",
        "m_fully_",
        "_full_",
        "full_",
        "m_full",
    ]
    valid_dates = ["2024-03-01", "2024-03-01 00:00:01"]
    out_of_range_dates = ["2024-02-30", "0000-01-01", "2024-03-01 24:00:00"]
    malformed_dates = ["", "2024-3-1", "2024-03-01\n", "2024-03-01T00:00:00"]
    return rng.rows(
        60,
        mapping_name=[
            None,
            *(prefix + name for prefix in prefixes for name in EDGE_CASE_NAMES),
        ],
        ctl_ref_offset_type=[None, "date", "DATE", "date ", "id"],
        ctl_ref_offset_id=LOAD_NUMBERS,
        ctl_ref_offset_date=[None, *valid_dates, *out_of_range_dates, *malformed_dates],
    )


def _generate_catalog_objects(rng: RandomRowGenerator) -> Rows:
    references = [
        f"{schema}.{name}" for schema in ("dwh", "CRM") for name in TABLE_NAMES
    ]
    dependency_lists = [
        rng.choices([None, "gone.a", *references], k=size) for size in (1, 1, 1, 3)
    ]
    rows = rng.rows(
        90,
        schema_id=[None, 1, 1, 2, 3, 3, 4, 9],
        table_name=TABLE_NAMES,
        table_type=["TABLE", "TABLE", "VIEW", "TEMPORARY", "table"],
        created_at=INSTANTS,
        stat_bytes=[None, -1, 0, 1, 500, 10**12],
        depends_on=[None, [], [], *dependency_lists],
    )
    return [row | {"table_id": table_id} for table_id, row in enumerate(rows, start=-5)]


def _generate_description_lines(rng: RandomRowGenerator) -> Rows:
    labels = [
        "# Partition Information ",
        "# col_name",
        "Bucket Columns",
        "Sort Columns",
    ]
    decimal_types = ["decimal", "decimal(38,9)", "DECIMAL(20, 10)", "decimal(30,0)"]
    column_lists = ["[`a`, `b c` ,,`a`]", "[]", "[ `x` ]"]
    return rng.rows(
        300,
        unique=("table_id", "line_no"),
        table_id=range(40),
        # Use widely spaced line numbers so that a description spans several blocks of lines.
        line_no=range(1_500, 18_000, 1_500),
        col_name=["a", " b ", "dt", "", "  ", "\t", "bucket columns", *labels],
        data_type=[
            None,
            "",
            "INT ",
            "9x",
            "array<decimal(38,18)>",
            *decimal_types,
            *column_lists,
        ],
    )


def _generate_run_lines(rng: RandomRowGenerator) -> Rows:
    states = ["running", "running", "success", "success", "Failed", "failed"]
    events = [f"{state} : {name}" for state in states for name in EDGE_CASE_NAMES]
    messages = ["", " : ", " : no a in a1 : 22\nat 3", " : : x", " : ٣ t1"]
    return rng.rows(
        500,
        unique=("run_id", "line_no"),
        run_id=range(6),
        line_no=range(120),
        schema_id=[1, 1, 3],
        logged_at=[utc(2024, 3, 1) + timedelta(seconds=n * 1.25) for n in range(40)],
        line_text=[
            prefix + msg
            for prefix in ["running", "Failed :a", *events]
            for msg in messages
        ],
    )
