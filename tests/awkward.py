"""Generate small input tables that consist mostly of edge cases.

All values, including the corrupt CSV records, are synthetic. They are sampled from small pools,
so ties, duplicates, nulls and orphaned foreign keys are common.
"""

import random
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DELIVERIES,
    DEMOGRAPHICS,
    ERASURE_REQUESTS,
    EXTRACTS,
    INPUTS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Columns,
)

Rows = dict[str, list[tuple]]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

SIZES = {
    CUSTOMERS: 80,
    PRODUCTS: 50,
    SALES: 300,
    DEMOGRAPHICS: 25,
    LOCATIONS: 20,
    CATEGORIES: 5,
}

IDS = [None, -1, 0, *range(1, 30), 2**40]
NUMBERS = [None, "", " ", "K1 ", "k2", "NASK3", *(f"K{n}" for n in range(14))]
FIRST_NAMES = [
    None,
    "",
    " Ann ",
    "Ann",
    "ann",
    "Anne",
    "An",
    "Ánn",
    "A😀n",
    "Aﬁn",
    "Ann\t",
]
LAST_NAMES = [
    "Lee",
    "Lee",
    "Lee",
    "LEE",
    'L"e,e',
    "L\ne",
    "Le\r",
    "L\\",
    "NULL",
    "é" * 50,
    None,
]
DATES = [
    None,
    date(1, 1, 2),
    date(1899, 12, 31),
    date(1900, 1, 1),
    date(2023, 1, 1),
    date(2023, 2, 28),
    date(2024, 2, 29),
    date(2025, 1, 1),
    date(2025, 1, 2),
    date(9999, 12, 31),
]
PRODUCT_NUMBERS = ["", "p1", "P1 ", "Pé", *(f"P{n}" for n in range(6))]
PRODUCT_KEYS = [
    None,
    "",
    "AB",
    "AB_CD/P1",
    "ZZ-ZZ-P2",
    "AB-EF-P1",
    "AB-EF-P1",
    "AB-EF-P3",
] + [f"AB-CD-{number}" for number in PRODUCT_NUMBERS]
DATE_NUMBERS = [
    None,
    0,
    -1,
    2024011,
    202401011,
    15821010,
    18991231,
    19000101,
    20250101,
    20250102,
]
DATE_NUMBERS += 3 * [20230101, 20230227, 20230228, 20240115, 20240229, 20241101]
INVALID_DATES = [20230229, 20241131, 20240100, 99999999, -2024011]
MEASURES = [None, -7, -2, 0, 1, 2, 2, 3, 4, 6, 27, 100_000]
ARRIVAL_TIMES = [
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 3, 1, 59, 59, 999999),
    datetime(2024, 11, 4, 23, 59),
    datetime(2024, 11, 5),
    datetime(2025, 1, 10, 12),
    datetime(2025, 3, 9, 2, 30),
]
CORRUPT_FIELDS = [
    '"open',
    "1,2",
    "1.5",
    "٣",
    "1\t",
    '""',
    " ",
    "9" * 19,
    "2147483648",
    "x" * 51,
]
CORRUPT_FIELDS += [
    "2023-02-29",
    "2023-1-01",
    "0000-01-01",
    '"2023-01-01\n"',
    "+",
    "y" * 5000,
]


def column_value_pools(sales_dates: list[int | None]) -> dict[str, list[list]]:
    """Return the candidate values for each column of each raw table."""
    order_numbers = [None, "", " O1", *(f"O{n}" for n in range(12))]
    category_values = [None, "", " ", "Gear", "Gear", " Gear", "gear"]
    return {
        CUSTOMERS: [
            IDS,
            NUMBERS,
            FIRST_NAMES,
            LAST_NAMES,
            [None, "S", " m", "Single", "S\t"],
            [None, "F", "m ", "Female", ""],
            DATES,
        ],
        PRODUCTS: [
            IDS,
            PRODUCT_KEYS,
            [None, "Tent", "Tent ", "Road Stove"],
            [None, -1, 0, 5, 2**31 - 1],
            [None, "M ", "r", "T", " S", "X"],
            DATES,
            DATES,
        ],
        SALES: [
            order_numbers,
            [None, "P9", *PRODUCT_NUMBERS],
            [*IDS, 77, 78],
            *[sales_dates] * 3,
            [*MEASURES, -(2**31)],
            [*MEASURES, -1],
            [*MEASURES, -(2**31)],
        ],
        DEMOGRAPHICS: [
            [*NUMBERS, "NASK4", "NASNASK5", "nasK6", "NAS"],
            [
                None,
                date(1899, 1, 1),
                date(1900, 1, 1),
                date(2025, 1, 1),
                date(2025, 1, 2),
            ],
            [None, "F", " male ", "FEMALE", "x"],
        ],
        LOCATIONS: [
            [*NUMBERS, "K-4", "-K-5-", "K_6", "--"],
            [None, "", " ", "DE", " USA ", "de", "DE\t", "Norway ", "n/a"],
        ],
        CATEGORIES: [
            [None, "AB_CD", "AB_CD", "AB_EF", "AB", "ab_cd"],
            category_values,
            category_values,
            category_values,
        ],
    }


def generate_edge_case_tables(seed: int = 0) -> Rows:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    extract_pools = column_value_pools(DATE_NUMBERS)
    delivery_pools = column_value_pools(DATE_NUMBERS + INVALID_DATES)
    delivery_pools[CUSTOMERS][0] = [*IDS, -5, 77, 77, 99]

    def sample_rows(pools: list[list], count: int) -> list[tuple]:
        rows = [tuple(map(rng.choice, pools)) for _ in range(count)]
        return rows + rows[: count // 5]

    tables = {
        table: sample_rows(extract_pools[table], size) for table, size in SIZES.items()
    }
    for table, delivery_table in DELIVERIES.items():
        tables[delivery_table] = sample_rows(
            [*delivery_pools[table], ARRIVAL_TIMES], SIZES[table] // 2
        )

    tables[EXTRACTS] = [("other.csv", 2, "unknown_table", '"')]
    for table, size in SIZES.items():
        files = {
            "sound": [
                to_csv_record(row, rng)
                for row in sample_rows(extract_pools[table], size)
            ],
            "empty": [],
            "failed": ["", "\r"]
            + [
                to_csv_record(row, rng, corrupt=True)
                for row in sample_rows(extract_pools[table], 40)
            ],
        }
        for file_stem, records in files.items():
            numbered_records = enumerate(['\ufeff"header', *records], start=1)
            tables[EXTRACTS] += [
                (f"{table}/{file_stem}.csv", n, table, text)
                for n, text in numbered_records
            ]
    tables[ERASURE_REQUESTS] = sample_rows([[*IDS, None, 77, 404], ARRIVAL_TIMES], 20)
    return tables


def to_csv_record(row: tuple, rng: random.Random, corrupt: bool = False) -> str:
    """Serialize a row as CSV with random but valid formatting, optionally corrupting one field."""
    fields = []
    for value in row:
        text = "" if value is None else str(value)
        if value is not None and not isinstance(value, str):
            text = rng.choice(["{}", " {} ", '"{}"']).format(text)
        elif value is not None and (
            not text or set(text) & set('",\r\n') or rng.random() < 0.2
        ):
            text = '"' + text.replace('"', '""') + '"'
        fields.append(text)
    if corrupt:
        fields[rng.randrange(len(fields))] = rng.choice(CORRUPT_FIELDS)
    return ",".join(fields) + rng.choice(["", "\r"])


def to_arrow_table(rows: Iterable[tuple], columns: Columns) -> pa.Table:
    """Convert rows to an Arrow table with the given schema."""
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, tables: Rows) -> str:
    """Write every input table as Parquet; tables missing from ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table, columns in INPUTS.items():
        pq.write_table(
            to_arrow_table(tables.get(table, []), columns),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)
