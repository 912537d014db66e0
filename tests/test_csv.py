"""Test CSV parsing, validation and loading. All records, including the corrupt ones, are synthetic."""

import random
from itertools import groupby

import pytest

from starloom.plans.layers.bronze import (
    validate_records,
    load_bronze,
    parse_records,
    get_rejected_records,
    reload_from_files,
    read_stored_bronze,
)
from starloom.schemas import BRONZE, CATEGORIES, EXTRACTS, INPUTS, LOCATIONS, PRODUCTS
from starloom.sources.csv_files import read_records, write_csv
from starloom.sources.layer import Layer
from tests.comparing import to_multiset, create_df


def make_extract_records(spark, table, texts):
    rows = [
        ("a.csv", line_no, table, text) for line_no, text in enumerate(texts, start=2)
    ]
    return create_df(spark, rows, INPUTS[EXTRACTS])


@pytest.fixture
def tiny_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "97",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


def test_validation_reports_first_error_per_record(spark):
    expected = {
        "1,k,n,2,M,2024-02-29,\r": None,
        '" +1 ",,"",-2147483648,,"2024-01-31", 0001-01-01 ': None,
        "9223372036854775807," + "😀" * 50 + ',"' + '""' * 50 + '",,,,': None,
        '1,"k,n,x,M,,': "open_quote",
        "": "field_count",
        "x,k,n,2,M,,,": "field_count",
        "9223372036854775808,,,,,,": "bad_integer",
        "1,,,2147483648,,bad,": "bad_integer",
        '"",,,,,,': "bad_integer",
        "1.0,,,,,,": "bad_integer",
        "١,,,,,,": "bad_integer",
        '"1\n",,,,,,': "bad_integer",
        f"1,{'x' * 51},,,,2023-02-29,": "bad_date",
        "1,,,,,2023-2-01,": "bad_date",
        "1,,,,,,2023-01-01\r\r": "bad_date",
        f"1,{'x' * 50} ,,,,,": "too_long",
        '1,"' + 'x,""' * 50_000 + '",,,,,': "too_long",
    }
    validated_df = validate_records(make_extract_records(spark, PRODUCTS, expected))
    assert dict(validated_df.select("line_text", "reason").collect()) == expected


def test_parsing_unquotes_fields_and_preserves_content(spark):
    expected = {
        ',""\r': (None, ""),
        " a\t,NULL": (" a\t", "NULL"),
        '"a,""b""\n\\","\r"': ('a,"b"\n\\', "\r"),
        'a"b,c"d,""""': ("ab,cd", '"'),
    }
    parsed_df = parse_records(
        make_extract_records(spark, LOCATIONS, expected), LOCATIONS
    )
    assert to_multiset(parsed_df.select("cid", "cntry")) == to_multiset(
        expected.values()
    )


def test_files_round_trip_regardless_of_split_boundaries(spark, tmp_path, tiny_splits):
    rng = random.Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices('a ,"\\\r\n\n#é', k=n % 12)) for n in range(90)),
    ]
    rows = [tuple(rng.choices(texts, k=4)) for _ in range(60)] + [
        (None,) * 4,
        ("\n" * 50,) * 4,
    ]
    write_csv(
        create_df(spark, rows, BRONZE[CATEGORIES]).coalesce(2), str(tmp_path / "export")
    )
    layer = Layer(spark)
    reload_from_files(layer, {CATEGORIES: str(tmp_path / "export")})
    assert to_multiset(read_stored_bronze(layer.current())[CATEGORIES]) == to_multiset(
        rows
    )


def test_records_are_numbered_by_their_first_line(spark, tmp_path):
    path = tmp_path / "sent.csv"
    path.write_bytes('﻿id,"land\r\nA,"x\r\ny"\r\n\r\nB,z'.encode())
    records = read_records(spark, {LOCATIONS: str(path)}).filter("line_no > 1")
    assert dict(records.select("line_no", "line_text").collect()) == {
        2: 'A,"x\r\ny"\r',
        4: "\r",
        5: "B,z",
    }


def test_complete_records_are_validated_on_read(
    spark, tmp_path, tiny_splits, either_size
):
    (tmp_path / "places.csv").write_text(
        'id,"land\nA,"x\nB,y\n"\nC\nD,"' + "E,z\n" * 90 + '"\nF,"'
    )
    (tmp_path / "products.csv").write_text("header\n1,k,n,2,M,,\nx,k,n,2,M,,\n")
    (tmp_path / "categories.csv").write_text("")
    files = {
        LOCATIONS: "places.csv",
        PRODUCTS: "products.csv",
        CATEGORIES: "categories.csv",
    }
    records = read_records(
        spark, {table: str(tmp_path / name) for table, name in files.items()}
    )
    expected = [
        (LOCATIONS, 1, None),
        (LOCATIONS, 2, None),
        (LOCATIONS, 5, "field_count"),
        (LOCATIONS, 6, "too_long"),
        (LOCATIONS, 97, "open_quote"),
        (PRODUCTS, 1, None),
        (PRODUCTS, 2, None),
        (PRODUCTS, 3, "bad_integer"),
    ]
    assert to_multiset(
        records.select("target_table", "line_no", "reason")
    ) == to_multiset(expected)


def test_files_with_same_name_are_distinguished_by_path(spark, tmp_path):
    for subdir in ("north", "south"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "sent.csv").write_text("cid,cntry\nA,DE\n")

    def get_file_names(path):
        records = read_records(spark, {LOCATIONS: str(tmp_path / path)}).filter(
            "line_no = 2"
        )
        return sorted(row.file_name for row in records.collect())

    assert get_file_names("north") == ["sent.csv"]
    assert get_file_names("*/sent.csv") == [
        f"file:{tmp_path}/{d}/sent.csv" for d in ("north", "south")
    ]


def test_oversized_record_keeps_full_text_and_is_counted_once(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "50k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    multiline_fields = {
        n: '"' + '1,""k"",,,,,\n' * n + '"' for n in (400, 451, 452, 500, 1500, 100_000)
    }
    expected = {
        f"1,k,{field},,,,\r": "too_long" for field in multiline_fields.values()
    } | {
        f"1,{multiline_fields[1500]},{multiline_fields[1500]},,,": "field_count",
        f"1,{multiline_fields[1500]},n,x,{multiline_fields[1500]},,": "bad_integer",
        f"1,{multiline_fields[1500]},n,2,M,,{multiline_fields[500]}": "bad_date",
        "2,k,n,2,M,,": None,
        '3,"k' + "\n4,k,n,2,M,," * 5000: "open_quote",
    }
    path = tmp_path / "sent.csv"
    path.write_text("\n".join(["header", *expected]), newline="")
    records = read_records(spark, {PRODUCTS: str(path)})

    chunks = validate_records(records).orderBy("line_no", "piece").collect()
    assert max(chunk.line_text.count("\n") for chunk in chunks) < 500
    chunks_by_record = groupby(chunks, lambda chunk: (chunk.line_no, chunk.reason))
    assert {
        "\n".join(c.line_text for c in group): key[1] for key, group in chunks_by_record
    } == expected
    assert get_rejected_records(records).count() == len(expected) - 1
    assert get_rejected_records(records, all_pieces=True).count() == len(chunks) - 1
    [report] = load_bronze(Layer(spark), records, [PRODUCTS]).collect()
    assert (report.records, report.bad_records) == (len(expected), len(expected) - 1)


def test_bad_record_fails_file_on_load_and_table_on_reload(spark, tmp_path):
    (tmp_path / "good.csv").write_text("cid,cntry\nA,DE\nA,DE\n")
    (tmp_path / "bad.csv").write_text("cid,cntry\nB,DE\nC\n")
    (tmp_path / "header.csv").write_text("cid,cntry\n")
    layer = Layer(spark)
    paths = {LOCATIONS: str(tmp_path)}
    report_columns = ["records", "bad_records", "status", "rows_loaded"]

    report = load_bronze(layer, read_records(spark, paths), [LOCATIONS])
    expected = [(2, 0, "loaded", 2), (2, 1, "failed", 0), (0, 0, "loaded", 0)]
    assert to_multiset(report.select(report_columns)) == to_multiset(expected)
    assert to_multiset(layer.read(LOCATIONS).select("line_no", "cid")) == to_multiset(
        [(2, "A"), (3, "A")]
    )

    report = reload_from_files(layer, paths)
    assert to_multiset(report.select("status", "rows_loaded")) == {("failed", 0): 3}
    assert layer.read(LOCATIONS).isEmpty()
