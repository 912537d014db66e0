"""Test the warehouse CLI end to end, from CSV ingestion to SQL queries. All rows are synthetic."""

import re
from datetime import datetime
from itertools import count

import pytest

from starloom.catalog import JOBS
from starloom.cli import main
from starloom.schemas import CUSTOMERS, DELIVERIES, INPUTS, PRODUCTS, SALES
from tests.comparing import to_multiset, create_df

CSV_CONTENTS = {
    CUSTOMERS: "1,K1, Ann ,Lee,S,F,2020-01-01",
    PRODUCTS: "1,AB-CD-X,Tent,4,M ,2020-01-01,",
    SALES: "O1,X,1,20240105,20240106,20240107,,2,10",
}
CORRECTED_SALES_LINE = (
    "O1",
    "X",
    1,
    20240105,
    20240106,
    20240107,
    30,
    3,
    10,
    datetime(2024, 11, 1),
)
REVENUE_QUERY = """
    SELECT first_name, sum(sales_amount) AS revenue
    FROM gold.fact_sales JOIN gold.dim_customers USING (customer_key) GROUP BY ALL
"""


@pytest.fixture
def starloom(spark, tmp_path):
    """Provide a function that runs a CLI command on the test warehouse and returns its output, if any."""
    run_ids = count()

    def run_command(*args, code=0):
        output_path = tmp_path / f"result-{next(run_ids)}"
        options = [
            "--warehouse",
            str(tmp_path / "my warehouse"),
            "--output",
            str(output_path),
        ]
        assert main([*map(str, args), *options, "--now", "2025-01-01"]) == code
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run_command


@pytest.fixture
def extract(tmp_path):
    """Provide a function that writes a single-record CSV file and returns its `table=path` argument."""
    file_ids = count()

    def write_extract(table, record):
        path = tmp_path / f"extract-{next(file_ids)}.csv"
        path.write_text(f"header\r\n{record}\r\n")
        return f"{table}={path}"

    return write_extract


@pytest.fixture
def delivery(spark, tmp_path):
    delivery_dir = str(tmp_path / "delivery")
    create_df(spark, [CORRECTED_SALES_LINE], INPUTS[DELIVERIES[SALES]]).write.parquet(
        delivery_dir
    )
    return delivery_dir


def test_end_to_end_build_query_and_correction(
    starloom, extract, delivery, capsys, caplog
):
    report = starloom("build", *(extract(*item) for item in CSV_CONTENTS.items()))
    assert to_multiset(report.select("status", "rows_loaded")) == {("loaded", 1): 3}
    assert starloom("sql", REVENUE_QUERY).collect() == [("Ann", 20)]
    assert starloom("check", "dq_category_ref").collect() == [("AB_CD",)]
    starloom("check", "--require", "dq_sales_key", "dq_category_ref", code=1)
    assert {row.unlinked_rows for row in starloom("check-star").collect()} == {0}
    assert starloom("lineage").first().sales_line_no == 2

    starloom("merge", f"{SALES}={delivery}")
    assert "stale" not in caplog.text
    assert (
        starloom("sql", REVENUE_QUERY).collect() == [("Ann", 20)]
        and "stale" in caplog.text
    )
    assert starloom("freshness").filter("stale").collect() == [
        ("fact_sales", True, 1, 1)
    ]
    starloom("status")
    assert re.findall(r"(\w+) .* stale", capsys.readouterr().out) == ["fact_sales"]
    starloom("publish")
    starloom("status")
    assert "stale" not in capsys.readouterr().out
    assert starloom("sql", REVENUE_QUERY).collect() == [("Ann", 30)]
    assert starloom("report", "top_products").first().sales_amount == 30
    assert starloom("sql", f"SELECT sls_quantity FROM silver.{SALES}").collect() == [
        (3,)
    ]

    for _ in range(2):
        starloom("stream", "quality", delivery)
    assert starloom("sql", "SELECT line_count FROM audit.hourly_faults").collect() == [
        (1,)
    ]

    starloom("load", extract(SALES, "O1,X,1,20240230,,,,,"))
    starloom("refresh", code=1)
    starloom("publish", "--renumber")
    assert starloom("sql", REVENUE_QUERY).collect() == [("Ann", 30)]


def test_merged_table_supports_streaming_appends_and_compaction(
    starloom, extract, delivery, capsys
):
    starloom("load", extract(SALES, CSV_CONTENTS[SALES]))
    starloom("merge", f"{SALES}={delivery}")
    starloom("stream", "sales", delivery)
    starloom("compact", "silver", SALES)
    assert starloom("sql", f"SELECT sls_quantity FROM silver.{SALES}").collect() == [
        (3,),
        (3,),
    ]
    starloom("status")
    assert re.search(rf"silver: .*\n +{SALES} +1 folders", capsys.readouterr().out)
    starloom("status", "--unused")
    assert f"silver/{SALES}/000001-" in capsys.readouterr().out


def test_delivery_passes_quality_gate_and_customer_is_erased(
    starloom, extract, delivery, spark, tmp_path
):
    starloom("build", *(extract(*item) for item in CSV_CONTENTS.items()))
    assert to_multiset(starloom("offer", f"{SALES}={delivery}")[["status"]]) == {
        ("published",): 34
    }
    create_df(spark, [(1,)], "cst_id bigint").write.parquet(str(tmp_path / "requests"))
    starloom("erase", tmp_path / "requests")
    starloom("publish")
    totals_query = "SELECT count(customer_key), sum(sales_amount) FROM gold.fact_sales"
    assert starloom("sql", totals_query).collect() == [(0, 30)]


def test_blocked_delivery_can_be_retried(starloom, extract, delivery, capsys):
    starloom("build", extract(PRODUCTS, CSV_CONTENTS[PRODUCTS]))
    starloom("offer", f"{SALES}={delivery}", "--delivery", "monday", code=1)
    starloom("retry", code=1)
    assert f"{SALES} monday: held by dq_sales_customer_ref" in capsys.readouterr().out
    starloom("retry", "--blocking", "dq_sales_product_ref")
    assert f"{SALES} monday: published" in capsys.readouterr().out
    assert starloom("sql", f"SELECT sls_quantity FROM silver.{SALES}").collect() == [
        (3,)
    ]


def test_profile_accepts_key_file_and_date_bounds(starloom, awkward_dir, tmp_path):
    (tmp_path / "keys.txt").write_text("AB-EF-P1\n")
    options = "--product-keys", tmp_path / "keys.txt", "--order-dates", 0, 99999999
    rows = starloom("run", "delivery_profile", awkward_dir, *options).collect()
    assert {row.prd_key for row in rows} == {"AB-EF-P1", None}
    assert {row.sls_order_dt for row in rows} == {None, -1, -2024011, 202401011}


def test_refresh_before_load_reports_missing_table(starloom, capsys):
    starloom("refresh", code=1)
    assert "bronze has no table" in capsys.readouterr().err


def test_rejects_include_line_number_and_reason(starloom, extract):
    rejected_df = starloom("rejects", extract(SALES, "O1,X"))
    assert rejected_df.select("line_no", "reason").collect() == [(2, "field_count")]


def test_named_job_receives_applicable_options(starloom, awkward_dir):
    result_df = starloom("run", "silver_categories", awkward_dir)
    assert to_multiset(
        starloom("sql", "FROM silver.erp_px_cat_g1v2 SELECT *")
    ) == to_multiset(result_df)


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
