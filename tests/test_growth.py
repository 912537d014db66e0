"""Test broadcast, shuffle and per-task data volumes for large tables. All data is synthetic."""

import re
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, input_file_name, lit

from starloom.operators.baskets import Baskets
from starloom.operators.joins import enrich
from starloom.operators.membership import find_orphans
from starloom.operators.spreading import repartition_by_size
from starloom.operators.statistics import describe_columns, describe_rows
from starloom.plans.layers.build import load_extracts
from starloom.plans.layers.gold import lookup_surrogate_keys
from starloom.plans.layers.silver import clean
from starloom.plans.models.repeat_purchase import score_repeat_purchases
from starloom.plans.models.segments import buying_figures
from starloom.plans.profiling.profiles import unmatched_keys
from starloom.plans.quality.quarantine import read_accepted_lines, load_with_quarantine
from starloom.plans.reports.customers import cohort_retention
from starloom.plans.upkeep.erasure import erase_customers
from starloom.schemas import (
    CUSTOMERS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.session import BROADCAST_BYTES, TASK_ROWS
from starloom.sources.csv_files import read_records
from starloom.sources.layer import Layer
from starloom.sources.tables import LOAD_TIME, TODAY, read_bronze
from starloom.sources.warehouse import Warehouse
from tests.awkward import write_tables
from tests.comparing import to_multiset, max_partition_rows, get_physical_plan
from tests.rows import make_customer, make_sales_line, make_product

NUM_ROWS = 4000


@pytest.fixture(autouse=True)
def low_limits(configure):
    configure({BROADCAST_BYTES: "20000", TASK_ROWS: "500"})


@pytest.fixture
def measured(configure):
    """Prevent automatic broadcast joins based only on Spark's size estimates."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})


@pytest.fixture(scope="module")
def bronze(spark, tmp_path_factory):
    """Create bronze tables with one sales line per customer and an orphan line for customer 0."""
    tables = {
        CUSTOMERS: [make_customer(n, f"K{n}") for n in range(1, NUM_ROWS)],
        PRODUCTS: [make_product(1, "AB-CD-X")],
        SALES: [make_sales_line(f"O{n}", 20240105, n) for n in range(NUM_ROWS)],
    }
    return read_bronze(spark, write_tables(tmp_path_factory.mktemp("growth"), tables))


@pytest.fixture
def silver(bronze):
    return clean(bronze, TODAY)


def measure_exchange_rows(df):
    """Execute the query and return the row counts of its largest shuffle and largest broadcast."""
    execution = df.select("*")._jdf.queryExecution()
    max_rows = defaultdict(int)
    execution.toRdd().count()
    metric_names = {
        "Exchange": "shuffleRecordsWritten",
        "BroadcastExchange": "numOutputRows",
    }
    stack = [execution.executedPlan()]
    while stack:
        name = (node := stack.pop()).nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name in metric_names:
            max_rows[name] = max(
                max_rows[name], node.metrics().apply(metric_names[name]).value()
            )
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return {
        "shuffled": max_rows["Exchange"],
        "broadcast": max_rows["BroadcastExchange"],
    }


@pytest.fixture
def watch_writes(monkeypatch):
    """Return a function that starts recording exchange metrics for Parquet writes to matching paths."""
    original_parquet = DataFrameWriter.parquet

    def start_recording(path_substring):
        write_metrics = []

        def record_and_write(writer, path, **options):
            if path_substring in path:
                write_metrics.append(measure_exchange_rows(writer._df))
            original_parquet(writer, path, **options)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
        return write_metrics

    return start_recording


def test_find_orphans_does_not_broadcast_keys_of_large_wide_table(bronze):
    orphans_df = find_orphans(
        bronze[SALES], "sls_cust_id", bronze[CUSTOMERS].select("cst_id")
    )
    assert measure_exchange_rows(orphans_df)["broadcast"] == orphans_df.count() == 1


def test_repartition_by_size_distributes_skewed_key(spark):
    df = spark.range(20_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    result_df = repartition_by_size(df, "key")
    assert max_partition_rows(result_df) < 5000 and to_multiset(
        result_df
    ) == to_multiset(df)


def test_surrogate_key_lookup_does_not_shuffle_hot_key_rows(spark, measured):
    sales_df = spark.range(30_000).selectExpr(
        "string(if(id % 10 = 0, id div 10, nullif(id % 7, 0))) AS sls_prd_key",
        "if(id % 9 = 0, id div 9, nullif(id % 11, 0) - 2) AS sls_cust_id",
    )
    products_df = spark.range(2003).selectExpr(
        "id product_key", "string(id % 2000) product_number"
    )
    customers_df = spark.range(2003).selectExpr(
        "id customer_key", "id % 2000 customer_id"
    )
    joined_df = lookup_surrogate_keys(sales_df, products_df, customers_df)
    assert measure_exchange_rows(joined_df)["shuffled"] < 10_000
    expected_df = sales_df.join(
        products_df, expr("sls_prd_key = product_number"), "left"
    )
    expected_df = expected_df.join(
        customers_df, expr("sls_cust_id = customer_id"), "left"
    )
    assert to_multiset(joined_df) == to_multiset(expected_df.select(joined_df.columns))


def test_rfm_features_do_not_broadcast_customers(silver):
    rfm_df = buying_figures(silver[SALES], silver[CUSTOMERS], date(2024, 1, 6))
    assert measure_exchange_rows(rfm_df)["broadcast"] == 0
    assert to_multiset(rfm_df) == to_multiset((n, 1, 1, 6) for n in range(1, NUM_ROWS))


def test_enrich_joins_small_wide_table_after_shuffle_join(spark, measured):
    df = spark.range(NUM_ROWS).selectExpr("id % 5 AS few", "id AS many")
    lookups = [
        (
            spark.range(size).selectExpr(
                f"id {key}", *(f"id + {n} {key}_{n}" for n in range(8))
            ),
            key,
        )
        for key, size in {"few": 5, "many": NUM_ROWS}.items()
    ]
    enriched_df = enrich(df, *lookups)
    assert (
        re.findall(r"\w+Join", get_physical_plan(enriched_df))[0] == "BroadcastHashJoin"
    )
    assert (
        enriched_df.filter("few_7 = few + 7 AND many_7 = many + 7").count() == NUM_ROWS
    )


def test_key_profile_does_not_broadcast_large_parent_tables(bronze):
    unmatched_df = unmatched_keys(bronze, TODAY)
    assert measure_exchange_rows(unmatched_df)["broadcast"] <= 1
    assert unmatched_df.collect() == [("profile_sales_customer_ref", "0", 1, True)]


def test_key_profile_checks_null_parent_keys_without_shuffling_by_key(bronze):
    subqueries = get_physical_plan(unmatched_keys(bronze, TODAY)).partition(
        "= Subqueries ="
    )[2]
    assert subqueries and "hashpartitioning(cid" not in subqueries


def test_cohort_retention_does_not_broadcast_customers(silver):
    cohorts_df = cohort_retention(silver[SALES], silver[CUSTOMERS], TODAY)
    assert measure_exchange_rows(cohorts_df)["broadcast"] == 0
    assert cohorts_df.collect() == [
        (date(2024, 1, 1), 0, NUM_ROWS - 1, NUM_ROWS - 1, 1.0)
    ]


def test_repeat_purchase_scoring_does_not_broadcast_customers(silver, watch_writes):
    write_metrics = watch_writes("rows-")
    scores_df = score_repeat_purchases(
        silver[SALES], silver[CUSTOMERS], date(2024, 5, 1)
    )
    assert max(metrics["broadcast"] for metrics in write_metrics) == 0
    assert scores_df.count() == NUM_ROWS - 1


def test_read_after_large_upsert_shuffles_few_unchanged_rows(spark, measured):
    layer = Layer(spark)
    layer.replace("a", spark.range(20_000).withColumn("note", lit("old")))
    with layer.change() as transaction:
        transaction.add_key("a", "id", {})
        transaction.upsert(
            "a", spark.range(0, 20_000, 20).withColumn("note", lit("new"))
        )
    df = layer.read("a")
    assert measure_exchange_rows(df)["shuffled"] < 4000
    assert to_multiset(df) == to_multiset(
        (n, "old" if n % 20 else "new") for n in range(20_000)
    )


def test_quarantine_load_splits_input_file_across_tasks(spark, bronze, silver):
    accepted_df = read_accepted_lines(
        load_with_quarantine(Layer(spark), bronze[SALES], silver)
    )
    file_counts_df = (
        accepted_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    row_counts = dict(file_counts_df.collect()).values()
    assert max(row_counts) < NUM_ROWS / 2 and sum(row_counts) == NUM_ROWS - 1


def test_stored_sales_use_zstd_compression(spark, bronze):
    stored_df = Layer(spark).replace(SALES, bronze[SALES])
    assert all(file.endswith(".zstd.parquet") for file in stored_df.inputFiles())
    assert to_multiset(stored_df) == to_multiset(bronze[SALES])


def test_describe_rows_repartitions_before_aggregating(bronze):
    stats_df = describe_rows(bronze[SALES])
    operators = re.findall(r"\+- (\w+)", get_physical_plan(stats_df))
    assert operators[-2:] == ["Exchange", "Scan"]
    assert stats_df.collect() == [(NUM_ROWS, NUM_ROWS, 0)]


def test_frequent_pairs_repartitions_before_aggregating(spark):
    lines_df = spark.range(12_000).selectExpr("id div 4 AS basket", "id % 4000 AS item")
    pairs_df = Baskets(lines_df).frequent_pairs(3)
    operators = re.findall(r"\+- (HashAggregate|Exchange)", get_physical_plan(pairs_df))
    assert operators[-1] == "Exchange"
    assert pairs_df.groupBy("shared").count().collect() == [(3, 6000)]


def test_describe_columns_reads_one_column_per_scan(bronze):
    stats_df = describe_columns({SALES: bronze[SALES]})
    scans = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(stats_df))
    assert [scan.rpartition(":")[0] for scan in scans] == bronze[SALES].columns


def test_describe_columns_avoids_always_null_grouping_keys(bronze):
    plan = get_physical_plan(describe_columns({SALES: bronze[SALES]}))
    keys = {
        re.sub(r"#\w+", "", key_list)
        for key_list in re.findall(r"Keys \[\d\]: \[(.*)\]", plan)
    }
    assert keys == {"place, text", "place, number", "place"}


@pytest.mark.parametrize("every", [NUM_ROWS, 10], ids=["one", "too many to broadcast"])
def test_multiline_records_do_not_shuffle_entire_input_split(
    spark, tmp_path, watch_writes, every
):
    csv_records = [f"K{n},DE" if n % every else f'K{n},"D\nE"' for n in range(NUM_ROWS)]
    (tmp_path / "sent.csv").write_text("\n".join(["cid,cntry", *csv_records]))
    write_metrics = watch_writes("rows-")
    df = read_records(spark, {LOCATIONS: str(tmp_path)})
    assert (
        max(
            metrics["shuffled"]
            for metrics in [*write_metrics, measure_exchange_rows(df)]
        )
        <= 3 * NUM_ROWS // every
    )
    assert [row.line_text for row in df.orderBy("line_no").collect()] == [
        "cid,cntry",
        *csv_records,
    ]


def test_erasure_does_not_broadcast_remaining_customers(spark, bronze, watch_writes):
    warehouse = Warehouse(spark)
    load_extracts(warehouse, bronze, LOAD_TIME)
    write_metrics = watch_writes("rows-")
    erase_customers(warehouse, spark.range(1, 3))
    assert max(metrics["broadcast"] for metrics in write_metrics) <= 2
    assert warehouse.silver.read(CUSTOMERS).count() == NUM_ROWS - 3
