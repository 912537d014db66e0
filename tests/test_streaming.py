"""Test exactly-once stream processing under out-of-order arrival and failures."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starloom.plain_sql import build_standalone_sql
from starloom.plans.layers.silver import first_invalid_sales_date
from starloom.schemas import BRONZE, CUSTOMERS, DELIVERIES, INPUTS, LOADED_AT, SALES
from starloom.sources.deliveries import split_by_arrival_time
from starloom.sources.layer import Layer
from starloom.sources.tables import LOAD_TIME, read_table
from starloom.sources.warehouse import Warehouse
from starloom.streaming import jobs, loads, runner
from starloom.streaming.loads import CURRENT_CUSTOMERS, DAILY_SALES, MISDATED_SALES
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql, to_multiset, connect, create_df

clean_sales_once = partial(loads.clean_sales_once, load_time=LOAD_TIME)
total_daily_sales = partial(loads.total_daily_sales, load_time=LOAD_TIME)


def make_out_of_order_batches(spark, table, num_batches):
    rows = generate_edge_case_tables()[DELIVERIES[table]]
    schema = INPUTS[DELIVERIES[table]]
    return [
        create_df(spark, rows[n::num_batches], schema).coalesce(1)
        for n in range(num_batches)
    ]


def test_arrival_batches_contain_each_row_once_in_order(spark, sample_dir):
    deliveries_df = read_table(spark, sample_dir("0.001"), DELIVERIES[SALES])
    batches = [batch.collect() for batch in split_by_arrival_time(deliveries_df, 3)]
    assert to_multiset(sum(batches, [])) == to_multiset(deliveries_df)
    arrival_times = [sorted(row.received_at for row in batch) for batch in batches]
    assert all(arrival_times) and sum(arrival_times, []) == sorted(
        sum(arrival_times, [])
    )


@pytest.mark.parametrize(
    ("load", "table", "output", "statement"),
    [
        (
            loads.track_latest_customers,
            CUSTOMERS,
            CURRENT_CUSTOMERS,
            "stream_latest_customers",
        ),
        (total_daily_sales, SALES, DAILY_SALES, "stream_daily_sales"),
    ],
)
def test_output_is_independent_of_arrival_order(
    spark, awkward_dir, load, table, output, statement
):
    layer = Layer(spark)
    runner.replay(
        make_out_of_order_batches(spark, table, 4), partial(load, layer=layer)
    )
    assert [
        n for key, n in layer.current().notes.items() if key.endswith(".batch")
    ] == [3]
    assert_matches_sql(
        layer.read(output), connect(awkward_dir), build_standalone_sql(statement)
    )


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_retried_batch_is_stored_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, published
):
    layer, commit = Layer(spark), runner.commit_batch

    def fail_on_second_batch(*args):
        should_fail = args[-1] == 1
        if published or not should_fail:
            commit(*args)
        if should_fail:
            raise ConnectionError

    for batch_df in make_out_of_order_batches(spark, SALES, 3):
        batch_df.write.mode("append").parquet(str(tmp_path))
    stream = runner.read_landing_stream(
        spark, str(tmp_path), INPUTS[DELIVERIES[SALES]], max_files=1
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(runner, "commit_batch", fail_on_second_batch)
        clean_sales_once(stream, layer)
    clean_sales_once(stream, layer)

    stored_df = layer.read(SALES).drop(LOADED_AT)
    assert_matches_sql(
        stored_df, connect(awkward_dir), build_standalone_sql("stream_silver_sales")
    )
    source_df = (
        read_table(spark, awkward_dir, DELIVERIES[SALES])
        .select(*BRONZE[SALES])
        .distinct()
    )
    invalid_dates_df = source_df.filter(first_invalid_sales_date().isNotNull())
    assert to_multiset(layer.read(MISDATED_SALES)) == to_multiset(invalid_dates_df)


def test_state_store_defaults_to_rocksdb(spark, awkward_dir, tmp_path):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    assert spark.conf.get(config_key, None) is None
    jobs.stream_latest_customers(spark, awkward_dir, str(tmp_path))
    assert list(tmp_path.rglob("*.changelog")) and not list(tmp_path.rglob("*.delta"))
    assert spark.conf.get(config_key, None) is None


def test_streaming_job_writes_to_given_warehouse_idempotently(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        jobs.stream_daily_sales(spark, awkward_dir, str(tmp_path))
    stored_df = Warehouse(spark, str(tmp_path)).marts.read(DAILY_SALES)
    assert_matches_sql(
        stored_df, connect(awkward_dir), build_standalone_sql("stream_daily_sales")
    )
