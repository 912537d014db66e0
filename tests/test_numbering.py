"""Test distributed row numbering against the equivalent single-task window functions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, row_number, spark_partition_id

from starloom.functions.ordering import ascending
from starloom.operators.numbering import (
    number_rows,
    number_within,
    rank_descending,
    running_total,
    sort_evenly,
)
from tests.comparing import to_multiset, max_partition_rows, get_physical_plan

NUM_ROWS = 6000


@pytest.fixture
def rows(spark):
    """Create a skewed DataFrame where half the rows are identical and have a null group key."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "if(id % 2 = 0, NULL, string(id % 7)) AS grp",
        "if(id % 2 = 0, 5, nullif(id % 101, 0)) AS value",
    )


def test_rows_are_numbered_consecutively_in_sort_order(either_size, rows):
    sort_cols = ascending("value", "grp")
    numbered_df = number_rows(rows, sort_cols, "n", first=10)
    assert numbered_df.dtypes[0] == ("n", "bigint")
    assert to_multiset(numbered_df) == to_multiset(
        rows.select(row_number().over(Window.orderBy(*sort_cols)) + 9, "*")
    )
    assert "Exchange" not in get_physical_plan(numbered_df)


def test_duplicate_rows_are_sorted_across_multiple_tasks(spark, as_if_large, rows):
    files = number_rows(rows, ascending("value", "grp"), "n").inputFiles()
    assert max(spark.read.parquet(file).count() for file in files) < NUM_ROWS / 3


def test_sort_evenly_orders_rows_and_splits_ties_across_partitions(as_if_large, rows):
    sorted_df = sort_evenly(rows, ascending("value")).withColumn(
        "task", spark_partition_id()
    )
    _, values, partition_ids = zip(*sorted_df.collect())
    assert list(values) == sorted(values, key=lambda value: (value is None, value))
    assert max(Counter(partition_ids).values()) < NUM_ROWS / 3


def test_number_within_matches_window_row_number(either_size, rows):
    sort_cols = ascending("value")
    expected_df = rows.withColumn(
        "n", row_number().over(Window.partitionBy("grp").orderBy(*sort_cols))
    )
    assert to_multiset(number_within(rows, ["grp"], sort_cols, "n")) == to_multiset(
        expected_df
    )


def test_skewed_group_is_numbered_across_multiple_tasks(configure, as_if_large, rows):
    configure({"spark.sql.shuffle.partitions": "24"})
    numbered_df = number_within(rows, ["grp"], ascending("value"), "n")
    assert max_partition_rows(numbered_df.filter("n > 0")) < NUM_ROWS / 3


def test_running_totals_carry_across_partitions(spark, either_size):
    df = spark.range(500).selectExpr("id % 3 = 0 AS grp", "id", "id % 11 - 5 AS step")
    expected_df = df.withColumn(
        "sum", F.sum("step").over(Window.partitionBy("grp").orderBy("id"))
    )
    assert to_multiset(
        running_total(df, ["grp"], [col("id")], col("step"), "sum")
    ) == to_multiset(expected_df)


def test_ties_share_a_rank(either_size, rows):
    non_null_df = rows.dropna(subset=["value"])
    expected_df = non_null_df.withColumn(
        "rank", rank().over(Window.orderBy(desc("value")))
    )
    assert to_multiset(rank_descending(non_null_df, "value", "rank")) == to_multiset(
        expected_df
    )
