"""Test lookups and orphan detection against native Spark joins, and check skew handling."""

import pytest
from pyspark.sql.functions import col, expr, repeat

from starloom.operators.joins import enrich, lookup
from starloom.operators.membership import not_in, find_orphans
from starloom.operators.sizing import fits_broadcast
from starloom.session import BROADCAST_BYTES
from starloom.sources.scratch import materialize
from tests.comparing import (
    to_multiset,
    create_df,
    max_partition_rows,
    get_physical_plan,
)


def make_keyed_df(spark, num_rows, key_expr, value_col):
    return spark.range(num_rows, numPartitions=16).selectExpr(
        f"{key_expr} AS key", f"id % 50 AS {value_col}"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("further", [None, "x < y"])
def test_lookup_matches_native_join(spark, either_size, how, further):
    # Hot keys: 0 and null on the left, 1 on the right, 2 on both sides; -1 is hot and unmatched.
    left_df = make_keyed_df(spark, 2000, "array(0, NULL, 2, -1, id div 5)[id % 5]", "x")
    right_df = make_keyed_df(spark, 1200, "array(1, NULL, 2, id div 4)[id % 4]", "y")
    extra_condition = expr(further) if further else None
    expected_df = left_df.join(
        right_df.toDF("other", "y"), expr(f"key = other AND {further or 'true'}"), how
    )

    def count_row_occurrences(df):
        return to_multiset(df.groupBy(*df.columns).count())

    joined_df = lookup(left_df, right_df, ["key"], how, extra_condition)
    assert joined_df.columns == expected_df.drop("other").columns
    assert count_row_occurrences(joined_df) == count_row_occurrences(
        expected_df.drop("other")
    )


@pytest.mark.parametrize("width", [1, 8], ids=["loose", "packed"])
def test_enrich_matches_native_left_joins(spark, either_size, width):
    df = make_keyed_df(spark, 300, "nullif(id % 9, 0)", "x")
    lookups = {
        key: spark.range(12).selectExpr(
            f"id % 7 AS {key}", *(f"nullif(id, {n}) AS {key}_{n}" for n in range(width))
        )
        for key in df.columns
    }
    enriched_df = enrich(df, *((lookup_df, key) for key, lookup_df in lookups.items()))
    expected_df = df.join(lookups["key"], "key", "left").join(lookups["x"], "x", "left")
    assert enriched_df.columns == [*df.columns, *expected_df.columns[2:]]
    assert to_multiset(enriched_df) == to_multiset(
        expected_df.select(enriched_df.columns)
    )


@pytest.mark.parametrize("hot_side", ["rows", "null rows", "table"])
def test_lookup_distributes_skewed_key_across_partitions(spark, as_if_large, hot_side):
    num_rows = 60_000
    skewed_key = f"if(id % 2 = 0, {'NULL' if hot_side == 'null rows' else 0}, id)"
    left_df = make_keyed_df(
        spark, num_rows, "id" if hot_side == "table" else skewed_key, "x"
    )
    right_df = make_keyed_df(
        spark, num_rows, skewed_key if hot_side == "table" else "id", "y"
    )
    assert max_partition_rows(lookup(left_df, right_df, ["key"])) < num_rows / 3


def test_lookup_handles_skew_on_both_sides_with_single_input_partition(
    spark, as_if_large
):
    left_df = materialize(
        spark.range(2000, numPartitions=1).selectExpr("0 AS key", "id AS x")
    )
    right_df = left_df.toDF("key", "y")
    assert max_partition_rows(lookup(left_df, right_df, ["key"])) < 2000**2 / 3


def test_lookup_broadcasts_only_when_measured_size_is_within_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1", BROADCAST_BYTES: "50000"})
    left_df = make_keyed_df(spark, 1000, "id", "x")
    narrow_df = make_keyed_df(spark, 1000, "id", "y")
    wide_df = narrow_df.withColumn("text", repeat(col("y").cast("string"), 100))
    assert fits_broadcast(narrow_df) and not fits_broadcast(wide_df)
    assert "BroadcastHashJoin" in get_physical_plan(lookup(left_df, narrow_df, ["key"]))
    assert "Broadcast" not in get_physical_plan(lookup(left_df, wide_df, ["key"]))


@pytest.mark.parametrize(
    ("parent_keys", "unmatched", "certainly_absent"),
    [
        ([1, 1], [2, 2, None], [2, 2]),
        ([1, None], [2, 2, None], []),
        ([], [1, 2, 2, None], [1, 2, 2, None]),
    ],
)
def test_orphans_and_not_in(
    spark, either_size, parent_keys, unmatched, certainly_absent
):
    child_df = create_df(spark, zip([1, 2, 2, None]), "key int")
    parent_df = create_df(spark, zip(parent_keys), "id int")
    assert to_multiset(find_orphans(child_df, "key", parent_df)) == to_multiset(
        zip(unmatched)
    )
    assert to_multiset(not_in(child_df, "key", parent_df)) == to_multiset(
        zip(certainly_absent)
    )
