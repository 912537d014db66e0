"""Test deduplication, validity intervals and as-of joins against plain windows and brute force."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import date_sub, lag, lead

from starloom.functions.ordering import ascending, prefer_latest_date, prefer_smallest
from starloom.operators.versions import (
    deduplicate_by_key,
    join_as_of,
    with_previous_end,
    with_validity_end,
)
from tests.comparing import to_multiset, create_df, max_partition_rows

JANUARY = date(2020, 1, 1)
MARCH = date(2020, 3, 1)


@pytest.fixture
def crowded(spark):
    """Return skewed versions: half have a null key, with few distinct dates and many duplicates."""
    return spark.range(12_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, NULL, id % 401) AS key",
        "date_add(DATE '2020-01-01', int(nullif(id % 13, 0))) AS start",
        "date_add(DATE '2020-01-05', int(nullif(id % 3, 0))) AS stop",
    )


@pytest.mark.parametrize(("null_wins", "winner"), [(True, "undated"), (False, "a")])
def test_deduplicate_keeps_latest_row_and_breaks_ties_by_smallest_value(
    spark, null_wins, winner
):
    rows = [(1, JANUARY, ""), (1, MARCH, None), (1, MARCH, "a"), (1, None, "undated")]
    versions = create_df(spark, rows * 2, "id int, day date, name string")
    ordering = prefer_latest_date("day", null_wins) + prefer_smallest("name")
    deduplicated_df = deduplicate_by_key(versions, ["id"], ordering)
    assert [row.name for row in deduplicated_df.collect()] == [winner]


def test_validity_ends_day_before_next_version_starts(spark):
    expected = [
        ("apart", JANUARY, 1, date(2020, 2, 29)),
        ("apart", MARCH, 2, None),
        ("undated", JANUARY, 1, None),
        ("undated", None, 2, None),
        ("tied", JANUARY, 1, date(2019, 12, 31)),
        ("tied", JANUARY, 2, None),
    ]
    versions = create_df(
        spark, [row[:3] for row in expected], "key string, start date, id int"
    )
    assert to_multiset(
        with_validity_end(versions, ["key"], "start", ["id"], "end")
    ) == to_multiset(expected)


def test_validity_end_and_previous_end_match_window_lead_and_lag(crowded):
    window = Window.partitionBy("key").orderBy(*ascending("start", "stop"))
    validity_df = with_validity_end(crowded, ["key"], "start", ["stop"], "end")
    assert to_multiset(validity_df) == to_multiset(
        crowded.withColumn("end", date_sub(lead("start").over(window), 1))
    )
    previous_end_df = with_previous_end(crowded, ["key"], "start", "stop", "before")
    assert to_multiset(previous_end_df) == to_multiset(
        crowded.withColumn("before", lag("stop").over(window))
    )


def test_validity_end_distributes_skewed_key_across_partitions(as_if_large, crowded):
    validity_df = with_validity_end(crowded, ["key"], "start", ["stop"], "end")
    assert (
        max_partition_rows(validity_df.filter("end IS NULL OR year(end) > 2000"))
        < 12_000 / 3
    )


@pytest.mark.parametrize("short_history", [100, 4, 0])
def test_as_of_join_matches_brute_force(spark, either_size, short_history):
    rng = random.Random(2)
    days = [None, *(JANUARY + timedelta(n) for n in range(15))]
    keys = [None, 1, 2, 3]
    versions = [(rng.choice(keys), *rng.choices(days, k=2), n % 20) for n in range(40)]
    rows = [(key, day) for key in [*keys, 4] for day in days] * 2

    def find_expected_tag(key, day):
        candidates = [
            (-start.toordinal(), tag)
            for version_key, start, end, tag in versions
            if key
            and day
            and start
            and version_key == key
            and start <= day <= (end or day)
        ]
        return min(candidates)[1] if candidates else None

    joined_df = join_as_of(
        create_df(spark, rows, "key int, day date"),
        create_df(spark, versions, "key int, start date, end date, tag int"),
        "key",
        "day",
        ("start", "end"),
        prefer_smallest("tag"),
        short_history,
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, find_expected_tag(*row)) for row in rows
    )
