"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from starloom.plain_sql import build_standalone_sql
from starloom.plans.profiling import jobs
from tests.comparing import to_multiset, connect


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir("0.01"), "awkward": awkward_dir, "empty": empty_dir}[
        request.param
    ]


def assert_counts_and_estimates(approx_df, exact):
    """Assert that counts match exactly and distinct counts are within 5% or 2.

    Each row holds two labels, an exact count and a distinct count.
    """
    actual = {row[:3]: row[3] for row in map(tuple, approx_df.collect())}
    assert actual == pytest.approx(
        {row[:3]: row[3] for row in exact.fetchall()}, rel=0.05, abs=2
    )


def test_column_cardinalities(spark, data_dir):
    exact_sql = f"""
        SELECT table_name, column_name, row_count - null_count, distinct_count
        FROM ({build_standalone_sql("profile_columns")})
    """
    approx_df = jobs.approx_column_cardinality(spark, data_dir)
    assert_counts_and_estimates(approx_df, connect(data_dir).sql(exact_sql))
    assert approx_df.filter("approx_distinct > value_count").isEmpty()


def test_active_customers(spark, data_dir):
    exact_sql = f"""
        SELECT product_line, period, count(*), count(DISTINCT sls_cust_id)
        FROM (
            SELECT *, unnest([strftime(sls_order_dt, '%Y-%m'), strftime(sls_order_dt, '%Y'), 'all'])
                AS period
            FROM ({build_standalone_sql("silver_sales")})
            WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
        )
        LEFT JOIN ({build_standalone_sql("dim_products")}) ON product_number = sls_prd_key
        GROUP BY ALL
    """
    approx_df = jobs.approx_active_customers(spark, data_dir)
    assert_counts_and_estimates(approx_df, connect(data_dir).sql(exact_sql))


def test_quantiles(spark, data_dir):
    conn = connect(data_dir)
    sources = {
        "bronze": "FROM crm_sales_details",
        "silver": build_standalone_sql("silver_sales"),
    }
    tables = {layer: conn.sql(sql).to_arrow_table() for layer, sql in sources.items()}
    estimates = jobs.approx_measure_quantiles(spark, data_dir).collect()
    assert len(estimates) == 36
    for layer, column, percent, count, estimate in estimates:
        values = tables[layer][column].drop_null().sort().to_pylist()
        assert count == len(values)
        if not values:
            assert estimate is None
            continue
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = count / 1000 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance
        )


def test_hot_keys(spark, data_dir):
    exact_sql = " UNION ALL ".join(f"""
        SELECT '{column}', {column}::VARCHAR, count(*) AS n, sum(count(*)) OVER () AS total
        FROM crm_sales_details GROUP BY {column} QUALIFY n * 100 >= total
        """ for column in ("sls_cust_id", "sls_prd_key", "sls_ord_num"))
    conn = connect(data_dir)
    assert to_multiset(jobs.approx_hot_keys(spark, data_dir)) == to_multiset(
        conn.sql(exact_sql).fetchall()
    )
