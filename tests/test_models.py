"""Test model accuracy on held-out data and check for data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starloom.plain_sql import build_standalone_sql
from starloom.plans.layers.silver import read_silver
from starloom.plans.models import jobs
from starloom.plans.models.demand import forecast_demand
from starloom.plans.models.product_lines import predict_lines
from starloom.plans.models.repeat_purchase import score_repeat_purchases
from starloom.plans.models.segments import RFM_FEATURES, with_segment
from starloom.schemas import CUSTOMERS, SALES
from tests.comparing import assert_matches_sql, connect, create_df

PRODUCT_SCHEMA = (
    "product_key bigint, product_number string, product_name string, "
    "category_id string, cost int, product_line string"
)


@pytest.mark.parametrize(
    ("job", "learned", "statement"),
    [
        (jobs.customer_segments, "segment", "buying_figures"),
        (jobs.repeat_purchase_scores, "score", "repeat_purchases"),
        (jobs.demand_forecast, "forecast_quantity", "actual_demand"),
    ],
)
def test_non_prediction_columns_match_sql(spark, awkward_dir, job, learned, statement):
    result_df = job(spark, awkward_dir).drop(learned)
    assert_matches_sql(result_df, connect(awkward_dir), build_standalone_sql(statement))


def test_product_line_imputation_beats_majority_class_baseline(spark, sample_dir):
    products = jobs.product_line_imputation(spark, sample_dir("0.01")).toPandas()
    labeled = products[products.product_line != "n/a"]
    baseline_accuracy = labeled.product_line.value_counts(normalize=True).max()
    assert (
        labeled.predicted_line == labeled.product_line
    ).mean() >= baseline_accuracy + 0.15
    assert (labeled.filled_line == labeled.product_line).all()
    assert products.filled_line.isin(labeled.product_line).all()


def test_labels_do_not_leak_within_product_number(spark):
    def predict(*rows):
        products = [
            (key, row[0], row[1], None, None, row[2]) for key, row in enumerate(rows)
        ]
        predictions_df = predict_lines(
            create_df(spark, products, PRODUCT_SCHEMA)
        ).orderBy("product_key")
        return [row.predicted_line for row in predictions_df.collect()]

    duplicates = [(None, "Peak", "Mountain")] * 2
    assert predict(*duplicates, ("B", None, "n/a")) == [None, None, "Mountain"]
    assert predict(*duplicates, ("B", "Lane", "Road")) == ["Road", "Road", "Mountain"]


@pytest.mark.parametrize("scale", ["0.001", "0.01"])
def test_segments_are_compact(spark, sample_dir, scale):
    customers = jobs.customer_segments(spark, sample_dir(scale)).toPandas()
    log_rfm = np.log1p(customers[RFM_FEATURES].to_numpy(float))
    points = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    segments = customers.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_centroid == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_identical_customers_share_one_segment(spark):
    rfm_df = spark.range(3).select("id", *(lit(7).alias(name) for name in RFM_FEATURES))
    assert {row.segment for row in with_segment(rfm_df).collect()} == {0}


def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(spark, sample_dir):
    scored = jobs.repeat_purchase_scores(spark, sample_dir("0.01")).toPandas()
    positives = scored.ordered_again.sum()
    negatives = (~scored.ordered_again).sum()
    u_statistic = (
        scored.score.rank()[scored.ordered_again].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.78
    assert abs(scored.score.mean() - scored.ordered_again.mean()) <= 0.15
    assert scored.score.between(0, 1).all()


def test_sales_on_or_after_cutoff_do_not_affect_scores(spark, sample_dir):
    silver = read_silver(spark, sample_dir("0.001"))
    cutoff = date(2024, 5, 1)
    scores_with_future, scores_without_future = (
        dict(
            score_repeat_purchases(sales_df, silver[CUSTOMERS], cutoff)[
                "customer_id", "score"
            ].collect()
        )
        for sales_df in (
            silver[SALES],
            silver[SALES].where(col("sls_order_dt") < cutoff),
        )
    )
    assert scores_with_future == pytest.approx(scores_without_future, abs=1e-9)


def test_forecast_beats_naive_last_month_baseline(spark, sample_dir):
    forecasts = jobs.demand_forecast(spark, sample_dir("0.1")).toPandas()
    forecast_error, baseline_error = (
        (forecasts[prediction_col] - forecasts.actual_quantity).abs().sum()
        for prediction_col in ("forecast_quantity", "baseline_quantity")
    )
    assert forecast_error <= 0.8 * baseline_error


def test_forecast_learns_seasonality_from_history_only(spark):
    origin = date(2024, 8, 1)
    months = [
        date(year, month, 9) for year in (2022, 2023, 2024) for month in range(1, 13)
    ]
    # Quantity is the month number, doubling yearly; dummy values from the origin on expose leakage.
    sales = [
        ("X", m, m.month * 2 ** (m.year - 2022) if m < origin else 999) for m in months
    ]
    forecast_df = forecast_demand(
        create_df(
            spark, sales, "sls_prd_key string, sls_order_dt date, sls_quantity int"
        ),
        create_df(spark, [("X", "AB_CD")], "product_number string, category_id string"),
        origin,
    ).orderBy("order_month")
    assert [row.forecast_quantity for row in forecast_df.collect()] == pytest.approx(
        [32, 36, 40]
    )
