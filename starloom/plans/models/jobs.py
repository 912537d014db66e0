"""Jobs that train models on the tables in ``data_dir`` and return their predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.layers.gold import product_attributes, build_product_dimension
from starloom.plans.layers.silver import read_silver
from starloom.plans.models.demand import forecast_demand
from starloom.plans.models.product_lines import predict_lines
from starloom.plans.models.repeat_purchase import score_repeat_purchases
from starloom.plans.models.segments import buying_figures, with_segment
from starloom.schemas import CUSTOMERS, SALES
from starloom.sources.tables import TODAY


def product_line_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's line from the other products and impute unknown lines."""
    return predict_lines(build_product_dimension(read_silver(spark, data_dir)))


def customer_segments(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    silver = read_silver(spark, data_dir, today)
    return with_segment(buying_figures(silver[SALES], silver[CUSTOMERS], today))


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 5, 1)
) -> DataFrame:
    """Return each customer's reorder probability and outcome for six months from ``cutoff``."""
    silver = read_silver(spark, data_dir)
    return score_repeat_purchases(silver[SALES], silver[CUSTOMERS], cutoff)


def demand_forecast(
    spark: SparkSession, data_dir: str, first_month: date = date(2024, 8, 1)
) -> DataFrame:
    """Return a three-month forecast of units per category, with actuals for comparison."""
    silver = read_silver(spark, data_dir)
    return forecast_demand(silver[SALES], product_attributes(silver), first_month)
