"""Forecast monthly units per category as the category's level times a seasonal factor.

Individual categories are noisy, so the factors are estimated from all categories pooled. The factor
for a forecast month is the ratio of that calendar month's units in prior years to the units in the
months preceding the forecast origin in those years. It captures both seasonality and trend.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    when,
)

from starloom.functions.aggregates import total
from starloom.functions.dates import month_index
from starloom.operators.filtering import where_computed
from starloom.operators.joins import lookup
from starloom.operators.statistics import value_counts
from starloom.sources.scratch import materialize

_LEVEL_MONTHS = 6


def forecast_demand(
    sales: DataFrame, products: DataFrame, first_month: date, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months (at most 12) using only sales before ``first_month``.

    Each row also includes the actual units and, as a baseline, the last observed month's units.
    """
    origin = lit(first_month)
    lines = where_computed(
        sales, (col("sls_quantity") > 0) & isnotnull("sls_order_dt")
    ).select(
        col("sls_prd_key").alias("product_number"),
        (month_index("sls_order_dt") - month_index(origin)).alias("offset"),
        "sls_quantity",
    )
    categories = materialize(value_counts(products, "product_number", "category_id"))
    monthly = materialize(
        lookup(lines, categories, ["product_number"], "inner")
        .groupBy("category_id", "offset")
        .agg(F.sum(col("sls_quantity") * col("row_count")).alias("units"))
    )
    offset = col("offset")
    per_category = monthly.groupBy("category_id").agg(
        F.min(offset).alias("first_offset"),
        _sum_units_if(offset.between(-_LEVEL_MONTHS, -1)).alias("level"),
        _sum_units_if(offset == -1).alias("baseline_quantity"),
        array(*(_sum_units_if(offset == step) for step in range(horizon))).alias(
            "actuals"
        ),
    )
    factor = get(
        _compute_seasonal_factors(monthly.filter(offset < 0), horizon).scalar(), "ahead"
    )
    return (
        per_category.filter(col("first_offset") < 0)
        .select("*", posexplode("actuals").alias("ahead", "actual_quantity"))
        .select(
            "category_id",
            add_months(origin, "ahead").alias("order_month"),
            "actual_quantity",
            "baseline_quantity",
            (col("level") * factor).alias("forecast_quantity"),
        )
    )


def _compute_seasonal_factors(history: DataFrame, horizon: int) -> DataFrame:
    """Return a single row with an array of seasonal factors, one per forecast month.

    Without a usable prior year, the factors default to forecasting the level's monthly mean.
    """
    month_of_year = pmod("offset", lit(12))
    in_level_window = (month_of_year >= 12 - _LEVEL_MONTHS) & (col("offset") < -12)
    pooled = history.groupBy("offset").agg(F.sum("units").alias("units"))
    # A month can be in one year's level window and also be a target month of the previous year.
    level_units = pooled.filter(in_level_window).select(
        ceil(col("offset") / 12).alias("year"), "units"
    )
    target_units = pooled.select(
        floor(col("offset") / 12).alias("year"), "units", "offset"
    )
    yearly = (
        level_units.unionByName(target_units, allowMissingColumns=True)
        .groupBy("year")
        .agg(
            count_if(isnull("offset")).alias("level_months"),
            _sum_units_if(isnull("offset")).alias("level"),
            *(
                _sum_units_if(month_of_year == step).alias(f"ahead_{step}")
                for step in range(horizon)
            ),
        )
    )
    ratios = (F.sum(f"ahead_{step}") / F.sum("level") for step in range(horizon))
    factors = array(*(coalesce(ratio, lit(1 / _LEVEL_MONTHS)) for ratio in ratios))
    return yearly.filter(col("level_months") == _LEVEL_MONTHS).agg(factors)


def _sum_units_if(condition: Column) -> Column:
    return total(when(condition, col("units")))
