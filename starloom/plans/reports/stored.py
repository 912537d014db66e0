"""Reports that read stored gold tables, to avoid cleaning bronze and rebuilding the dimensions."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starloom.plans.layers.gold import DIMENSIONS, star_join
from starloom.plans.reports import backlog, customers, products, sales
from starloom.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from starloom.sources.release import Release


def gold_reports(today: date) -> dict[str, Callable[[Release], DataFrame]]:
    """Return the reports that need only a gold release, keyed by job name."""
    backlog_to_date = partial(backlog.daily_backlog, today=today)
    return {
        "sales_cube": partial(
            _run_star_report, sales.cube, ["country", "category", "customer_id"]
        ),
        "sales_monthly_trend": partial(
            _run_star_report, sales.monthly_trend, ["category"]
        ),
        "top_products": partial(
            _run_star_report, sales.best_sellers, ["country", "product_number"]
        ),
        "shipping_performance": partial(
            _run_star_report, sales.shipping_times, ["country"]
        ),
        "order_backlog": partial(_run_star_report, backlog_to_date, ["category"]),
        "customer_report": partial(
            _run_dimension_report, customers.buying_summary, DIM_CUSTOMERS
        ),
        "product_margin_report": partial(
            _run_dimension_report, products.margins, DIM_PRODUCTS
        ),
    }


def _run_star_report(
    report: Callable[..., DataFrame], attributes: list[str], gold: Release
) -> DataFrame:
    pruned_dims = (d.narrowed(gold.read(d.table), attributes) for d in DIMENSIONS)
    return report(star_join(gold.read(FACT_SALES), *pruned_dims))


def _run_dimension_report(
    report: Callable[..., DataFrame], dimension: str, gold: Release
) -> DataFrame:
    return report(gold.read(FACT_SALES), gold.read(dimension))
