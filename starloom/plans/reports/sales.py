"""Sales reports by date, country and category.

Each report accepts either the joined star schema or the weighted rows of ``build_weighted_sales``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    row_number,
    when,
    year,
)

from starloom.functions.aggregates import percentile_of_histogram, total
from starloom.functions.dates import month_index, truncate_to_month
from starloom.functions.predicates import any_missing, any_of
from starloom.operators.filtering import where_computed
from starloom.plans.layers.gold import ROW_WEIGHT

# Cube dimensions, keyed by the one-letter codes used in grouping set labels.
_CUBE_DIMENSIONS = {"y": "order_year", "c": "country", "p": "category"}


def cube(star: DataFrame) -> DataFrame:
    """Compute line counts, exact distinct order and customer counts, and totals per grouping set.

    Spark's built-in cube would expand each sales line 24 times. Instead, lines are pre-aggregated
    to one row per (order, cell) and one per (customer, cell), and each key's first row in every
    grouping set is flagged. The flags are additive, so only the few aggregated cells are expanded
    to the eight grouping sets.
    """
    dimensions = list(_CUBE_DIMENSIONS.values())
    distinct_cols = ["order_number", "customer_id"]
    measures = {
        "line_count": ROW_WEIGHT,
        "quantity": "quantity",
        "sales_amount": "sales_amount",
    }
    # Each line is in both grouping sets; sum it only in the order set to avoid double counting.
    is_order_group = F.grouping("order_number") == 0
    preaggregated = (
        apply_row_weights(star)
        .withColumn("order_year", year("order_date"))
        .groupingSets(
            [[*dimensions, key] for key in distinct_cols], *dimensions, *distinct_cols
        )
        .agg(
            *(
                when(is_order_group, F.sum(source)).alias(name)
                for name, source in measures.items()
            )
        )
    )
    first_flags = _first_occurrence_flags(distinct_cols)
    cells = (
        preaggregated.withColumns(first_flags)
        .groupBy(*dimensions, *(isnotnull(key).alias(key) for key in distinct_cols))
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            array(*map(count_if, first_flags)).alias("firsts"),
        )
    )
    grouping_counts = explode(map_from_arrays(lit(list(first_flags)), "firsts"))
    masked_dims = {
        name: when(col("grouped_by").contains(x), col(name))
        for x, name in _CUBE_DIMENSIONS.items()
    }
    return (
        cells.select("*", grouping_counts.alias("grouped_by", "members"))
        .withColumns(masked_dims)
        .groupBy("grouped_by", *dimensions)
        .agg(
            total("line_count").alias("line_count"),
            total(when(col("order_number"), col("members"))).alias("order_count"),
            total(when(col("customer_id"), col("members"))).alias("customer_count"),
            total("quantity").alias("quantity"),
            total("sales_amount").alias("sales_amount"),
        )
    )


def _first_occurrence_flags(key_cols: list[str]) -> dict[str, Column]:
    """Return a flag per grouping set that marks each key's first row within a group."""
    flags = {}
    # Every subset of the three dimensions is a prefix of one of these sort orders.
    for sort_order in ("ycp", "cp", "py"):
        window = Window.partitionBy(*key_cols).orderBy(
            *map(_CUBE_DIMENSIONS.get, sort_order)
        )
        boundaries = [row_number().over(window) == 1]
        boundaries += [
            ~lag(_CUBE_DIMENSIONS[x]).over(window).eqNullSafe(col(_CUBE_DIMENSIONS[x]))
            for x in sort_order
        ]
        for prefix_len in range(len(boundaries)):
            grouping = "".join(
                x if x in sort_order[:prefix_len] else "-" for x in _CUBE_DIMENSIONS
            )
            flags.setdefault(grouping, any_of(boundaries[: prefix_len + 1]))
    return flags


def monthly_trend(star: DataFrame) -> DataFrame:
    """Compute monthly sales per category, with year-to-date totals and year-over-year growth."""
    monthly_sales = (
        where_computed(apply_row_weights(star), isnotnull("order_date"))
        .groupBy("category", truncate_to_month("order_date").alias("order_month"))
        .agg(total("sales_amount").alias("sales_amount"))
    )
    ytd_window = Window.partitionBy("category", year("order_month")).orderBy(
        "order_month"
    )
    prior_year_window = (
        Window.partitionBy("category")
        .orderBy(month_index("order_month"))
        .rangeBetween(-12, -12)
    )
    amount = col("sales_amount")
    prior_amount = col("prior_year_amount")
    return monthly_sales.withColumn(
        "prior_year_amount", F.sum(amount).over(prior_year_window)
    ).select(
        *monthly_sales.columns,
        F.sum(amount).over(ytd_window).alias("year_to_date"),
        prior_amount,
        when(prior_amount > 0, (amount - prior_amount) / prior_amount).alias("growth"),
    )


def best_sellers(star: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` products by sales amount for each country and year."""
    product_sales = (
        where_computed(
            apply_row_weights(star), ~any_missing("order_date", "product_number")
        )
        .groupBy("country", year("order_date").alias("order_year"), "product_number")
        .agg(
            total("sales_amount").alias("sales_amount"),
            total("quantity").alias("quantity"),
        )
    )
    # Spark applies the top-N limit per window partition within each task, before the shuffle.
    window = Window.partitionBy("country", "order_year")
    rank = row_number().over(window.orderBy(desc("sales_amount"), "product_number"))
    ranked = product_sales.select(
        "country", "order_year", rank.alias("sales_rank"), *product_sales.columns[2:]
    )
    return ranked.filter(col("sales_rank") <= top)


def shipping_times(star: DataFrame) -> DataFrame:
    """Compute late shipment counts and the mean, exact median and 95th percentile of days to ship.

    Lines are pre-aggregated by days to ship, so the window runs over a histogram, not every line.
    """
    has_valid_dates = (col("ship_date") >= col("order_date")) & isnotnull("due_date")
    shipped = where_computed(apply_row_weights(star), has_valid_dates)
    histogram = shipped.groupBy(
        "country",
        truncate_to_month("order_date").alias("order_month"),
        datediff("ship_date", "order_date").alias("days"),
    ).agg(
        F.sum(ROW_WEIGHT).alias("lines"),
        total(when(col("ship_date") > col("due_date"), col(ROW_WEIGHT))).alias("late"),
    )
    window = Window.partitionBy("country", "order_month")
    cumulative = histogram.withColumns(
        {
            "through": F.sum("lines").over(window.orderBy("days")),
            "all": F.sum("lines").over(window),
        }
    )
    return cumulative.groupBy("country", "order_month").agg(
        F.sum("lines").alias("line_count"),
        F.sum("late").alias("late_count"),
        (F.sum(col("days") * col("lines")) / F.sum("lines")).alias("mean_days"),
        percentile_of_histogram("days", "through", "all", 50).alias("median_days"),
        percentile_of_histogram("days", "through", "all", 95).alias("p95_days"),
    )


def apply_row_weights(star: DataFrame) -> DataFrame:
    """Multiply the measures by ``ROW_WEIGHT``, or add a weight of 1 if that column is missing."""
    if ROW_WEIGHT not in star.columns:
        return star.withColumn(ROW_WEIGHT, lit(1))
    measures = [name for name in ("quantity", "sales_amount") if name in star.columns]
    return star.withColumns({name: col(name) * col(ROW_WEIGHT) for name in measures})
