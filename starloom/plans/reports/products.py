"""Product margin, ABC classification and market basket reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from starloom.functions.predicates import any_missing
from starloom.operators.baskets import Baskets
from starloom.operators.joins import enrich, lookup
from starloom.operators.numbering import running_total
from starloom.sources.scratch import materialize

# The threshold for each class, as a cumulative share of annual revenue.
ABC_LIMITS = {"A": 0.8, "B": 0.95}


def margins(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute line and customer counts, revenue, margin and category share per product key."""
    has_measures = ~any_missing("sales_amount", "quantity")
    product_sales = fact.groupBy("product_key").agg(
        count("*").alias("line_count"),
        count_distinct("customer_key").alias("customer_count"),
        F.sum("sales_amount").alias("sales_amount"),
        F.sum(when(has_measures, col("sales_amount"))).alias("costed_amount"),
        F.sum(when(has_measures, col("quantity"))).alias("costed_units"),
    )
    metrics = ["line_count", "customer_count", "sales_amount", "margin"]
    summary = materialize(
        products.join(product_sales, "product_key", "left")
        .withColumn("margin", col("costed_amount") - col("costed_units") * col("cost"))
        .select("product_key", "product_number", "category", *metrics)
        .fillna(0, metrics)
    )
    # Wrap the join key in a struct to make it null-safe, so null categories form their own group.
    keyed = summary.withColumn("group", struct("category"))
    totals = keyed.groupBy("group").agg(F.sum("sales_amount").alias("group_amount"))
    share = try_divide("sales_amount", "group_amount").alias("category_share")
    return enrich(keyed, (totals, "group")).select(*summary.columns, share)


def compute_abc_classes(sales: DataFrame) -> DataFrame:
    """Assign yearly ABC classes based on the cumulative revenue share of higher-ranked products.

    Amounts come from the cleaned lines, so a product duplicated in the dimension counts once.
    Products without a positive total are excluded.
    """
    partition_keys = ["order_year"]
    amount = col("sales_amount")
    totals = sales.groupBy(
        year("sls_order_dt").alias("order_year"),
        col("sls_prd_key").alias("product_number"),
    ).agg(F.sum("sls_sales").alias("sales_amount"))
    positive_totals = materialize(totals).dropna().filter(amount > 0)
    sort_order = [amount.desc(), col("product_number")]
    ranked = running_total(
        positive_totals, partition_keys, sort_order, amount, "so_far"
    )
    yearly_totals = positive_totals.groupBy(*partition_keys).agg(
        F.sum(amount).alias("year_amount")
    )
    preceding_share = (col("so_far") - amount) / col("year_amount")
    classes = (
        when(preceding_share < limit, name) for name, limit in ABC_LIMITS.items()
    )
    return lookup(ranked, yearly_totals, partition_keys).select(
        *positive_totals.columns,
        (col("so_far") / col("year_amount")).alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def find_frequent_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    baskets = Baskets(
        sales.select("sls_ord_num", "sls_prd_key").toDF("basket", "item").dropna()
    )
    pairs = baskets.frequent_pairs(min_orders).toDF(
        "product_a", "product_b", "shared_orders"
    )
    order_count_lookups = [
        (
            baskets.item_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
        for side in "ab"
    ]
    denominator = col("orders_a").cast("double") * col("orders_b")
    lift = col("shared_orders") * float(baskets.count()) / denominator
    return enrich(materialize(pairs), *order_count_lookups).withColumn("lift", lift)
