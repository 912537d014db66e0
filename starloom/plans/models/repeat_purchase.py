"""Predict repeat purchase probability with logistic regression on each customer's order history.

The model is trained as of one horizon before the cutoff, so both features and labels are fully
observed. No data from the cutoff onward leaks into a feature or a training label.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    struct,
    when,
)

from starloom.operators.membership import filter_matched_groups
from starloom.session import shuffle_partitions
from starloom.sources.scratch import materialize

_RECENT_WINDOW_DAYS = (90, 365)


def score_repeat_purchases(
    sales: DataFrame, customers: DataFrame, cutoff: date, horizon: int = 6
) -> DataFrame:
    """Score each known customer with an order before ``cutoff``.

    ``ordered_again`` is the actual outcome over the following ``horizon`` months.
    """
    # Deduplicate to one row per customer and day, so even a catch-all account is a small group.
    order_days = (
        sales.select("sls_cust_id", "sls_order_dt")
        .toDF("customer_id", "day")
        .distinct()
    )
    # Shuffle by customer before aggregating, as partial aggregates are much wider than input rows.
    order_days = order_days.repartition(
        shuffle_partitions(sales.sparkSession), "customer_id"
    )
    as_of = lit(cutoff)
    buyers = order_days.groupBy("customer_id").agg(
        _aggregate_order_history(add_months(as_of, -horizon), horizon).alias("earlier"),
        _aggregate_order_history(as_of, horizon).alias("current"),
    )
    histories = materialize(
        filter_matched_groups(buyers, "customer_id", customers.select("cst_id"))
    )
    training_df, scoring_df = (
        histories.select("customer_id", f"{snapshot}.*").filter(col("order_days") > 0)
        for snapshot in ("earlier", "current")
    )
    score = _fit_score_expression(training_df).alias("score")
    return scoring_df.select("customer_id", "recency_days", "ordered_again", score)


def _aggregate_order_history(as_of: Column, horizon: int) -> Column:
    """Aggregate order features before ``as_of`` and a label for the next ``horizon`` months."""
    day = col("day")
    age_days = when(day < as_of, datediff(as_of, day))
    in_label_window = (day >= as_of) & (day < add_months(as_of, horizon))
    return struct(
        F.min(age_days).alias("recency_days"),
        F.max(age_days).alias("tenure_days"),
        count(age_days).alias("order_days"),
        *(
            count_if(age_days <= days).alias(f"within_{days}")
            for days in _RECENT_WINDOW_DAYS
        ),
        (count_if(in_label_window) > 0).alias("ordered_again"),
    )


def _fit_score_expression(training_df: DataFrame) -> Column:
    """Fit the model and return its probability as an expression, so scoring stays in codegen."""
    row_count, positive_count = training_df.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    count_cols = [
        "recency_days",
        "tenure_days",
        "order_days",
        *(f"within_{days}" for days in _RECENT_WINDOW_DAYS),
    ]
    features = [*map(log1p, count_cols), col("recency_days") / col("tenure_days")]
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        training_df.select(
            array_to_vector(array(*features)).alias("features"),
            col("ordered_again").cast("double").alias("label"),
        )
    )
    log_odds = model.intercept + sum(
        x * float(w) for x, w in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-log_odds))
