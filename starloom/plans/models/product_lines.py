"""Predict product lines with naive Bayes, using name tokens, category and cost as features.

The model consists only of counts, so subtracting a product number's own counts gives the exact
leave-one-out model for that product number without retraining.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    nullif,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from starloom.functions.cleansing import UNKNOWN, upper_ascii
from starloom.operators.joins import lookup
from starloom.plans.layers.silver import PRODUCT_LINES
from starloom.sources.scratch import materialize

# Constant feature present on every product, so its counts are the class sizes.
_ANY = "any"


def predict_lines(products: DataFrame) -> DataFrame:
    """Return a leave-one-out ``predicted_line`` and imputed ``filled_line`` per dimension row."""
    features = products.select(
        "product_key",
        "product_number",
        "product_line",
        struct("product_number").alias("family"),
        explode(_extract_features()).alias("clue"),
    )
    global_cols = [f"all_{index}" for index in range(len(PRODUCT_LINES))]
    own_cols = [f"own_{index}" for index in range(len(PRODUCT_LINES))]
    label = col("product_line")
    count_exprs = (
        count_if(label == line).alias(name)
        for line, name in zip(PRODUCT_LINES, own_cols)
    )
    own_counts = materialize(features.groupBy("family", "clue").agg(*count_exprs))
    global_counts = own_counts.groupBy("clue").sum(*own_cols).toDF("clue", *global_cols)
    feature_counts = lookup(
        lookup(features, global_counts, ["clue"]), own_counts, ["family", "clue"]
    )

    held_out_counts = [
        col(global_col) - col(own_col)
        for global_col, own_col in zip(global_cols, own_cols)
    ]
    is_informative = (col("clue") != _ANY) & (greatest(*held_out_counts) > 0)

    def score_class(line: str, feature_count: Column) -> Column:
        class_size = F.max(when(col("clue") == _ANY, feature_count))
        log_count_sum = F.sum(when(is_informative, log1p(feature_count)).otherwise(0))
        score = (
            log(class_size)
            + log_count_sum
            - count_if(is_informative) * log(class_size + 2)
        )
        return when(class_size > 0, struct(F.round(score, 9), lit(line).alias("line")))

    predictions = feature_counts.groupBy(
        "product_key", "product_number", "product_line"
    ).agg(
        greatest(*map(score_class, PRODUCT_LINES, held_out_counts))["line"].alias(
            "predicted_line"
        )
    )
    known_line = nullif("product_line", lit(UNKNOWN))
    return predictions.withColumn("filled_line", coalesce(known_line, "predicted_line"))


def _extract_features() -> Column:
    name = upper_ascii(coalesce("product_name", lit("")))
    tokens = regexp_extract_all(name, lit(r"[\p{L}\p{N}]+"), 0)
    base_features = array(
        lit(_ANY),
        concat_ws(":", lit("category"), "category_id"),
        concat_ws(":", lit("cost"), floor(log2("cost"))),
    )
    return array_union(
        transform(tokens, lambda token: concat(lit("word:"), token)), base_features
    )
