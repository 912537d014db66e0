"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    log1p,
    stddev_pop,
)

from starloom.operators.filtering import where_computed
from starloom.operators.membership import filter_matched_groups
from starloom.operators.spreading import repartition_by_size
from starloom.plans.quality.silver_checks import implausible_day
from starloom.sources.scratch import materialize

RFM_FEATURES = ["recency_days", "order_count", "sales_amount"]


def buying_figures(sales: DataFrame, customers: DataFrame, today: date) -> DataFrame:
    """Compute recency, order count and sales amount for each known customer with a paid line."""
    lines = repartition_by_size(sales, "sls_cust_id", "sls_ord_num")
    paid_lines = where_computed(
        lines, (col("sls_sales") > 0) & ~implausible_day("sls_order_dt", today)
    )
    rfm = paid_lines.groupBy(col("sls_cust_id").alias("customer_id")).agg(
        datediff(lit(today), F.max("sls_order_dt")).alias("recency_days"),
        count_distinct("sls_ord_num").alias("order_count"),
        F.sum("sls_sales").alias("sales_amount"),
    )
    return filter_matched_groups(rfm, "customer_id", customers.select("cst_id"))


def with_segment(rfm: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Add a ``segment`` column, with segments numbered in descending order of spend.

    The RFM features are heavy-tailed, so they are log-transformed and standardized for clustering.
    """
    rfm = materialize(rfm)
    log_features = [log1p(name) for name in RFM_FEATURES]
    row_count, means, stddevs = rfm.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not row_count:
        return rfm.withColumn("segment", lit(0))
    scaled_features = [
        (x - mean) / (stddev or 1)
        for x, mean, stddev in zip(log_features, means, stddevs)
    ]
    training_df = rfm.select(array_to_vector(array(*scaled_features)).alias("features"))
    centroids = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01)
        .fit(training_df)
        .clusterCenters()
    )
    distances = array(
        *(
            sum((x - float(coord)) ** 2 for x, coord in zip(scaled_features, centroid))
            for centroid in sorted(centroids, key=lambda centroid: -centroid[-1])
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return rfm.withColumn("segment", nearest_index.cast("int"))
