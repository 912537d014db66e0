"""Change history: customer versions, point-in-time joins, and dimension diffs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_sub,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from starloom.functions.ordering import prefer_smallest
from starloom.operators.versions import deduplicate_by_key, join_as_of, join_periods
from starloom.plans.layers.gold import (
    CUSTOMER_COLUMN_MAPPING,
    PRODUCT_COLUMN_MAPPING,
    SALES_COLUMN_MAPPING,
)
from starloom.plans.layers.silver import CUSTOMER_TIEBREAKERS, customer_rules
from starloom.sources.scratch import materialize


def build_customer_versions(records: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions with contiguous validity ranges from raw customer records.

    A record that is unchanged after cleaning does not start a new version. Records are first
    deduplicated by id and day, which bounds each window partition to one row per calendar day.
    """
    keys = ["cst_id", "valid_from"]
    renamed = records.withColumnRenamed("cst_create_date", "valid_from")
    dated = renamed.select(*keys, *CUSTOMER_TIEBREAKERS).dropna(subset=keys)
    daily = deduplicate_by_key(dated, keys, preference=[]).withColumns(customer_rules())
    window = Window.partitionBy("cst_id").orderBy("valid_from")
    attributes = struct(*CUSTOMER_TIEBREAKERS)
    flagged = daily.withColumn(
        "repeats", attributes.eqNullSafe(lag(attributes).over(window))
    )
    return flagged.filter("NOT repeats").select(
        "cst_id",
        row_number().over(window).cast("bigint").alias("version_no"),
        *CUSTOMER_TIEBREAKERS,
        "valid_from",
        date_sub(lead("valid_from").over(window), 1).alias("valid_to"),
    )


def join_cost_as_of_order(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join cleaned sales lines to the product version as of the order date and add the margin."""
    lines = sales.withColumnsRenamed(
        {**SALES_COLUMN_MAPPING, "sls_prd_key": "product_number"}
    ).select("order_number", "product_number", "order_date", "sales_amount", "quantity")
    attribute_cols = ["product_id", "category_id", "cost"]
    validity_cols = ("start_date", "prd_end_dt")
    versions = products.withColumnsRenamed(PRODUCT_COLUMN_MAPPING).select(
        "product_number", *validity_cols, *attribute_cols
    )
    joined = join_as_of(
        lines,
        versions,
        "product_number",
        "order_date",
        validity_cols,
        prefer_smallest(*attribute_cols),
    )
    total_cost = col("quantity").cast("bigint") * col("cost")
    return joined.withColumn("margin", col("sales_amount") - total_cost)


def join_customer_as_of_order(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Join cleaned sales lines to the CRM customer attributes as of the order date.

    ``versions`` is the output of ``build_customer_versions``. Orders that predate the first
    version, have no date, or have an unknown customer are kept with null customer attributes.
    """
    lines = sales.withColumnsRenamed(
        {**SALES_COLUMN_MAPPING, "sls_cust_id": "customer_id"}
    ).select("order_number", "customer_id", "order_date", "sales_amount")
    validity_cols = ("valid_from", "valid_to")
    customer_history = versions.withColumnsRenamed(
        {**CUSTOMER_COLUMN_MAPPING, "cst_gndr": "gender"}
    ).select("customer_id", *validity_cols, "version_no", "marital_status", "gender")
    return join_periods(
        lines, materialize(customer_history), "customer_id", "order_date", validity_cols
    )


def compare_product_dimensions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each product number as added, removed, changed, rekeyed only, or the same."""

    def deduplicate_by_product_number(dimension: DataFrame, alias: str) -> DataFrame:
        attributes = struct(
            *(name for name in dimension.columns if name != "product_key")
        )
        row = struct("product_key", attributes.alias("details"))
        keyed = dimension.filter(isnotnull("product_number"))
        return keyed.groupBy("product_number").agg(
            max_by(row, "product_key").alias(alias)
        )

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old.details") != col("new.details"), "changed")
        .when(col("old.product_key") != col("new.product_key"), "rekeyed")
        .otherwise("same")
    )
    joined = deduplicate_by_product_number(old, "old").join(
        deduplicate_by_product_number(new, "new"), "product_number", "full"
    )
    return joined.select(
        "product_number",
        col("old.product_key").alias("old_product_key"),
        col("new.product_key").alias("new_product_key"),
        col("old.details.cost").alias("old_cost"),
        col("new.details.cost").alias("new_cost"),
        change_type.alias("outcome"),
    )
