"""Jobs that match the customers in ``data_dir`` across ids and systems."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.identity import golden, matching
from starloom.plans.layers.gold import (
    customer_attributes,
    get_customer_attribute_values,
)
from starloom.plans.layers.silver import read_silver
from starloom.schemas import CUSTOMERS
from starloom.sources.tables import read_table, read_with_deliveries


def erp_key_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a CRM customer for each ERP id left unmatched by standard key normalization."""
    return matching.recover_erp_keys(read_silver(spark, data_dir))


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer ids with the same birth date and names within edit distance 1."""
    return matching.find_near_duplicates(
        customer_attributes(read_silver(spark, data_dir))
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared customer numbers."""
    return matching.cluster_by_customer_number(
        read_with_deliveries(spark, data_dir, CUSTOMERS)
    )


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per person, matching on name, number, birth date and country."""
    return golden.build_golden_records(_match_customers(spark, data_dir))


def customer_golden_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer id to its golden record, for rolling up sales by person."""
    return (
        _match_customers(spark, data_dir).select("customer_id", "golden_id").distinct()
    )


def _match_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    number_history = (
        read_table(spark, data_dir, CUSTOMERS).select("cst_id", "cst_key").dropna()
    )
    return golden.with_golden_id(
        get_customer_attribute_values(read_silver(spark, data_dir)), number_history
    )
