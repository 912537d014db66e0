"""Customer record linkage by normalized numbers, shared numbers and fuzzy name matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_replace,
    trim,
    when,
)

from starloom.functions.cleansing import upper_ascii
from starloom.operators.components import build_star_edges, with_component
from starloom.operators.joins import lookup
from starloom.operators.similarity import find_one_edit_pairs
from starloom.operators.stacking import union_by_name, union_with_labels
from starloom.operators.statistics import value_counts
from starloom.plans.layers.silver import ERP_ID_PREFIX
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, Tables
from starloom.session import shuffle_partitions
from starloom.sources.scratch import materialize


def normalize_customer_number(number_col: str) -> Column:
    """Normalize a customer number to uppercase ASCII letters and digits, without ERP prefixes."""
    alphanumeric = upper_ascii(regexp_replace(number_col, "[^A-Za-z0-9]+", ""))
    return regexp_replace(alphanumeric, rf"\A(?:{ERP_ID_PREFIX})++", "")


def full_name() -> Column:
    """Return a dimension row's first and last name in ASCII uppercase; null if either is missing."""
    has_both_names = (col("first_name") != "") & (col("last_name") != "")
    return when(has_both_names, upper_ascii(concat_ws(" ", "first_name", "last_name")))


def recover_erp_keys(silver: Tables) -> DataFrame:
    """Count normalized-key matches for each unmatched ERP id, adding the customer id if unique."""
    customers = materialize(
        silver[CUSTOMERS].select("cst_id", col("cst_key").alias("cid"))
    )
    tables = {"dq_demographic_ref": DEMOGRAPHICS, "dq_location_ref": LOCATIONS}
    erp_ids = union_with_labels(
        "check_name", {n: silver[t].select("cid") for n, t in tables.items()}
    )
    unmatched = value_counts(erp_ids.dropna(), "check_name", "cid").join(
        customers.select("cid").distinct(), "cid", "anti"
    )
    unmatched_keys = materialize(
        unmatched.select(
            "check_name",
            "cid",
            "row_count",
            normalize_customer_number("cid").alias("loose_key"),
        )
    )
    candidates = customers.groupBy(
        normalize_customer_number("cid").alias("loose_key")
    ).agg(
        count("*").alias("candidates"),
        when(count("*") == 1, F.min("cst_id")).alias("cst_id"),
    )
    suggestions = lookup(
        unmatched_keys, candidates.filter(col("loose_key") != ""), ["loose_key"]
    )
    return suggestions.fillna(0, ["candidates"])


def find_near_duplicates(customers: DataFrame) -> DataFrame:
    """Find all id pairs with the same birth date and full names within edit distance 1.

    Identical names are grouped first, so names are compared once no matter how many customers share
    them, and only the customer pairs in the result are ever generated.
    """
    match_cols = ["birthdate", "name"]
    customer_names = materialize(
        customers.select(
            "customer_id", "birthdate", full_name().alias("name")
        ).distinct()
    ).dropna()
    name_groups = materialize(
        customer_names.groupBy(*match_cols).agg(
            F.min("customer_id").alias("hub"), count("*").alias("size")
        )
    )
    exact_pairs = name_groups.filter(col("size") > 1).selectExpr(
        "birthdate", "hub AS a", "hub AS b"
    )
    fuzzy_pairs = find_one_edit_pairs(name_groups, ["birthdate"], "hub", "name")
    pairs = union_by_name(
        [
            exact_pairs.withColumn("edits", lit(0)),
            fuzzy_pairs.withColumn("edits", lit(1)),
        ]
    )

    members = lookup(customer_names, name_groups.filter(col("size") > 1), match_cols)
    members = materialize(
        members.select(
            "birthdate", coalesce("hub", "customer_id").alias("hub"), "customer_id"
        )
    )
    pairs = lookup(
        pairs, members.toDF("birthdate", "a", "id_a"), ["birthdate", "a"], "inner"
    )
    pairs = pairs.repartition(shuffle_partitions(customers.sparkSession), "id_a")
    pairs = lookup(
        pairs, members.toDF("birthdate", "b", "id_b"), ["birthdate", "b"], "inner"
    )
    return (
        pairs.filter((col("edits") == 1) | (col("id_a") < col("id_b")))
        .groupBy(
            least("id_a", "id_b").alias("customer_id_a"),
            greatest("id_a", "id_b").alias("customer_id_b"),
        )
        .agg(F.min("birthdate").alias("birthdate"), F.min("edits").alias("edits"))
    )


def cluster_by_customer_number(records: DataFrame) -> DataFrame:
    """Assign each customer id to a cluster of ids connected by shared customer numbers."""
    valid_records = records.filter(isnotnull("cst_id"))
    numbers = valid_records.select("cst_id", trim("cst_key").alias("number"))
    edges = build_star_edges(numbers.filter(col("number") != ""), ["number"], "cst_id")
    ids = valid_records.select("cst_id").distinct()
    clustered = with_component(ids, "cst_id", edges, "cluster_id")
    non_roots = clustered.filter(col("cst_id") != col("cluster_id"))
    non_root_counts = non_roots.groupBy("cluster_id").agg(count("*").alias("others"))
    return lookup(clustered, materialize(non_root_counts), ["cluster_id"]).select(
        "cst_id", "cluster_id", (coalesce("others", lit(0)) + 1).alias("cluster_size")
    )
