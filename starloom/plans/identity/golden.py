"""Build one golden record per person using weighted matching of customer attributes.

Two customers match if the points for their matching attributes reach ``MATCH_POINTS``. Scoring all
pairs is infeasible, but also unnecessary: the weights yield a short list of minimal match rules,
and blocking on each rule finds exactly the matching customers.
"""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    concat_ws,
    count_distinct,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from starloom.functions.cleansing import UNKNOWN, upper_ascii
from starloom.functions.ordering import prefer_latest_date
from starloom.functions.predicates import any_missing
from starloom.operators.components import with_component
from starloom.operators.joins import lookup
from starloom.operators.similarity import find_one_edit_pairs
from starloom.plans.identity.matching import full_name, normalize_customer_number
from starloom.sources.scratch import materialize

# Only the best name match scores, and one is required: birth date and country are looked up by
# customer number, so different people who share a number match on all three. No rule may require
# both birth date and country, since a customer's records may not contain every combination.
NAME_POINTS = {
    "same_name": 6,
    "similar_name": 5,
    "same_first_name": 2,
    "same_last_name": 2,
}
FIELD_POINTS = {"birthdate": 5, "number": 4, "country": 1}
MATCH_POINTS = 10

# Sentinel value the ERP uses for an unknown birth date.
PLACEHOLDER_BIRTHDATE = date(1900, 1, 1)

_ATTRIBUTES = [
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
]

Rule = tuple[str, tuple[str, ...]]


def match_rules() -> list[Rule]:
    """Return the minimal combinations of a name match and fields that reach ``MATCH_POINTS``."""
    rules: list[Rule] = []
    for num_fields in range(len(FIELD_POINTS) + 1):
        for fields in combinations(FIELD_POINTS, num_fields):
            for name_match, points in reversed(NAME_POINTS.items()):
                is_redundant = any(
                    set(rule_fields) <= set(fields)
                    and name_match in (rule_name_match, "same_name")
                    for rule_name_match, rule_fields in rules
                )
                if (
                    not is_redundant
                    and points + sum(map(FIELD_POINTS.get, fields)) >= MATCH_POINTS
                ):
                    rules.append((name_match, fields))
    return rules


def with_golden_id(
    customers: DataFrame, former_numbers: DataFrame | None = None
) -> DataFrame:
    """Add ``golden_id``: the smallest id in each connected component of matching customers.

    ``former_numbers`` maps ids to other customer numbers they have had. Customers who sign up again
    often start with their old number, which deduplication by id then discards.
    """
    customers = materialize(customers)
    records = customers
    if former_numbers is not None:
        records = customers.unionByName(
            _expand_former_numbers(customers, former_numbers)
        )
    edges = _build_match_edges(_build_blocking_keys(_extract_match_attributes(records)))
    return with_component(customers, "customer_id", edges, "golden_id")


def build_golden_records(matched: DataFrame) -> DataFrame:
    """Merge each cluster, taking every attribute from the latest record with a known value."""
    latest_first = [*prefer_latest_date("creation_date"), bitwise_not("customer_id")]

    def get_latest_known_value(name: str) -> Column:
        value = _known(name)
        latest = F.min(
            when(value.isNotNull(), struct(*latest_first, value.alias("value")))
        )
        return latest["value"].alias(name)

    cluster_sizes = matched.groupBy("golden_id").count()
    multi_record_ids = materialize(
        cluster_sizes.filter(col("count") > 1).select("golden_id")
    )
    duplicates, singletons = (
        lookup(matched, multi_record_ids, ["golden_id"], how)
        for how in ("semi", "anti")
    )
    merged = duplicates.groupBy("golden_id").agg(
        count_distinct("customer_id").alias("customer_ids"),
        *map(get_latest_known_value, _ATTRIBUTES),
        F.min("creation_date").alias("first_created"),
        F.max("creation_date").alias("last_created"),
    )
    # Nearly all clusters have a single record, which needs neither a sort nor a shuffle.
    creation_date = col("creation_date")
    unmerged = singletons.select(
        "golden_id", lit(1), *map(_known, _ATTRIBUTES), creation_date, creation_date
    )
    return merged.union(unmerged)


def _expand_former_numbers(
    customers: DataFrame, former_numbers: DataFrame
) -> DataFrame:
    """Return a copy of each customer's record for each of their former customer numbers."""
    number_history = former_numbers.toDF("customer_id", "former_number").distinct()
    is_former_number = ~col("former_number").eqNullSafe(col("customer_number"))
    expanded = lookup(
        customers, number_history, ["customer_id"], "inner", also=is_former_number
    )
    return expanded.drop("customer_number").withColumnRenamed(
        "former_number", "customer_number"
    )


def _extract_match_attributes(records: DataFrame) -> DataFrame:
    """Return normalized match attributes, with nulls for unknown or unmatchable values."""
    attributes = materialize(
        records.select(
            "customer_id",
            nullif(normalize_customer_number("customer_number"), lit("")).alias(
                "number"
            ),
            full_name().alias("same_name"),
            upper_ascii(_known("first_name")).alias("same_first_name"),
            upper_ascii(_known("last_name")).alias("same_last_name"),
            _known("birthdate").alias("birthdate"),
            upper_ascii(trim(_known("country"))).alias("country"),
        )
    )
    # Most numbers are unique. Nulling those lets most records skip every rule that needs a number.
    duplicate_numbers = materialize(
        attributes.groupBy("number").count().filter(col("count") > 1)
    )
    return lookup(attributes, duplicate_numbers, ["number"]).withColumns(
        {
            "number": when(isnotnull("count"), col("number")),
            "similar_name": col("same_name"),
        }
    )


def _build_blocking_keys(attributes: DataFrame) -> DataFrame:
    """Return a blocking key (``block``) and a ``name`` to compare for each customer and rule."""
    # Only the last field (country) is free text, so the concatenated key is unambiguous.
    key_structs = [
        struct(
            when(~any_missing(*fields), concat_ws("|", lit(index), *fields)).alias(
                "block"
            ),
            col(name_match).alias("name"),
            lit(name_match == "similar_name").alias("fuzzy"),
        )
        for index, (name_match, fields) in enumerate(match_rules())
    ]
    return attributes.select("customer_id", inline(array(*key_structs))).dropna()


def _build_match_edges(blocking_keys: DataFrame) -> DataFrame:
    """Build the match graph's edges. Ids sharing a block and name link to the smallest (hub)."""
    groups = materialize(
        blocking_keys.groupBy("block", "name", "fuzzy").agg(
            F.min("customer_id").alias("hub"), F.max("customer_id").alias("last")
        )
    )
    hubs = groups.filter(col("hub") < col("last")).select("block", "name", "hub")
    exact_edges = lookup(blocking_keys, hubs, ["block", "name"], "inner").select(
        "customer_id", "hub"
    )
    fuzzy_names = groups.filter("fuzzy").select("block", "name", "hub")
    return exact_edges.union(
        find_one_edit_pairs(fuzzy_names, ["block"], "hub", "name").select("a", "b")
    )


def _known(name: str) -> Column:
    """Return the column with placeholders for unknown values replaced by null."""
    placeholders = [PLACEHOLDER_BIRTHDATE] if name == "birthdate" else ["", UNKNOWN]
    return when(~col(name).isin(placeholders), col(name))
