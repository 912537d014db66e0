"""Multi-row data quality checks. Each returns its violations; an empty result means it passed."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starloom.functions.predicates import any_missing
from starloom.operators.spreading import repartition_by_size
from starloom.operators.versions import with_previous_end


def check_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return incomplete or duplicate keys, each with its ``duplicate_count``."""
    counts_df = (
        repartition_by_size(rows, *keys)
        .groupBy(*keys)
        .agg(count("*").alias("duplicate_count"))
    )
    return counts_df.filter(any_missing(*keys) | (col("duplicate_count") > 1))


def check_domain(rows: DataFrame, column: str, allowed: Collection[str]) -> DataFrame:
    """Return non-null values that are not in ``allowed``, each with its ``row_count``."""
    invalid_df = rows.filter(~col(column).isin(*allowed))
    return invalid_df.groupBy(column).agg(count("*").alias("row_count"))


def check_overlap(
    versions: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return versions that start on or before the previous version's end, ``prev_end_dt``."""
    lagged_df = with_previous_end(
        versions.select(*keys, start, end), keys, start, end, "prev_end_dt"
    )
    return lagged_df.filter(col(start) <= col("prev_end_dt"))
