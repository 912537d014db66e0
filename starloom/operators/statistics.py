"""Exact profiling statistics for tables with string, integer or date columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    trim,
    unix_date,
    when,
)

from starloom.functions.aggregates import total
from starloom.operators.spreading import repartition_by_size
from starloom.operators.stacking import union_by_name, union_with_labels


def value_counts(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Return each distinct value, or combination of values, with its ``row_count``."""
    return df.groupBy(*cols).agg(count("*").alias("row_count"))


def describe_rows(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return a single row with ``row_count``, ``distinct_rows`` and ``null_cells``.

    ``extra_aggs`` are additional aggregates, computed over the distinct rows.
    """
    nulls_per_row = sum(isnull(name).cast("int") for name in df.columns)
    return value_counts(repartition_by_size(df, *df.columns), *df.columns).agg(
        total("row_count").alias("row_count"),
        count("*").alias("distinct_rows"),
        total(nulls_per_row * col("row_count")).alias("null_cells"),
        *extra_aggs,
    )


def describe_tables(tables: Mapping[str, DataFrame], *extra_aggs: Column) -> DataFrame:
    """Run ``describe_rows`` on each table and union the results, labeled by ``table_name``."""
    profiles = {name: describe_rows(df, *extra_aggs) for name, df in tables.items()}
    return union_with_labels("table_name", profiles)


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column: missing and distinct counts, range, mode and total text length.

    Each column is scanned separately, so the tables should be materialized, and a task holds values
    from only one column. Values are pre-aggregated into counts, so a skewed value is shuffled once
    per task. Metrics that are not selected are not computed.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    spark = next(iter(tables.values())).sparkSession
    dfs_by_type: dict[str, list[DataFrame]] = {"text": [], "number": []}
    for index, (table, name, dtype) in enumerate(columns):
        value_type, value = _normalize_value(name, dtype)
        dfs_by_type[value_type].append(
            tables[table].select(lit(index).alias("place"), value.alias(value_type))
        )
    # Count strings and numbers separately, since Spark is much slower on keys containing nulls.
    count_dfs = [
        value_counts(union_by_name(dfs), "place", value_type)
        for value_type, dfs in dfs_by_type.items()
        if dfs
    ]
    # Zero-count placeholder rows keep the columns of empty tables in the result.
    placeholders = spark.range(len(columns), numPartitions=1).select(
        col("id").cast("int").alias("place"),
        lit(None).cast("string").alias("text"),
        lit(None).cast("bigint").alias("number"),
        lit(0).alias("row_count"),
    )
    counts = union_by_name([*count_dfs, placeholders])

    table_name, column_name, dtype = (
        get(lit(list(values)), "place") for values in zip(*columns)
    )
    row_count = col("row_count")
    has_value = isnotnull("text") | isnotnull("number")
    mode = F.min(
        when(has_value, struct((-row_count).alias("rarity"), "text", "number"))
    )

    def format_value(text: Column, number: Column) -> Column:
        date_value = when(dtype == "date", date_from_unix_date(number.cast("int")))
        return coalesce(text, date_value.cast("string"), number.cast("string"))

    metrics = {
        "table_name": table_name,
        "column_name": column_name,
        "row_count": total(row_count),
        "null_count": total(when(~has_value, row_count)),
        "blank_count": total(when(trim("text") == "", row_count)),
        "distinct_count": count_if(has_value),
        "min_value": format_value(F.min("text"), F.min("number")),
        "max_value": format_value(F.max("text"), F.max("number")),
        "top_value": format_value(mode["text"], mode["number"]),
        "top_count": coalesce(-mode["rarity"], lit(0)),
        "text_length": when(dtype == "string", total(length("text") * row_count)),
    }
    profiles = counts.groupBy("place").agg(
        *(metric.alias(n) for n, metric in metrics.items())
    )
    return profiles.drop("place")


def _normalize_value(col_name: str, dtype: str) -> tuple[str, Column]:
    """Return the column's value type (``text`` or ``number``) and its value in that type."""
    if dtype == "string":
        return "text", col(col_name)
    return "number", (unix_date(col_name) if dtype == "date" else col(col_name)).cast(
        "bigint"
    )
