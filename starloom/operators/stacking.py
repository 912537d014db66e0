"""Helpers for unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starloom.sources.tables import create_label_table


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_per_label(
    df: DataFrame, label_col: str, labels: Sequence[str], output_col: str
) -> DataFrame:
    """Count rows per label, reporting 0 for labels with no rows."""
    zeros = create_label_table(df.sparkSession, label_col, labels).withColumn(
        output_col, lit(0)
    )
    ones = df.select(label_col, lit(1).alias(output_col))
    return ones.union(zeros).groupBy(label_col).agg(F.sum(output_col).alias(output_col))
