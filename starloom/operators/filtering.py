"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, when


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where``, but evaluate the columns used by ``condition`` only once per row.

    Predicate pushdown inlines a column's full expression at every reference. For the cleaned sales
    columns, this duplicates work and generates a method too large for the JIT compiler, with no
    benefit to the scan. A generator that emits zero or one row is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")
