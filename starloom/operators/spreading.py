"""Repartitioning that limits the rows per task before an aggregation or sort.

Spark sizes tasks by compressed bytes, so one task may get many millions of rows. When most keys are
unique, partial aggregation before the shuffle saves little and holds all those rows in memory.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from starloom.operators.sizing import fits_auto_broadcast
from starloom.session import task_rows

_SAMPLE_FRACTION = 0.01


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the row count.

    Grouping by these keys needs no further shuffle, unless a skewed key would fill a task alone and
    requires salting. The input is sampled eagerly; the sample affects only partitioning.
    """
    if fits_auto_broadcast(df):
        return df
    spark = df.sparkSession
    samples_per_task = task_rows(df.sparkSession) * _SAMPLE_FRACTION
    key_counts = (
        df.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys))
        .count()
    )
    sample_size, max_key_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    num_partitions = ceil((sample_size or 0) / samples_per_task)
    if num_partitions <= 1:
        return df
    salt = [spark_partition_id()] if max_key_count > samples_per_task else []
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys, *salt
    )
