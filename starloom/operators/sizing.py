"""Size checks that decide whether a lookup table can be broadcast."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from starloom.session import broadcast_bytes

_BYTES_PER_FIELD = 8
# Per-row overhead: the null bitmap, plus a hash table slot and pointer.
_BYTES_PER_ROW = 32
# Typical ratio of in-memory hash table size to compressed file size.
_EXPANSION_FACTOR = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough for a broadcast join."""
    return fits_auto_broadcast(df) or measure_table_bytes(
        df
    ) <= get_broadcast_threshold(df.sparkSession)


def fits_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark can auto-broadcast ``df``, which avoids running a job to measure it.

    Spark estimates a column as a fixed share of the compressed files, so millions of keys from a
    wide table can look small. The estimate is trusted only if the total file size is also small.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.stats().sizeInBytes() > _get_auto_broadcast_threshold(spark):
        return False
    sources = plan.collectLeaves()
    source_bytes = sum(
        sources.apply(i).stats().sizeInBytes() for i in range(sources.size())
    )
    return source_bytes * _EXPANSION_FACTOR <= broadcast_bytes(spark)


def measure_table_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` as an in-memory hash table, using a single scan."""
    field_sizes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return df.agg(F.sum(sum(field_sizes, lit(_BYTES_PER_ROW)))).first()[0] or 0


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size to broadcast, or -1 if the session disables broadcasts."""
    return broadcast_bytes(spark) if _get_auto_broadcast_threshold(spark) >= 0 else -1


def _get_auto_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column | int:
    """Estimate a value's size as its fixed-width slot plus any variable-length data."""
    if isinstance(dtype, StructType):
        variable_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, StringType | BinaryType | ArrayType | MapType):
        variable_bytes = coalesce(octet_length(value.cast("string")), lit(0))
    else:
        variable_bytes = 0
    return variable_bytes + _BYTES_PER_FIELD
