"""Spark session setup and accessors for the library's configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.starloom.broadcastBytes"
SLICE_ROWS = "spark.starloom.sliceRows"
TASK_ROWS = "spark.starloom.taskRows"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_DEFAULT_SLICE_ROWS = 100_000
_DEFAULT_TASK_ROWS = 500_000

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build or a micro-batch generates more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("starloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES)))


def slice_rows(spark: SparkSession) -> int:
    """Return the skew threshold: keys with at most this many rows are not split across tasks."""
    return int(spark.conf.get(SLICE_ROWS, str(_DEFAULT_SLICE_ROWS)))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for aggregations and sorts."""
    return int(spark.conf.get(TASK_ROWS, str(_DEFAULT_TASK_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
