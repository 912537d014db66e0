"""Helpers for running Python functions on executors over size-limited Arrow batches."""

import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from starloom.sources.filesystem import FileSystem
from starloom.sources.scratch import new_scratch_folder

T = TypeVar("T")

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 * 1024 * 1024
_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "starloom-for-executors.zip"

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def map_values(
    column: Column, func: Callable[[list[Any]], Iterable[Any]], result_type: str
) -> Column:
    """Apply ``func`` to a column in batches. It must return one result per input value."""
    _prepare_executors(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.array(list(func(_to_python(values))), arrow_type)

    return arrow_udf(process_batch, spark_type)(column)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, passing integer arrays as NumPy arrays."""
    _prepare_executors(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*map(_to_python, batch.columns))
        )
        for output_rows in batch_by_weight(
            func(input_rows), _estimate_row_bytes, _MAX_BATCH_BYTES
        ):
            columns = map(pa.array, zip(*output_rows), arrow_schema.types)
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def batch_by_weight(
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group items into batches, yielding each as soon as its total weight reaches ``limit``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def _estimate_row_bytes(row: tuple) -> int:
    return sum(getattr(value, "nbytes", 0) or sys.getsizeof(value) for value in row)


def _to_python(values: pa.Array) -> list[Any]:
    if pa.types.is_list(values.type) and pa.types.is_integer(values.type.value_type):
        return list(values.to_numpy(zero_copy_only=False))
    return values.to_pylist()


def _prepare_executors(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package to executors."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it came from an archive the executors already have.
        if sc.applicationId not in _shipped_app_ids and _PACKAGE_DIR.is_dir():
            folder = new_scratch_folder(spark, "code")
            FileSystem(spark, folder).create_file(folder, _ARCHIVE_NAME, _zip_package())
            sc.addPyFile(f"{folder}/{_ARCHIVE_NAME}")
            _shipped_app_ids.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
