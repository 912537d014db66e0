"""Write a structured stream to a layer with exactly-once semantics.

Spark may reprocess a micro-batch after a failure. Each batch's writes are committed in a single
release together with the batch ID, so an already committed batch is detected and skipped.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import Columns, to_ddl
from starloom.sources.filesystem import FileSystem
from starloom.sources.layer import Layer
from starloom.sources.release import Draft
from starloom.sources.scratch import new_scratch_folder, short_lived_scratch

BatchWriter = Callable[[Draft, DataFrame], None]

# State keys are never evicted, so the state store must not be limited by executor heap size.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = Lock()


def read_landing_stream(
    spark: SparkSession, folder: str, columns: Columns, max_files: int
) -> DataFrame:
    """Stream Parquet files from a landing directory, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(folder)


def commit_batch(
    layer: Layer, name: str, write: BatchWriter, batch: DataFrame, number: int
) -> None:
    """Apply ``write`` to a micro-batch and commit the result, skipping already committed batches."""
    with short_lived_scratch(layer.spark), layer.change() as draft:
        if number > draft.notes.get(f"{name}.batch", -1):
            write(draft, batch)
            draft.notes[f"{name}.batch"] = number
        else:
            # Spark commits a batch's state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()


def process_available(
    stream_df: DataFrame,
    layer: Layer,
    name: str,
    write: BatchWriter,
    mode: str = "append",
) -> None:
    """Process all data that has arrived since the named stream last ran, then stop.

    The checkpoint path is stored in the layer's metadata, so resetting the layer resets the stream.
    New streams use the RocksDB state store unless the session configures another provider.
    """
    with layer.change() as draft:
        checkpoint_dir = draft.notes.setdefault(
            f"{name}.progress", f"_streams/{name}-{uuid4().hex}"
        )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(
            lambda batch, number: commit_batch(layer, name, write, batch, number)
        )
        .option("checkpointLocation", f"{layer.root}/{checkpoint_dir}")
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.start()
    query.awaitTermination()


def reset_stream(layer: Layer, name: str, tables: Iterable[str]) -> None:
    """Clear the named stream's batch ID and checkpoint path, and truncate its output tables."""
    with layer.change() as draft:
        for table in tables:
            if table in draft.tables:
                draft.rewrite(table, draft.read(table).limit(0))
        for key in ("batch", "progress"):
            draft.notes.pop(f"{name}.{key}", None)


def replay(
    deliveries: Sequence[DataFrame], run_stream: Callable[[DataFrame], None]
) -> None:
    """Backfill stored deliveries through a stream, simulating their original arrival.

    ``run_stream`` processes the first delivery and stops. The remaining deliveries are then written,
    and a second call resumes from the checkpoint, using about one micro-batch per delivery.
    """
    spark = deliveries[0].sparkSession
    columns = dict(deliveries[0].dtypes)
    landing_dir = new_scratch_folder(spark, "landing")
    num_processed = 0
    for backlog in (deliveries[:1], deliveries[1:]):
        for delivery_df in backlog:
            delivery_df.write.mode("append").parquet(landing_dir)
        num_pending = (
            len(FileSystem(spark, landing_dir).names_in(landing_dir)) - num_processed
        )
        run_stream(
            read_landing_stream(
                spark, landing_dir, columns, max_files=ceil(num_pending / len(backlog))
            )
        )
        num_processed += num_pending


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Set RocksDB defaults only while a stream starts, which is when it copies the session config."""
    with _stream_start_lock:
        unset_keys = [
            key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
