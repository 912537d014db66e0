"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.filesystem import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folders: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application ends."""
    cache_key = app_id, parent = (
        spark.sparkContext.applicationId,
        get_checkpoint_folder(spark),
    )
    if cache_key not in _application_folders:
        fs = FileSystem(spark, parent)
        _application_folders[cache_key] = fs.create_temporary_folder(parent, app_id)
    return f"{_application_folders[cache_key]}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    This truncates the lineage, freezes partition-dependent values, and gives downstream plans
    accurate size statistics and column pruning. The result is bound to ``spark``, which defaults
    to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_folder(spark, "rows")
    if (folders := _scoped_folders.get()) is not None:
        FileSystem.claim(folder)
        folders.append(folder)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` created inside the block."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            FileSystem(spark, folder).remove_if_own(folder)
