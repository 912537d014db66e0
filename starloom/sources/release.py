"""Consistent snapshots (releases) of a group of Parquet tables, and drafts that stage changes.

Every write goes to a new, immutable folder. Rows are replaced either by rewriting their partition
(copy-on-write) or, in a keyed table, by appending the new versions along with retractions, which
are tombstones for the replaced keys (merge-on-read). Readers filter out retracted rows until the
table is compacted.
"""

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from functools import partial
from threading import RLock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from starloom.concurrency import run_concurrently
from starloom.errors import TableNotFoundError
from starloom.operators.joins import lookup
from starloom.schemas import FACT_SALES, SALES, Columns, conform_to_schema, to_ddl
from starloom.sources.filesystem import FileSystem
from starloom.sources.tables import empty_table

# Tombstone columns. Rows of a keyed table also store the revision that wrote them.
KEY, REVISION = "_key", "_revision"

_PARTITION = "part"
# Use zstd for sales: they dominate every release, and releases stay on disk until reclaimed.
_CODECS = dict.fromkeys([SALES, FACT_SALES], "zstd")


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a table's schema and storage layout.

    ``partitioned_by`` is a SQL expression for the partition value (letters, digits and hyphens),
    and ``keyed_by`` is one for the row key. ``revision`` increases whenever the data changes; a
    keyed table can list changes since any revision from ``tracked_from`` onward. ``lacking`` maps
    each folder to the columns added after it was written.
    """

    columns: Columns
    folders: list[str] = field(default_factory=list)
    partitioned_by: str | None = None
    keyed_by: str | None = None
    retractions: list[str] = field(default_factory=list)
    revision: int = 0
    tracked_from: int = 0
    lacking: dict[str, list[str]] = field(default_factory=dict)

    def folders_of(self, partitions: Collection[str]) -> list[str]:
        """Return the folders that store the given partitions."""
        requested = set(partitions)
        return [
            folder
            for folder in self.folders
            if _parse_partition_label(folder) in requested
        ]

    def scattered_partitions(self) -> list[str]:
        """Return the partitions that are fragmented across multiple folders."""
        folder_counts = Counter(map(_parse_partition_label, self.folders))
        return [
            partition
            for partition, count in folder_counts.items()
            if partition and count > 1
        ]

    def knows_changes_since(self, revision: int) -> bool:
        """Return whether the rows added and keys retracted since ``revision`` can be listed."""
        return revision == self.revision or (
            bool(self.keyed_by) and revision >= self.tracked_from
        )


@dataclass
class Release:
    """A consistent snapshot of a layer. ``notes`` holds its provenance metadata."""

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, StoredTable]
    notes: dict[str, str | int]
    _opened: dict[tuple, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def describe(self, table: str) -> StoredTable:
        """Return a table's metadata."""
        if table not in self.tables:
            raise TableNotFoundError(f"{self.root} has no table {table}")
        return self.tables[table]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self.read_with_revisions(table, partitions).drop(REVISION)

    def read_with_revisions(
        self, table: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the ``REVISION`` that added each row (null if untracked)."""
        metadata = self.describe(table)
        folders = (
            metadata.folders if partitions is None else metadata.folders_of(partitions)
        )
        # Folders are immutable, so reuse the DataFrame to avoid listing their files again.
        cache_key = (table, to_ddl(metadata.columns), *folders, *metadata.retractions)
        if cache_key not in self._opened:
            df = self._scan(table, folders, {**metadata.columns, REVISION: "bigint"})
            if metadata.retractions:
                tombstones = self.retracted(table).toDF(KEY, "_retracted_in")
                is_older = coalesce(REVISION, lit(0)) < col("_retracted_in")
                keyed_df = df.withColumn(KEY, expr(metadata.keyed_by))
                df = lookup(
                    keyed_df, tombstones, [KEY], "anti", is_older, few_match=True
                ).drop(KEY)
            self._opened[cache_key] = df
        return self._opened[cache_key]

    def retracted(self, table: str) -> DataFrame:
        """Read a keyed table's tombstones: each ``KEY`` and the ``REVISION`` that retracted it."""
        metadata = self.describe(table)
        [(_, key_type)] = (
            empty_table(self.spark, metadata.columns)
            .selectExpr(metadata.keyed_by)
            .dtypes
        )
        return self._scan(
            table, metadata.retractions, {KEY: key_type, REVISION: "bigint"}
        )

    def partitions_of(self, table: str, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``table`` for the rows in ``df``."""
        partitions_df = df.select(self.partition_label(table)).distinct()
        return sorted(row[0] for row in partitions_df.collect())

    def partition_label(self, table: str) -> Column:
        """Return the partition expression of ``table``, cast to string."""
        return expr(self.tables[table].partitioned_by).cast("string")

    def _scan(self, table: str, folders: list[str], columns: Columns) -> DataFrame:
        if not folders:
            return empty_table(self.spark, columns)
        paths = (f"{self.root}/{table}/{folder}" for folder in folders)
        return self.spark.read.schema(to_ddl(columns)).parquet(*paths)


class Draft(Release):
    """An uncommitted release. Multiple threads may append rows concurrently."""

    _bookkeeping = RLock()

    def __init__(self, base: Release):
        tables = dict(base.tables)
        notes = dict(base.notes)
        super().__init__(base.spark, base.root, base.number + 1, tables, notes)
        self.base = base

    def is_idle(self) -> bool:
        """Return whether the draft is unchanged from its base release."""
        return (self.tables, self.notes) == (self.base.tables, self.base.notes)

    def discard(self) -> None:
        """Roll back all staged changes so that nothing is committed."""
        self.tables, self.notes = dict(self.base.tables), dict(self.base.notes)

    def create(
        self, table: str, columns: Columns, partitioned_by: str | None = None
    ) -> None:
        """Create an empty table, replacing any existing table with that name."""
        revision = self.tables[table].revision + 1 if table in self.tables else 0
        self.tables[table] = StoredTable(
            columns, partitioned_by=partitioned_by, revision=revision
        )

    def declare(
        self, table: str, columns: Columns, keyed_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(table, StoredTable(columns, keyed_by=keyed_by))

    def add_key(self, table: str, keyed_by: str, new_columns: Columns) -> None:
        """Add a key and new, initially null columns to a table without rewriting any files."""
        metadata = self.describe(table)
        self._update(
            table,
            columns={**metadata.columns, **new_columns},
            keyed_by=keyed_by,
            tracked_from=metadata.revision,
            lacking=dict.fromkeys(metadata.folders, [*new_columns, REVISION]),
        )

    def replace(
        self, table: str, df: DataFrame, partitioned_by: str | None = None
    ) -> None:
        """Create or replace a table with the data and schema of ``df``."""
        self.create(table, dict(df.dtypes), partitioned_by)
        self.append(table, df)

    def rewrite(self, table: str, df: DataFrame) -> None:
        """Overwrite a table's data with ``df``, preserving its schema, partitioning and key."""
        folders = self._write(table, self._arranged(table, df, revision=None))
        revision = self.tables[table].revision + 1
        self._update(table, folders=folders, retractions=[], lacking={})
        self._update(table, revision=revision, tracked_from=revision)

    def append(self, table: str, df: DataFrame, regroup: bool = True) -> None:
        """Append ``df`` to a table, creating the table from its schema if needed.

        With ``regroup=False``, every task writes to every partition. This avoids a shuffle and is
        preferable for tables with very few partitions.
        """
        self.declare(table, dict(df.dtypes))
        output_df = self._arranged(table, df, self.tables[table].revision + 1, regroup)
        self._enter(table, self._write(table, output_df))

    def upsert(self, table: str, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing rows that match its keys or, if given, the ``keys`` column."""
        metadata = self.describe(table)
        keys = df.selectExpr(metadata.keyed_by) if keys is None else keys
        tombstones = keys.toDF(KEY).withColumn(
            REVISION, lit(metadata.revision + 1).cast("bigint")
        )
        outputs = self._arranged(table, df, metadata.revision + 1), tombstones
        writes = [partial(self._write, table, output) for output in outputs]
        data_folders, tombstone_folders = run_concurrently(self.spark, writes)
        self._enter(table, data_folders)
        self._update(table, retractions=metadata.retractions + tombstone_folders)

    def replace_partitions(
        self,
        table: str,
        partitions: Collection[str],
        df: DataFrame,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Truncate the given partitions and append ``df``, leaving all other files untouched.

        ``retained_df`` holds rows read from those partitions that must be preserved. They are
        already grouped by partition, so they are copied without a shuffle.
        """
        output_df = self._arranged(table, df, revision=None)
        if retained_df is not None:
            output_df = output_df.union(
                self._arranged(table, retained_df, revision=None, regroup=False)
            )
        self._enter(table, self._write(table, output_df), in_place_of=partitions)

    def compact(self, table: str) -> None:
        """Compact small files and purge retracted rows without changing the visible data."""
        metadata = self.describe(table)
        if fragmented := metadata.scattered_partitions():
            self.replace_partitions(table, fragmented, self.read(table, fragmented))
        elif (
            metadata.partitioned_by is None
            and len(metadata.folders + metadata.retractions) > 1
        ):
            self.rewrite(table, self.read(table).hint("rebalance"))
            self._update(table, tracked_from=metadata.revision)
        self._update(table, revision=metadata.revision)

    def _arranged(
        self, table: str, df: DataFrame, revision: int | None, regroup: bool = True
    ) -> DataFrame:
        metadata = self.tables[table]
        df = conform_to_schema(df, metadata.columns)
        if metadata.keyed_by:
            return df.withColumn(REVISION, lit(revision).cast("bigint"))
        if metadata.partitioned_by is None:
            return df
        output_df = df.withColumn(_PARTITION, self.partition_label(table))
        # Rebalancing coalesces a small partition into one file and splits a skewed one.
        return output_df.hint("rebalance", _PARTITION) if regroup else output_df

    def _write(self, table: str, df: DataFrame) -> list[str]:
        folder = f"{self.number:06d}-{uuid4().hex[:12]}"
        path = f"{self.root}/{table}/{folder}"
        FileSystem.claim(path)
        if self.tables[table].partitioned_by is None:
            df.write.parquet(path, compression=_CODECS.get(table))
            return [folder]
        df.write.partitionBy(_PARTITION).parquet(path, compression=_CODECS.get(table))
        return [
            f"{folder}/{name}" for name in FileSystem(self.spark, path).names_in(path)
        ]

    def _enter(
        self, table: str, folders: list[str], in_place_of: Collection[str] = ()
    ) -> None:
        with self._bookkeeping:
            metadata = self.tables[table]
            replaced = set(metadata.folders_of(in_place_of))
            remaining = [name for name in metadata.folders if name not in replaced]
            self._update(
                table, folders=remaining + folders, revision=metadata.revision + 1
            )

    def _update(self, table: str, **changes: object) -> None:
        with self._bookkeeping:
            self.tables[table] = replace(self.tables[table], **changes)


def _parse_partition_label(folder: str) -> str:
    """Return the partition value in a folder path, or an empty string if unpartitioned."""
    return folder.partition(f"/{_PARTITION}=")[2]
