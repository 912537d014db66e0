"""A group of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place leaves a table empty if the job fails, and is not atomic across tables.
Instead, every write goes to a new folder, and a numbered *release* manifest, written last, lists
the folders of each table. Readers see either the old release or the new one, never a mix. A layer
supports one writer at a time, and its files are immutable.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import ConcurrentWriteError
from starloom.sources.filesystem import FileSystem
from starloom.sources.release import Draft, Release, StoredTable
from starloom.sources.scratch import new_scratch_folder

log = logging.getLogger(__name__)


class Layer:
    """A set of tables stored under one root folder, which defaults to a scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._location = root or new_scratch_folder(spark, "layer")

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self._location)

    @cached_property
    def root(self) -> str:
        """The fully qualified path of the layer's folder, including the scheme."""
        return self._files.qualify(self._location)

    @property
    def _releases(self) -> str:
        return f"{self.root}/_releases"

    @property
    def _joint_commits(self) -> str:
        return f"{self.root.rpartition('/')[0]}/_commits"

    def current(self) -> Release:
        """Load the latest release from storage. A new layer returns an empty release 0."""
        manifest_path = self._files.last_match(f"{self._releases}/*.json")
        if manifest_path is None:
            return Release(self.spark, self.root, 0, {}, {})
        manifest = json.loads(self._files.read_text(manifest_path))
        if "awaits" in manifest and not self._files.exists(
            f"{self._joint_commits}/{manifest['awaits']}"
        ):
            manifest |= manifest["meanwhile"]
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Release(
            self.spark, self.root, manifest["number"], tables, manifest["notes"]
        )

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest release. Use ``current()`` to read several consistently."""
        return self.current().read(table)

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Yield a draft of the next release and commit its changes unless the block raises."""
        draft = Draft(self.current())
        yield draft
        self._publish(draft)

    @staticmethod
    @contextmanager
    def change_together(layers: Sequence["Layer"]) -> Iterator[list[Draft]]:
        """Like ``change``, but commit atomically across layers that share a parent folder.

        Each new release resolves to its predecessor until a shared commit marker is written.
        """
        drafts = [Draft(layer.current()) for layer in layers]
        commit_id = uuid4().hex
        yield drafts
        for layer, draft in zip(layers, drafts):
            layer._publish(
                draft, awaits=commit_id, meanwhile=_serialize_release(draft.base)
            )
        if not all(draft.is_idle() for draft in drafts):
            layers[0]._files.create_file(layers[0]._joint_commits, commit_id, b"")

    def replace(
        self, table: str, df: DataFrame, partitioned_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df``, commit, and return the stored table."""
        with self.change() as draft:
            draft.replace(table, df, partitioned_by)
        return draft.read(table)

    def compact(self, table: str) -> None:
        """Compact the small files left by repeated appends and upserts."""
        with self.change() as draft:
            draft.compact(table)

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by earlier releases and failed writes.

        The result is only valid while nothing is writing to the layer.
        """
        referenced = {
            f"{name}/{folder}"
            for name, table in self.current().tables.items()
            for folder in table.folders + table.retractions
        }

        def find_unused(parent: str) -> Iterator[str]:
            for name in self._files.names_in(f"{self.root}/{parent}"):
                if not parent or any(
                    folder.startswith(f"{parent}{name}/") for folder in referenced
                ):
                    yield from find_unused(f"{parent}{name}/")
                elif parent + name not in referenced:
                    yield f"{self.root}/{parent}{name}"

        return list(find_unused(""))

    def reclaim(self) -> list[str]:
        """Delete the unused folders written by this process and return the remaining unused ones.

        Unsafe while the layer has an active writer or a reader on an earlier release.
        """
        return [
            folder
            for folder in self.unused_folders()
            if not self._files.remove_if_own(folder)
        ]

    def _publish(self, draft: Draft, **commit_fields: object) -> None:
        if draft.is_idle():
            return
        payload = json.dumps(
            {"number": draft.number, **_serialize_release(draft), **commit_fields}
        )
        try:
            self._files.create_file(
                self._releases, f"{draft.number:012d}.json", payload.encode()
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} already has a release {draft.number}"
            ) from error
        log.info("published release %d of %s", draft.number, self.root)


def _serialize_release(release: Release) -> dict[str, object]:
    tables = {name: asdict(table) for name, table in release.tables.items()}
    return {"notes": release.notes, "tables": tables}
