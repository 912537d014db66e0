"""The warehouse's medallion layers and their registration in the session catalog."""

import logging
from collections.abc import Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import run_concurrently
from starloom.schemas import BRONZE, GOLD, GOLD_SOURCES, LINEAGE, SILVER
from starloom.sources.layer import Layer
from starloom.sources.release import Draft, Release
from starloom.sources.scratch import new_scratch_folder
from starloom.sources.views import view_sql

LAYERS = ["bronze", "silver", "gold", "marts", "audit"]
STANDARD_TABLES = {
    "bronze": {table: LINEAGE | columns for table, columns in BRONZE.items()},
    "silver": SILVER,
    "gold": GOLD,
}

log = logging.getLogger(__name__)


class Warehouse:
    """The bronze, silver, gold, ``marts`` and ``audit`` layers under one root folder.

    Marts store aggregates. Audit stores findings, rejects and failures separately, so that
    reporting never modifies another layer. Each layer maps to the catalog schema
    ``<prefix><layer>``. Without a root, the warehouse uses scratch space and a unique prefix, so
    that a trial run never replaces the views of a real warehouse.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = root or new_scratch_folder(spark, "warehouse")
        self.prefix = prefix if root else f"scratch_{uuid4().hex[:12]}_"
        self.layers = {name: Layer(spark, f"{self.root}/{name}") for name in LAYERS}
        self.bronze, self.silver, self.gold, self.marts, self.audit = (
            self.layers.values()
        )

    def reset(self) -> None:
        """Drop all tables, downstream layers first, and recreate the standard tables empty."""
        for name in reversed(LAYERS):
            with self.layers[name].change() as draft:
                for table in draft.tables:
                    self.spark.sql(
                        f"DROP VIEW IF EXISTS `{self.prefix}{name}`.`{table}`"
                    )
                draft.tables.clear()
                draft.notes.clear()
                _create_missing_tables(draft, name)

    def declare(self, layer: str) -> None:
        """Create a layer's missing standard tables as empty tables."""
        with self.layers[layer].change() as draft:
            _create_missing_tables(draft, layer)

    def register(self, *layers: str) -> None:
        """Register the current tables of the given layers (default: all) as catalog views.

        Views are read-only and pinned to their release until the layer is registered again.
        """
        statements = []
        if "gold" in (layers or LAYERS):
            self.warn_if_stale()
        for name in layers or self.layers:
            release = self.layers[name].current()
            schema = f"`{self.prefix}{name}`"
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :folder",
                {"folder": release.root},
            )
            statements += [
                f"CREATE OR REPLACE VIEW {schema}.`{table}` AS {view_sql(release, table)}"
                for table in release.tables
            ]
        run_concurrently(
            self.spark, [partial(self.spark.sql, sql) for sql in statements]
        )

    def view(self, layer: str, table: str) -> DataFrame:
        """Read a registered table through its catalog view."""
        if layer == "gold":
            self.warn_if_stale(table)
        return self.spark.table(f"`{self.prefix}{layer}`.`{table}`")

    def warn_if_stale(self, *tables: str) -> None:
        """Log a warning if any given gold table (default: all) is out of date with silver."""
        stale = find_stale_gold_tables(self.gold.current(), self.silver.current())
        if stale := [table for table in stale if table in (tables or GOLD)]:
            log.warning("gold is stale: silver has changed under %s", ", ".join(stale))

    def reclaim(self) -> list[str]:
        """Run ``Layer.reclaim`` on every layer and return the folders that need manual cleanup."""
        return [folder for layer in self.layers.values() for folder in layer.reclaim()]


def get_source_revision(gold: Release, table: str) -> int:
    """Return the revision of a silver table that gold was built from, or -1 if not recorded."""
    return gold.notes.get(f"silver.{table}", -1)


def record_silver_revisions(
    gold: Draft, silver: Release, tables: Iterable[str] = tuple(SILVER)
) -> None:
    """Record the revisions of the given silver tables as the sources of a gold draft."""
    gold.notes |= {
        f"silver.{table}": silver.describe(table).revision for table in tables
    }


def clear_silver_revisions(gold: Draft) -> None:
    """Remove the silver revisions recorded in a gold draft, marking its sources as unknown."""
    gold.notes = {
        key: value for key, value in gold.notes.items() if not key.startswith("silver.")
    }


def find_changed_silver_tables(gold: Release, silver: Release) -> set[str]:
    """Return the silver tables that have changed since gold was built."""
    revisions = {table: metadata.revision for table, metadata in silver.tables.items()}
    return {
        table
        for table in SILVER
        if get_source_revision(gold, table) != revisions.get(table)
    }


def find_stale_gold_tables(gold: Release, silver: Release) -> list[str]:
    """Return the stored gold tables that depend on a changed silver table, using metadata only."""
    changed = find_changed_silver_tables(gold, silver)
    return [
        t for t in GOLD if t in gold.tables and not changed.isdisjoint(GOLD_SOURCES[t])
    ]


def _create_missing_tables(draft: Draft, layer: str) -> None:
    for table, columns in STANDARD_TABLES.get(layer, {}).items():
        draft.declare(table, columns)
