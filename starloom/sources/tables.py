"""Readers for input tables stored in one folder as ``<table>.parquet``."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from starloom.concurrency import run_once
from starloom.schemas import BRONZE, DELIVERIES, INPUTS, Columns, Tables, to_ddl

# Default "current" time for jobs, fixed so that reruns are deterministic.
LOAD_TIME = datetime(2025, 1, 1)
TODAY = LOAD_TIME.date()


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that loads tables on first access, so a job requires only the tables it reads."""

    def __init__(self, names: Iterable[str], load_table: Callable[[str], DataFrame]):
        self._openers = {name: run_once(partial(load_table, name)) for name in names}

    def __getitem__(self, name: str) -> DataFrame:
        return self._openers[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._openers)

    def __len__(self) -> int:
        return len(self._openers)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUTS[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_with_deliveries(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Union a CRM extract with its later deliveries; ``received_at`` is null for extract rows."""
    extract_df, deliveries_df = (
        read_table(spark, data_dir, t) for t in (table, DELIVERIES[table])
    )
    return extract_df.unionByName(deliveries_df, allowMissingColumns=True)


def read_bronze(spark: SparkSession, data_dir: str) -> Tables:
    """Lazily read the six raw tables in ``data_dir``."""
    return LazyTables(BRONZE, lambda table: read_table(spark, data_dir, table))


def read_deliveries(spark: SparkSession, data_dir: str) -> Tables:
    """Lazily read the incremental deliveries in ``data_dir``, keyed by target table name."""
    return LazyTables(
        DELIVERIES, lambda table: read_table(spark, data_dir, DELIVERIES[table])
    )


def empty_table_sql(columns: Columns) -> str:
    """Build a query that returns an empty result with the given schema."""
    select_list = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return f"SELECT {select_list} WHERE false"


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.sql(empty_table_sql(columns))


def create_label_table(
    spark: SparkSession, column: str, labels: Sequence[str]
) -> DataFrame:
    """Return one row per label, so that reports can include labels with a zero count."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(column)
    )
