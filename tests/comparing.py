"""Helpers for comparing Spark results with reference SQL and expected rows."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starloom.schemas import INPUTS, Columns, to_ddl
from tests.awkward import to_arrow_table


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for table in INPUTS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    return conn


def assert_matches_sql(
    actual_df: DataFrame, conn: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert equal schemas and rows, ignoring row order and rounding doubles to 9 decimal places."""
    conn.register("actual", actual_df.toArrow())
    conn.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {sql}")
    actual_schema, expected_schema = (
        [column[:2] for column in conn.execute(f"DESCRIBE {table}").fetchall()]
        for table in ("actual", "expected")
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    select_list = ", ".join(
        f"round({name}, 9)" if dtype == "DOUBLE" else f'"{name}"'
        for name, dtype in actual_schema
    )

    def diff_rows(left: str, right: str) -> list[tuple]:
        diff_sql = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
        return conn.execute(f"{diff_sql} ORDER BY ALL LIMIT 5").fetchall()

    unexpected = diff_rows("actual", "expected")
    missing = diff_rows("expected", "actual")
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count each row's occurrences, for comparisons that ignore order but preserve duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: Columns | str
) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` may be a DDL string like "id int, name string"."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(to_arrow_table(rows, schema), to_ddl(schema))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Capturing ``explain`` output is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    counts_df = df.select(spark_partition_id().alias("id")).groupBy("id").count()
    return counts_df.agg(F.max("count")).first()[0]
