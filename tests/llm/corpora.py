"""Small document corpora for tests. All text is synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "handle document kept keep_id group_size score label draw pool name value first root token "
    "count ids start length spans host tree cohort n_tokens _twin_handle _left_salt"
).split()

_SYLLABLES = [
    "an",
    "ble",
    "co",
    "der",
    "é",
    "ing",
    "lo",
    "ment",
    "ra",
    "sch",
    "tion",
    "ul",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else word
        separator = ".\n" if i % 30 == 29 else ". " if i % 10 == 9 else " "
        parts.append((word.capitalize() if i % 10 == 0 else word) + separator)
    return "".join(parts).rstrip(". \n") + "."


LONG_TEXT = generate_text(-1, 60_000)

# Covers null and duplicate IDs, duplicate rows and texts, and null, empty, blank and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "Two words"),
    (4, "Two words"),
    (4, generate_text(4, 40)),
    (None, generate_text(4, 40)),
    (None, generate_text(5, 40)),
    (None, None),
    (-7, "\x00 😀 ▁ 漢字 <|endoftext|>"),
    (2**62 + 1, LONG_TEXT),
    (9, LONG_TEXT + " End."),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, which every operator must tolerate."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with the conflicting columns added."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def connect_documents_db(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view of the documents table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return conn


def tokenizer_file(filename: str) -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))
