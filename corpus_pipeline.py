"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve the input schema, regardless of column names. Every stage treats null text as
empty, processes text of any length without truncation, and returns an empty result for empty
input.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.documents import read_input
from starloom.llm.exact_duplicates import drop_exact_duplicates
from starloom.llm.jobs import pack_with_checksums, read_training_labels
from starloom.llm.near_duplicates import JaccardJoin
from starloom.llm.pii import fit_pii, redact
from starloom.llm.toxicity import drop_toxic, fit_toxicity
from starloom.sources.scratch import new_scratch_folder, short_lived_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``.

    Classification uses only the text, so ids may be null or duplicated.
    """
    model = fit_toxicity(
        read_input(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null ids rank last."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null ids rank last.

    Texts with no words never match and are all kept, though duplicate rows are kept only once.
    """
    return JaccardJoin(docs).deduplicated()


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return redact(docs, fit_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, regardless of id, into 2,048-token sequences; return one row per chunk."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared scratch."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = new_scratch_folder(spark, name)
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs
