"""Jobs that run the operators on a directory's ``documents``, ``labels`` and ``pages`` tables.

Each job reports on every input row. Large outputs, such as token IDs, are returned as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from starloom.llm import quality, toxicity
from starloom.llm.documents import read_input, text_bytes
from starloom.llm.exact_duplicates import mark_exact_duplicates
from starloom.llm.main_text import extract_main_text
from starloom.llm.near_duplicates import JaccardJoin
from starloom.llm.packing import pack
from starloom.llm.pieces import PieceModel
from starloom.llm.pii import fit_pii
from starloom.llm.pii_labelers import BASE_KINDS
from starloom.llm.tokenizing import TokenizerFile
from starloom.llm.training import held_out

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path; the directory defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout set."""
    return read_input(spark, data_dir, "labels").filter(~held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels and score every document."""
    docs = read_input(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read_training_labels(spark, data_dir))
    return _build_predictions(docs, model.score(), quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels and score every document."""
    docs = read_input(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    return _build_predictions(docs, model.score(), toxicity.THRESHOLD)


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and decode it again."""
    model = PieceModel.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    docs = read_input(spark, data_dir, "documents")
    return docs.select("doc_id", model.round_trip("text").alias("trip")).select(
        "doc_id",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts_df = extract_main_text(read_input(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group size and which document is kept."""
    digest = sha2(text_bytes(), 256).alias("text_sha256")
    return mark_exact_duplicates(
        read_input(spark, data_dir, "documents"), carry=[digest]
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 80% Jaccard similarity on 5-word shingles."""
    return JaccardJoin(read_input(spark, data_dir, "documents")).components()


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document and count the spans of each base kind."""
    docs = read_input(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return docs.select("doc_id", fit_pii(docs).spans().alias("spans")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each chunk."""
    return pack_with_checksums(
        read_input(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack`` on the documents and add a CRC32 checksum of each chunk's ``ids``."""
    chunks_df = pack(
        docs,
        TokenizerFile.load(resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)),
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
