"""Apply one step of corpus preparation to a Parquet table, and write the result to a new folder."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import exact_duplicates, packing, pii, quality, toxicity
from starloom.llm.main_text import extract_main_text
from starloom.llm.near_duplicates import JaccardJoin
from starloom.llm.token_groups import Similarity
from starloom.llm.tokenizing import TokenizerFile
from starloom.session import build_session

Step = Callable[[DataFrame, Namespace], DataFrame]


def extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Turn web pages (page_id, url, html) into documents (doc_id, url, text)."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def drop_poor(docs: DataFrame, args: Namespace) -> DataFrame:
    """Learn quality from the labelled documents, and keep those that reach the threshold."""
    model = quality.fit_quality(*_read_training_tables(docs, args))
    return docs.filter(model.score() >= args.threshold)


def drop_toxic(docs: DataFrame, args: Namespace) -> DataFrame:
    """Learn toxicity from the labelled documents, and keep those below the threshold."""
    model = toxicity.fit_toxicity(*_read_training_tables(docs, args))
    return toxicity.drop_toxic(docs, model, args.threshold)


def drop_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the largest id of each distinct text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the smallest id of each group of texts that share most of their word shingles."""
    return JaccardJoin(docs, Similarity(args.words, args.threshold)).deduplicated()


def mask(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace personal data by placeholders."""
    return pii.redact(docs, pii.fit_pii(docs))


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    layout = packing.Packing(capacity=args.capacity, end_id=args.end_id)
    return packing.assemble_sequences(
        packing.pack(docs, TokenizerFile.load(args.tokenizer), layout), layout
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one step. An output folder that exists already is an error, and is left alone."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.step(spark.read.parquet(args.input), args).write.parquet(args.output)


def _read_training_tables(
    docs: DataFrame, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    read = docs.sparkSession.read.parquet
    return read(args.train_on) if args.train_on else docs, read(args.labels)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom.llm", description=__doc__)
    steps = parser.add_subparsers(required=True, metavar="STEP")

    def add(step: Step) -> ArgumentParser:
        name = step.__name__.replace("_", "-")
        summary = inspect.getdoc(step)
        options = steps.add_parser(name, help=summary, description=summary)
        options.set_defaults(step=step)
        options.add_argument("input", metavar="INPUT")
        options.add_argument("output", metavar="OUTPUT")
        return options

    add(extract)
    for step, threshold in (
        (drop_poor, quality.THRESHOLD),
        (drop_toxic, toxicity.THRESHOLD),
    ):
        options = add(step)
        options.add_argument("--labels", required=True, metavar="PATH")
        options.add_argument(
            "--train-on", metavar="PATH", help="labelled texts; default: INPUT"
        )
        options.add_argument("--threshold", type=float, default=threshold)
    add(drop_copies)
    options = add(drop_near_copies)
    options.add_argument(
        "--words", type=int, default=Similarity.width, help="per shingle"
    )
    options.add_argument("--threshold", type=Fraction, default=Similarity.threshold)
    add(mask)
    options = add(pack)
    options.add_argument("--tokenizer", required=True, metavar="FILE")
    options.add_argument("--capacity", type=int, default=packing.Packing.capacity)
    options.add_argument("--end-id", type=int, default=packing.Packing.end_id)
    return parser
