"""End-to-end tests for each CLI step, from input files to output files. All text is synthetic."""

import pytest
from pyspark.errors import AnalysisException

from starloom.llm.cli import main
from starloom.llm.jobs import WORD_TOKENIZER_FILE
from tests.comparing import create_df
from tests.llm.corpora import documents, generate_text, tokenizer_file


@pytest.fixture
def apply(spark, tmp_path):
    def run_step(step, input_df, *options):
        input_df.write.parquet(f"{tmp_path}/in")
        main([step, f"{tmp_path}/in", f"{tmp_path}/out", *map(str, options)])
        return sorted(spark.read.parquet(f"{tmp_path}/out").collect())

    return run_step


def test_extract_converts_pages_to_documents(spark, apply):
    page = (
        7,
        "https://example.org/a",
        "<nav>Home</nav><article><p>A  story.</p></article>",
    )
    [doc] = apply(
        "extract", create_df(spark, [page], "page_id bigint, url string, html string")
    )
    assert (doc.doc_id, doc.text) == (7, "A story.")


@pytest.mark.parametrize("step", ["drop-poor", "drop-toxic"])
def test_filter_trains_on_separate_table(spark, apply, tmp_path, step):
    def make_text(n):
        return (
            generate_text(n, 90)
            if n % 4
            else generate_text(n, 90).upper().replace(".", " BLOCKHEAD!!")
        )

    labels = [(n, int(n % 4 > 0), int(n % 4 == 0)) for n in range(80)]
    create_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels"
    )
    documents(spark, [(n, make_text(n)) for n in range(80)]).write.parquet(
        f"{tmp_path}/known"
    )
    options = "--labels", tmp_path / "labels", "--train-on", tmp_path / "known"
    unseen_rows = [(n, make_text(n)) for n in (100, 101)]
    assert apply(step, documents(spark, unseen_rows), *options) == unseen_rows[1:]


def test_exact_deduplication_keeps_highest_doc_id(spark, apply):
    rows = [(1, "same"), (2, "same"), (3, "other")]
    assert apply("drop-copies", documents(spark, rows)) == rows[1:]


def test_near_deduplication_uses_similarity_options(spark, apply):
    rows = [(1, "x y"), (2, "a b c"), (3, "c b d")]
    options = ("--words", 1, "--threshold", 0.5)
    assert apply("drop-near-copies", documents(spark, rows), *options) == rows[:2]


def test_mask_does_not_overwrite_existing_output(spark, apply, tmp_path):
    assert apply("mask", documents(spark, [(1, "Ask ann@example.org")])) == [
        (1, "Ask <EMAIL>")
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["mask", f"{tmp_path}/in", f"{tmp_path}/out"])


def test_pack_respects_sequence_capacity(spark, apply):
    options = "--tokenizer", tokenizer_file(WORD_TOKENIZER_FILE), "--capacity", 8
    sequences = apply("pack", documents(spark, [(1, "the " * 10)]), *options)
    assert [(len(row.ids), row.lengths) for row in sequences] == [(32, [8]), (32, [3])]
