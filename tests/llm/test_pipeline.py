"""Test the output of each corpus pipeline stage. The toxic text and email address are synthetic."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from starloom.sources.scratch import materialize
from tests.comparing import to_multiset, create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCS = {n: generate_text(n, 150) for n in range(100, 180)}
TOXIC_DOCS = {
    n: generate_text(n, 150).replace(".\n", " blockhead.\n") for n in range(200, 230)
}
EXACT_COPY, NEAR_COPY, PERSONAL = 300, 301, 302
EDGE_CASE_DOCS = {
    EXACT_COPY: CLEAN_DOCS[100],
    NEAR_COPY: CLEAN_DOCS[101] + " One more.",
    PERSONAL: generate_text(302, 50) + " Write to ann@example.org.",
}


def write_inputs(spark, data_dir, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each stage."""
    rows = [*(CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS).items(), *EDGE_CASE_ROWS]
    labels = [(n, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS if n % 4]
    data_dir = write_inputs(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], data_dir)))
    return tables


def test_all_stages_except_last_preserve_schema(results):
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])


@pytest.mark.parametrize(
    ("stage", "changed"),
    [
        (0, TOXIC_DOCS),
        (1, [100, 1, 4, None, None]),
        (2, [NEAR_COPY, 2**62 + 1]),
        (3, [PERSONAL]),
    ],
)
def test_stage_affects_only_expected_rows(results, stage, changed):
    affected_rows = to_multiset(results[stage]) - to_multiset(results[stage + 1])
    assert to_multiset(row[:1] for row in affected_rows.elements()) == to_multiset(
        zip(changed)
    )


def test_remaining_documents_are_redacted_and_packed(results):
    redacted_row = results[-2].filter(col("doc_id") == PERSONAL).first()
    assert redacted_row.text.endswith(
        "Write to <EMAIL>."
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert to_multiset(results[-1].filter("start = 0")[["doc_id"]]) == to_multiset(
        results[-2][["doc_id"]]
    )


def test_empty_input_produces_no_chunks(spark, tmp_path):
    chunks = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], []))
    assert "sequence_id" in chunks.columns and chunks.isEmpty()
