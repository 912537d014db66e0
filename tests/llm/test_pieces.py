"""Test the backtracking encoder and the decoder against the sentencepiece library."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starloom.llm.jobs import SENTENCEPIECE_MODEL_FILE
from starloom.llm.pieces import PieceCodec, PieceModel
from starloom.llm.word_cache import ID_TYPE, WordCache
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    tokenizer_file,
)

PATH = tokenizer_file(SENTENCEPIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=PATH)
CODEC = PieceCodec(Path(PATH).read_bytes())

thorough_settings = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)
piece_id_strategy = st.integers(0, REFERENCE_TOKENIZER.get_piece_size() - 1)
joined_pieces_strategy = st.lists(
    piece_id_strategy.map(REFERENCE_TOKENIZER.id_to_piece), max_size=12
).map("".join)


@thorough_settings
@given(st.text() | st.text(" ▁ae-=.\n", max_size=80) | joined_pieces_strategy)
def test_encoding_matches_sentencepiece(text):
    assert CODEC.encode([text])[0].tolist() == REFERENCE_TOKENIZER.encode(
        text, add_eos=True
    )


@thorough_settings
@given(
    st.lists(
        piece_id_strategy
        | st.integers(0, 262)
        | st.just(REFERENCE_TOKENIZER.piece_to_id("▁")),
        max_size=8,
    )
)
def test_decoding_matches_sentencepiece(ids):
    assert CODEC.decode(np.array(ids, int)) == REFERENCE_TOKENIZER.decode(ids)


@pytest.mark.parametrize("unit", [" ", "a", "-", "ab", "的"])
def test_merge_tie_breaking_in_repeated_text_matches_sentencepiece(unit):
    for count in [*range(70), 20_001]:
        text = f"x{unit * count}y"
        assert CODEC.encode([text], add_end=False)[
            0
        ].tolist() == REFERENCE_TOKENIZER.encode(text)


def test_full_vocabulary_encoding_matches_sentencepiece():
    text = "\n".join(
        map(
            REFERENCE_TOKENIZER.id_to_piece, range(REFERENCE_TOKENIZER.get_piece_size())
        )
    )
    assert CODEC.encode([text], add_end=False)[
        0
    ].tolist() == REFERENCE_TOKENIZER.encode(text)


def test_edge_case_rows_round_trip(spark):
    model = PieceModel.load(PATH)
    encoded_df = create_edge_case_documents(spark).withColumn(
        "ids", model.encode("text")
    )
    rows = encoded_df.select(
        "text", "ids", model.decode("ids"), model.round_trip("text")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, ids, decoded, round_trip in rows:
        assert ids == REFERENCE_TOKENIZER.encode(text or "", add_eos=True)
        assert decoded == (text or "").replace("▁", " ") and round_trip == (
            ids,
            decoded,
        )
    assert documents(spark, []).select(model.encode("text")).collect() == []


def test_decoding_skips_null_ids(spark):
    ids_df = spark.sql("SELECT explode(array(NULL, array(NULL, 272))) AS ids")
    assert ids_df.select(PieceModel.load(PATH).decode("ids")).collect() == [
        ("",),
        ("the",),
    ]


def test_word_cache_eviction_does_not_change_results():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return [np.array(len(word), ID_TYPE).tobytes() for word in words]

    cache = WordCache(encode_as_lengths, most_bytes=200)
    for size in [*range(1, 60)] * 2:
        encoded = cache.ids(pa.array([["x" * size, "x", "x" * size], []]))
        assert [ids.tolist() for ids in encoded] == [[size, 1, size], []]
    assert cache_misses.count(b"x") == 1 and len(cache_misses) > 100
