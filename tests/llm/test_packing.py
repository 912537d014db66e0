"""Test that sequence packing preserves all tokens, adds little padding and balances attention cost."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.jobs import WORD_TOKENIZER_FILE
from starloom.llm.packing import Packing, assemble_sequences, plan_placements, pack
from starloom.llm.tokenizing import TokenizerFile
from tests.comparing import to_multiset, max_partition_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    tokenizer_file,
)

REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER_FILE))
TOKENIZER = TokenizerFile.load(tokenizer_file(WORD_TOKENIZER_FILE))
SMALL_PACKING = Packing(capacity=64, break_even=64, pool_bytes=4000)

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
FRAGMENTS = [*" \n\x01\x1c\x85\xa0\u0301aΣİ7.,)", "'s", "<|endoftext|>"]


def ids_of(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<i4").tolist()


@thorough_settings
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert [[*ids, 1] for ids in TOKENIZER.encoder()(texts)] == list(map(ids_of, texts))


@thorough_settings
@given(st.lists(st.integers(1, 200), max_size=40))
def test_each_chunk_is_assigned_to_lowest_cost_sequence_with_capacity(lengths):
    sequences = range(-(-sum(lengths) // SMALL_PACKING.capacity))
    used_capacity = Counter()
    cost = Counter()
    placed_tokens = Counter()
    for sequence, offset, document, start, length in plan_placements(
        lengths, SMALL_PACKING
    ):
        candidates = [
            seq
            for seq in sequences
            if used_capacity[seq] + length <= SMALL_PACKING.capacity
        ]
        assert sequence in candidates and cost[sequence] == min(
            cost[seq] for seq in candidates
        )
        assert offset == used_capacity[sequence] and length > 0
        used_capacity[sequence] += length
        cost[sequence] += SMALL_PACKING.cost(length)
        placed_tokens.update(
            (document, position) for position in range(start, start + length)
        )
    assert placed_tokens == Counter(
        (n, position) for n, size in enumerate(lengths) for position in range(size)
    )


def test_costs_are_more_balanced_than_with_naive_concatenation():
    lengths = random.Random(0).choices(range(1, 40), k=2000)
    balanced_costs = Counter()
    concatenated_costs = Counter()
    for placement in plan_placements(lengths, SMALL_PACKING):
        balanced_costs[placement.sequence] += SMALL_PACKING.cost(placement.length)
    token_doc_ids = np.repeat(range(len(lengths)), lengths)
    for (sequence, _), size in Counter(
        zip(np.arange(len(token_doc_ids)) // 64, token_doc_ids)
    ).items():
        concatenated_costs[sequence] += SMALL_PACKING.cost(size)
    assert (
        np.std(list(balanced_costs.values()))
        < np.std(list(concatenated_costs.values())[:-1]) / 2
    )


def test_documents_can_be_reconstructed_from_sequences(spark):
    texts = [generate_text(n, 1 + n % 70) for n in range(200)]
    docs = documents(spark, enumerate(texts))
    chunks = pack(docs, TOKENIZER, SMALL_PACKING)
    assert to_multiset(
        pack(docs.repartition(5), TOKENIZER, SMALL_PACKING)
    ) == to_multiset(chunks)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(chunks, SMALL_PACKING).collect()
    }
    assert set(map(len, sequences.values())) == {SMALL_PACKING.capacity}
    restored = defaultdict(list)
    for chunk in sorted(chunks.collect()):
        assert chunk.start == len(restored[chunk.doc_id])
        restored[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert restored == dict(enumerate(map(ids_of, texts)))
    assert sum(map(len, restored.values())) > 0.96 * SMALL_PACKING.capacity * len(
        sequences
    )


@pytest.mark.parametrize(
    ("tokens", "width"), [(1, 1), (15, 64), (16, 16), (17, 64), (64, 64)]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, tokens, width):
    text = "the " * (tokens - 1)
    [sequence] = assemble_sequences(
        pack(documents(spark, [(1, text)]), TOKENIZER, SMALL_PACKING), SMALL_PACKING
    ).collect()
    assert unpack_token_ids(sequence.ids) == ids_of(text) + [0] * (width - tokens)


def test_every_token_of_edge_case_rows_is_packed_once(spark):
    chunks = pack(create_edge_case_documents(spark), TOKENIZER).collect()
    expected = Counter(
        (doc_id, token) for doc_id, text in EDGE_CASE_ROWS for token in ids_of(text)
    )
    assert (
        Counter(
            (chunk.doc_id, token)
            for chunk in chunks
            for token in unpack_token_ids(chunk.ids)
        )
        == expected
    )
    assert pack(documents(spark, []), TOKENIZER).collect() == []


@pytest.mark.parametrize(
    "ids", [range(3000), [7] * 3000], ids=["copies", "repeated rows"]
)
def test_duplicate_texts_get_distinct_positions(spark, as_if_large, ids):
    chunks = pack(
        documents(spark, [(n, generate_text(1, 9)) for n in ids]),
        TOKENIZER,
        SMALL_PACKING,
    )
    positions = to_multiset(chunks["sequence_id", "offset"])
    assert set(positions.values()) == {1} and len(positions) >= len(ids)
    assert len(set(ids)) == 1 or max_partition_rows(chunks) < len(positions) / 3
