"""SentencePiece encoding and decoding for BPE models, using backtracking.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is *compatible*:
re-encoding their concatenated text gives the same two pieces. The encoder therefore needs no merge
queue. It takes the longest piece that an Aho-Corasick automaton matches at the current position,
falls back to shorter ones until one is compatible with the previous piece, and backtracks when none
is. A bitset of failed positions keeps the search linear.

The sentencepiece library is only used to read the model and to check support with a probe text.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from starloom.llm.documents import sanitize_text
from starloom.llm.word_cache import ID_TYPE, WordCache, split_trailing_punctuation
from starloom.llm.workers import map_values

_SPACE_MARK = "▁"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")
_PROBE_TEXT = (
    "  Unbelievably,   the ﬁrst Ｔokenization\tof 2025\n took  ½ s \U0001fae0 "
)
_PAIR_CACHE_SIZE = 300_000


@dataclass(frozen=True)
class PieceModel:
    """Column functions for a SentencePiece model. Null is treated as an empty text or id array."""

    proto: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a local model file, which must be BPE with byte fallback and no normalization."""
        model = cls(Path(path).read_bytes())
        reference = SentencePieceProcessor(model_proto=model.proto)
        [ids] = _load_codec(model.proto).encode([_PROBE_TEXT], add_end=False)
        if ids.tolist() != reference.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a merge-type model that leaves text as it is"
            )
        return model

    def encode(self, text: Column | str, add_end: bool = True) -> Column:
        """Encode the full text to token ids, appending the EOS id unless ``add_end`` is false."""

        def encode_batch(texts: list[str]) -> list[np.ndarray]:
            return _load_codec(self.proto).encode(texts, add_end)

        return map_values(sanitize_text(text), encode_batch, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. Null ids are skipped; out-of-vocabulary ids raise."""
        non_null_ids = coalesce(array_compact(ids), F.array()).cast("array<int>")
        return map_values(
            non_null_ids,
            lambda batch: map(_load_codec(self.proto).decode, batch),
            "string",
        )

    def round_trip(self, text: Column | str, add_end: bool = True) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

        def round_trip_batch(texts: list[str]) -> Iterator[tuple]:
            codec = _load_codec(self.proto)
            return ((ids, codec.decode(ids)) for ids in codec.encode(texts, add_end))

        return map_values(
            sanitize_text(text), round_trip_batch, "ids array<int>, decoded string"
        )


class PieceCodec:
    """An encoder and decoder for one model, with lookup tables built once per Python worker."""

    def __init__(self, proto: bytes):
        model = SentencePieceProcessor(model_proto=proto)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._texts = [model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in ids]
        self._sizes = list(map(len, self._texts))
        self._ids = {
            self._texts[i]: i
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        self._scores = {text: model.get_score(i) for text, i in self._ids.items()}
        self._shorter = list(map(self._longest_prefix, self._texts))
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        spans_words = any(
            _SPACE_MARK in _mark_word_boundaries(text)[1:] for text in self._ids
        )
        if spans_words or not all(map(model.is_byte, self._byte_ids)):
            raise ValueError(
                "the model must fall back to bytes, and no piece may span two words"
            )
        self._end = np.array([model.eos_id()], ID_TYPE)

        self._automaton = ahocorasick.Automaton()
        for text, i in self._ids.items():
            self._automaton.add_word(text, (len(text) - 1, i))
        self._automaton.make_automaton()
        self._alphabet = frozenset(text for text in self._ids if len(text) == 1)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._remerges)
        self._words = WordCache(lambda words: map(self._encode_word, words))

        self._silent = np.array([model.is_control(i) for i in ids])
        self._surfaces = np.array([text.encode() for text in self._texts], object)
        self._surfaces[self._silent] = b""
        self._surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte, i in enumerate(self._byte_ids):
            self._surfaces[i] = bytes([byte])

    def encode(self, texts: list[str], add_end: bool = True) -> list[np.ndarray]:
        """Encode each text to token ids. No piece spans words, so words are encoded separately."""
        normalized = (text and " " + text.replace(_SPACE_MARK, " ") for text in texts)
        delimited = pa.array(map(_mark_word_boundaries, normalized), pa.string())
        encoded = self._words.ids(pc.split_pattern(delimited, _SPACE_MARK))
        return (
            [np.concatenate([ids, self._end]) for ids in encoded]
            if add_end
            else encoded
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids, omitting control tokens and replacing each invalid byte with U+FFFD."""
        if ids.min(initial=0) < 0:
            raise IndexError("a piece id is negative")
        is_control = self._silent[ids]
        runs = np.split(self._surfaces[ids], np.flatnonzero(is_control))
        text = "".join(_decode_utf8(b"".join(run.tolist())) for run in runs)
        has_dummy_prefix = text and self._texts[ids[is_control.argmin()]].startswith(
            " "
        )
        return text[1:] if has_dummy_prefix else text

    def _encode_word(self, word_bytes: bytes) -> bytes:
        """Encode a word to packed token ids, using byte fallback for unknown characters."""
        word, ids, start = word_bytes.decode(), [], 0
        if not self._alphabet.issuperset(word):
            for pos, character in enumerate(word):
                if character not in self._alphabet:
                    ids += self._backtrack(word[start:pos])
                    ids += (self._byte_ids[byte] for byte in character.encode())
                    start = pos + 1
        return array("i", ids + self._backtrack(word[start:])).tobytes()

    def _backtrack(self, text: str) -> list[int]:
        lengths = self._sizes
        prefix_ids = self._shorter
        is_compatible = self._compatible
        # Matches are ordered by end position, so the longest match at each start is written last.
        longest_match = {
            last - offset: piece_id
            for last, (offset, piece_id) in self._automaton.iter(text)
        }
        failed = bytearray(len(text) // 8 + 1)
        ids, pos, piece_id = [], 0, longest_match.get(0)
        while pos < len(text):
            if piece_id is None:
                failed[pos >> 3] |= 1 << (pos & 7)
                pos -= lengths[ids[-1]]
                piece_id = prefix_ids[ids.pop()]
                continue
            end = pos + lengths[piece_id]
            if failed[end >> 3] >> (end & 7) & 1 or (
                ids and not is_compatible(ids[-1], piece_id)
            ):
                piece_id = prefix_ids[piece_id]
            else:
                ids.append(piece_id)
                pos, piece_id = end, longest_match.get(end)
        return ids

    def _remerges(self, left_id: int, right_id: int) -> bool:
        """Return whether re-merging two pieces' characters, best score first, reproduces them."""
        pair = [self._texts[left_id], self._texts[right_id]]
        symbols = list(pair[0] + pair[1])
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -np.inf:
                break
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == pair

    def _longest_prefix(self, text: str) -> int | None:
        prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
        return next(
            (self._ids[prefix] for prefix in prefixes if prefix in self._ids), None
        )


@lru_cache(maxsize=1)
def _load_codec(proto: bytes) -> PieceCodec:
    return PieceCodec(proto)


def _mark_word_boundaries(text: str) -> str:
    """Insert a marker before each word and its leading spaces. Normalized text has no markers."""
    marked = text.replace(" ", f"{_SPACE_MARK} ").replace(f" {_SPACE_MARK}", " ")
    return split_trailing_punctuation(marked, _SPACE_MARK)


def _decode_utf8(encoded: bytes) -> str:
    try:
        return encoded.decode()
    except UnicodeDecodeError:
        return encoded.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
