"""A cache of token ids per word, since most words in a corpus are repeats."""

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype("<i4")

_ENTRIES_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_TRAILING_PUNCTUATION_PATTERNS = {
    mark: re.compile(rf"\{mark}(?<=[a-z].)") for mark in ".,"
}


def split_trailing_punctuation(text: str, separator: str) -> str:
    """Split trailing full stops and commas from words to reduce the number of distinct words."""
    for mark, pattern in _TRAILING_PUNCTUATION_PATTERNS.items():
        text = pattern.sub(separator + mark, text)
    return text


class WordCache:
    """Encodes texts word by word, calling ``encode`` only for cache misses.

    ``encode`` takes UTF-8 words and returns each word's ids as the bytes of an ``ID_TYPE`` array.
    A full cache evicts its newest entries, since frequent words tend to appear early.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[bytes]],
        most_bytes: int = 32 * 1024 * 1024,
    ):
        self._encode = encode
        self._most_bytes = most_bytes
        self._known = _ENTRIES_SCHEMA.empty_table()

    def ids(self, texts: pa.ListArray) -> list[np.ndarray]:
        """Return the token ids of each text, where a text is a list of words."""
        words = pc.dictionary_encode(texts.flatten().cast(pa.binary()))
        ids = self._look_up(words.dictionary).take(words.indices)
        ids_per_text = pc.binary_join(pa.ListArray.from_arrays(texts.offsets, ids), b"")
        # The cache grows by copying, and Arrow's allocator would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()
        return [np.frombuffer(encoded, ID_TYPE) for encoded in ids_per_text.to_pylist()]

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        hits = self._known.filter(pc.is_in(self._known["word"], unique_words))
        misses = unique_words.filter(pc.invert(pc.is_in(unique_words, hits["word"])))
        new_entries = pa.table(
            [misses, list(self._encode(misses.to_pylist()))], schema=_ENTRIES_SCHEMA
        )
        self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        while self._known.nbytes > self._most_bytes:
            self._known = self._known.slice(0, len(self._known) * 3 // 4)
        entries = pa.concat_tables([hits, new_entries])
        return (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(unique_words, entries["word"]))
        )
