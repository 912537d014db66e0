"""A serializable wrapper for ``tokenizers`` definition files, for use on executors.

If a tokenizer discards whitespace and splits words from punctuation, a word's token ids do not
depend on its context. In that case, each distinct word is encoded once and cached, which avoids
encoding every text in full.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from starloom.llm.documents import sanitize_text
from starloom.llm.word_cache import ID_TYPE, WordCache, split_trailing_punctuation
from starloom.llm.workers import map_values

Encoder = Callable[[list[str]], list[np.ndarray]]

_SEPARATOR = b" \x01 "
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's\ta  test,\r\n e.g., of\x0b12 \x0c words... "


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition. No special tokens are added, and null text is treated as empty."""

    name: str
    definition: str

    @classmethod
    def load(cls, path: str) -> "TokenizerFile":
        """Read a local ``.json`` file."""
        return cls(Path(path).stem, Path(path).read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The tokenizer name and a content hash of its definition."""
        return f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:8]}"

    def encoder(self) -> Encoder:
        """Return a function that encodes texts as token ids, cached per Python worker."""
        return _build_encoder(self.definition)

    def count(self, text: Column | str = "text") -> Column:
        """Count the tokens in the full text."""
        return map_values(
            sanitize_text(text), lambda texts: map(len, self.encoder()(texts)), "bigint"
        )


@lru_cache(maxsize=4)
def _build_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(_encode, tokenizer)
    separator_ids = encode(_SEPARATOR.decode())
    if len(separator_ids) == 1:
        cached_encoder = partial(
            _encode_with_cache,
            WordCache(partial(_encode_words, encode, separator_ids[0])),
        )
        if np.array_equal(cached_encoder([_PROBE_TEXT])[0], encode(_PROBE_TEXT)):
            return cached_encoder
    return lambda texts: list(map(encode, texts))


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


def _encode_with_cache(cache: WordCache, texts: list[str]) -> list[np.ndarray]:
    pretokenized = pa.array(
        [split_trailing_punctuation(text, " ") for text in texts], pa.string()
    )
    return cache.ids(pc.ascii_split_whitespace(pretokenized))


def _encode_words(
    encode: Callable[[str], np.ndarray], separator: int, words: list[bytes]
) -> Iterator[bytes]:
    """Encode words in batches, or individually if a word in the batch yields the separator id."""
    for offset in range(0, len(words), _WORDS_PER_CALL):
        batch = words[offset : offset + _WORDS_PER_CALL]
        ids = encode((_SEPARATOR.join(batch) + _SEPARATOR).decode())
        ends = (np.flatnonzero(ids == separator) * ID_TYPE.itemsize).tolist()
        if len(ends) == len(batch):
            encoded, starts = ids.tobytes(), [
                0,
                *(end + ID_TYPE.itemsize for end in ends),
            ]
            yield from (encoded[start:end] for start, end in zip(starts, ends))
        else:
            yield from (encode(word.decode()).tobytes() for word in batch)
