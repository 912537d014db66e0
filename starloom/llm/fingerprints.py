"""Document fingerprints as threshold-scaled sketches, built from SQL functions alone.

A sketch keeps every shingle hash that lies in the lowest 1/``scale`` of the hash range (Irber et
al., "Lightweight compositional analysis of metagenomes with FracMinHash", 2022). All documents thus
sample the same shingles, and a sketch grows with its text. So, unlike sketches of a fixed size, it
tells how much of a paragraph is contained in a book, and the union of sketches is the sketch of the
union. A text with no hash below the threshold keeps its smallest, so that only a text without words
has an empty sketch.

Sketches are sorted arrays of bigint. Only those of the same scale and width can be compared. A null
text or sketch counts as empty. Everything here is a column expression, evaluated row by row.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    concat,
    conv,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

SCALE = 8
SHINGLE_WORDS = 5

_HASH_BITS = 60


def build_sketch(
    text: Column | str, scale: int = SCALE, width: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a text's lower-cased ``width``-word shingles; fewer words are one shingle."""

    def hashes(words: Column) -> Column:
        def shingle_at(start: Column) -> Column:
            digest = xxhash64(*(get(words, start + place) for place in range(width)))
            return shiftrightunsigned(digest, 64 - _HASH_BITS)

        starts = sequence(lit(0), greatest(size(words) - width, lit(0)))
        return when(size(words) > 0, transform(starts, shingle_at))

    return _downsample_hashes(
        _evaluate_once(regexp_extract_all(lower(text), lit(r"\S+"), 0), hashes), scale
    )


def merge_sketches(*sketches: Column | str, scale: int = SCALE) -> Column:
    """The sketch of the union of the sketched sets."""
    return _downsample_hashes(concat(*map(_empty_if_null, sketches)), scale)


def estimate_containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has; 1 if there are none."""
    return coalesce(
        try_divide(_intersection_size(part, whole), size(_empty_if_null(part))),
        lit(1.0),
    )


def estimate_jaccard(one: Column | str, other: Column | str) -> Column:
    """The estimated Jaccard similarity of two texts; 1 if both are empty."""
    sizes = size(_empty_if_null(one)) + size(_empty_if_null(other))
    share = _evaluate_once(
        _intersection_size(one, other),
        lambda common: try_divide(common, sizes - common),
    )
    return coalesce(share, lit(1.0))


def serialize_sketch(hashes: Column | str, scale: int = SCALE) -> Column:
    """A sketch as a string: its scale, a colon, and its hashes in hexadecimal between commas."""
    digits = transform(_empty_if_null(hashes), lambda value: F.hex(value))
    return concat(lit(f"{scale}:"), array_join(digits, ","))


def deserialize_sketch(fingerprint: Column | str) -> Column:
    """The sketch that ``to_text`` wrote."""
    digits = regexp_extract_all(fingerprint, lit("[:,]([0-9A-F]+)"), 1)
    return _empty_if_null(
        transform(digits, lambda value: conv(value, 16, 10).cast("bigint"))
    )


def _downsample_hashes(hashes: Column, scale: int) -> Column:
    threshold = (1 << _HASH_BITS) // scale

    def lowest(values: Column) -> Column:
        highest = greatest(array_min(values), lit(threshold - 1))
        return _evaluate_once(
            highest, lambda bound: F.filter(values, lambda value: value <= bound)
        )

    return sort_array(array_distinct(_evaluate_once(_empty_if_null(hashes), lowest)))


def _intersection_size(one: Column | str, other: Column | str) -> Column:
    return size(array_intersect(_empty_if_null(one), _empty_if_null(other)))


def _empty_if_null(hashes: Column | str) -> Column:
    return coalesce(hashes, array().cast("array<bigint>"))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. Named inside a lambda, it would be evaluated for every element."""
    return transform(array(value), use)[0]
