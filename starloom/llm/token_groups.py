"""Task-local operations on shingle sets and their groups for the Jaccard similarity join.

A *token* is the 64-bit hash of a shingle. A group stores the union of its members' tokens once,
plus one bitmap per member that marks which of those tokens it contains.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_PRODUCT = 8192


@dataclass(frozen=True)
class Similarity:
    """The shingle ``width`` in words, and the Jaccard ``threshold`` at which two texts match."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive and the threshold above 0, at most 1"
            )

    def tokens(self, text: bytes) -> np.ndarray:
        """Return sorted distinct tokens. Lowercasing and whitespace splitting are ASCII-only."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.width, len(words))
        num_shingles = len(words) - width + 1
        shingle_hashes = word_hashes[:num_shingles].copy()
        for offset in range(1, width):
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_hashes ^= shingle_hashes >> 32
            shingle_hashes += word_hashes[offset : offset + num_shingles]
        return _distinct(shingle_hashes.view(np.int64))

    def reaches(self, overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Check whether overlap / total meets the threshold, using integer arithmetic."""
        return overlap * self.threshold.denominator >= total * self.threshold.numerator


@dataclass
class Group:
    """Token sets stored as their union and a membership matrix, ``holds[member, token]``."""

    union: np.ndarray
    holds: np.ndarray

    @classmethod
    def of(cls, token_sets: list[np.ndarray]) -> "Group":
        """Build a group from sorted token sets."""
        union = _distinct(np.concatenate(token_sets))
        membership = np.zeros((len(token_sets), len(union)), bool)
        for row, tokens in zip(membership, token_sets):
            row[np.searchsorted(union, tokens)] = True
        return cls(union, membership)

    @classmethod
    def unpack(cls, union: np.ndarray, bits: bytes) -> "Group":
        """Deserialize a group from the output of ``pack``."""
        rows = np.frombuffer(bits, np.uint8).reshape(-1, (len(union) + 7) // 8)
        return cls(union, np.unpackbits(rows, axis=1, count=len(union)).view(bool))

    def pack(self) -> tuple[np.ndarray, bytes]:
        """Serialize the group as its token union and bit-packed membership matrix."""
        return self.union, np.packbits(self.holds, axis=1).tobytes()

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each member."""
        return np.count_nonzero(self.holds, axis=1)

    def links_to(self, target: "Group", config: Similarity) -> tuple[np.ndarray, ...]:
        """Return matching pairs as three arrays: member index, target member index and similarity.

        A member's overlap with the target's union is an upper bound on its overlap with any target
        member. Exact overlaps are computed only for members whose bound meets the threshold.
        """
        _, self_cols, target_cols = np.intersect1d(
            self.union, target.union, True, return_indices=True
        )
        shared_membership = self.holds[:, self_cols]
        upper_bounds = np.count_nonzero(shared_membership, axis=1)
        candidates = np.flatnonzero(config.reaches(upper_bounds, self.sizes))
        if not len(candidates):
            return candidates, candidates, np.empty(0)
        overlaps = _overlaps(
            shared_membership[candidates], target.holds[:, target_cols]
        )
        union_sizes = self.sizes[candidates, None] + target.sizes - overlaps
        matches = np.nonzero(config.reaches(overlaps, union_sizes))
        return (
            candidates[matches[0]],
            matches[1],
            overlaps[matches] / union_sizes[matches],
        )

    def search_keys(
        self, frequencies: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, ...]:
        """Return the prefix-filter tokens used to find matches in other groups.

        ``frequencies`` counts the groups containing each token of the union. A prefix token can be
        the rarest token that a member shares with a match. In that case, only it and more frequent
        tokens can overlap, which bounds the size of the match. Each token is returned with that
        bound (*reach*) and a flag (*listed*) for whether the match can be the larger of the two.
        """
        order = np.argsort(frequencies, kind="stable")
        ratio = 1 + 1 / threshold
        max_match_sizes = np.zeros(len(order), np.int64)
        allows_larger = np.zeros(len(order), bool)
        for row, size in zip(self.holds, self.sizes.tolist()):
            prefix = order[row[order]][: size - math.ceil(threshold * size) + 1]
            max_overlaps = size - np.arange(len(prefix))
            size_bounds = max_overlaps * ratio.numerator // ratio.denominator - size
            max_match_sizes[prefix] = np.maximum(max_match_sizes[prefix], size_bounds)
            allows_larger[prefix] |= size_bounds >= size
        is_key = (max_match_sizes > 0) & (frequencies > 1)
        return self.union[is_key], max_match_sizes[is_key], allows_larger[is_key]


def find_connected_sets(
    token_sets: list[np.ndarray], config: Similarity
) -> Iterator[np.ndarray]:
    """Yield the indices of each connected component in the similarity graph of a few sets."""
    labels = np.arange(len(token_sets))
    if len(token_sets) > 1:
        group = Group.of(token_sets)
        src, dst, _ = group.links_to(group, config)
        while (labels[src] != labels[dst]).any():
            np.minimum.at(labels, src, labels[dst])
            labels = labels[labels]
    return (np.flatnonzero(labels == label) for label in _distinct(labels))


def _overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, left.shape[1], _COLUMNS_PER_PRODUCT):
        columns = np.s_[:, start : start + _COLUMNS_PER_PRODUCT]
        product = left[columns].astype(np.float32) @ right[columns].astype(np.float32).T
        counts += product.astype(np.int64)
    return counts


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
