"""Simple tree matching (Yang, 1991), exact for sibling lists of any length.

Identical subtrees share a shape id, so each pair of shapes is compared once. The common prefix and
suffix of two lists are matched directly, which preserves optimality. The remainder is aligned in
linear space (Hirschberg, 1975) and in time proportional to the product of the two lengths.
"""

from collections.abc import Hashable, Sequence
from typing import Protocol

import numpy as np

# One entry per matched child of a node: (child index, slot index, matching of their children).
Matching = list[tuple[int, int, "Matching"]]
Shapes = tuple[int, ...]


class Tree(Protocol):
    """A labelled node with ordered children."""

    label: Hashable
    children: Sequence["Tree"]


def match_trees(slot: Tree, node: Tree) -> tuple[int, Matching]:
    """Return (size, matching) for a maximum matching that preserves parents and sibling order."""
    matcher = _Matcher()
    return matcher.match(matcher.shape_of(slot), matcher.shape_of(node))


class _Matcher:
    def __init__(self) -> None:
        self._numbers: dict[tuple[Hashable, Shapes], int] = {}
        self._shapes: list[tuple[Hashable, Shapes]] = []
        self._matched: dict[tuple[int, int], tuple[int, Matching]] = {}

    def shape_of(self, tree: Tree) -> int:
        shape = tree.label, tuple(map(self.shape_of, tree.children))
        if shape not in self._numbers:
            self._numbers[shape] = len(self._shapes)
            self._shapes.append(shape)
        return self._numbers[shape]

    def match(self, slot: int, node: int) -> tuple[int, Matching]:
        (slot_label, slots), (node_label, children) = (
            self._shapes[slot],
            self._shapes[node],
        )
        if slot_label != node_label:
            return 0, []
        if (slot, node) not in self._matched:
            total, matching = 1, []
            for child_idx, slot_idx in self._pair(slots, children):
                match_count, child_matching = self.match(
                    slots[slot_idx], children[child_idx]
                )
                total += match_count
                matching.append((child_idx, slot_idx, child_matching))
            self._matched[slot, node] = total, matching
        return self._matched[slot, node]

    def _pair(self, slots: Shapes, children: Shapes) -> list[tuple[int, int]]:
        """Return an optimal order-preserving alignment as (child index, slot index) pairs."""
        min_len = min(len(slots), len(children))
        prefix_len = next(
            (k for k in range(min_len) if slots[k] != children[k]), min_len
        )
        suffix_len = next(
            (k for k in range(min_len) if slots[~k] != children[~k]), min_len
        )
        # Template nodes occur at both ends, so split an overlapping prefix and suffix midway.
        prefix_len = min(prefix_len, max(min_len - suffix_len, (min_len + 1) // 2))
        suffix_len = min(suffix_len, min_len - prefix_len)
        child_end = len(children) - suffix_len
        slot_end = len(slots) - suffix_len
        middle = self._halve(slots[prefix_len:slot_end], children[prefix_len:child_end])
        return [
            *((k, k) for k in range(prefix_len)),
            *(
                (prefix_len + child_idx, prefix_len + slot_idx)
                for child_idx, slot_idx in middle
            ),
            *((child_end + k, slot_end + k) for k in range(suffix_len)),
        ]

    def _halve(self, slots: Shapes, children: Shapes) -> list[tuple[int, int]]:
        if not slots or not children:
            return []
        if len(children) == 1:
            scores = [self.match(slot, children[0])[0] for slot in slots]
            return [(0, scores.index(max(scores)))] if any(scores) else []
        mid = len(children) // 2
        forward_scores = self._scores(slots, children[:mid])
        backward_scores = self._scores(slots[::-1], children[mid:][::-1])[::-1]
        split_idx = int(np.argmax(forward_scores + backward_scores))
        left = self._pair(slots[:split_idx], children[:mid])
        right = self._pair(slots[split_idx:], children[mid:])
        return left + [
            (mid + child_idx, split_idx + slot_idx) for child_idx, slot_idx in right
        ]

    def _scores(self, slots: Shapes, children: Shapes) -> np.ndarray:
        """Return the maximum matching size between ``children`` and each prefix of ``slots``."""
        shape_to_idx = {shape: idx for idx, shape in enumerate(set(slots))}
        shape_indices = np.array([shape_to_idx[shape] for shape in slots])
        dp_row = np.zeros(len(slots) + 1, np.int64)
        for child in children:
            gains = np.array([self.match(shape, child)[0] for shape in shape_to_idx])[
                shape_indices
            ]
            np.maximum.accumulate(
                np.maximum(dp_row[1:], dp_row[:-1] + gains), out=dp_row[1:]
            )
        return dp_row
