"""Brute-force reference implementations of the algorithms under test."""

from collections.abc import Iterable


def within_one_edit(left: str, right: str) -> bool:
    """Return whether the Levenshtein distance between two strings is at most 1."""
    distances = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_distances, distances = distances, [row]
        for column, right_char in enumerate(right):
            substitution_cost = prev_distances[column] + (left_char != right_char)
            distances.append(
                min(
                    substitution_cost,
                    prev_distances[column + 1] + 1,
                    distances[column] + 1,
                )
            )
    return distances[-1] <= 1


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
