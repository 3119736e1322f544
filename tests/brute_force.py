"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

from collections.abc import Iterable


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        current_row = [i]
        for j, b in enumerate(right, 1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (a != b),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def least_connected[Node](edges: Iterable[tuple[Node, Node]]) -> dict[Node, Node]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components: dict[Node, set[Node]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
