"""Brute-force reference implementations for logic that can't be expressed in SQL."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def connected_components(edges: Iterable[tuple[str, Hashable]]) -> list[set[str]]:
    """Return the sets of nodes transitively connected by shared keys, given (node, key) pairs."""
    nodes_by_key = defaultdict(set)
    keys_by_node = defaultdict(set)
    for node, key in edges:
        nodes_by_key[key].add(node)
        keys_by_node[node].add(key)
    components, unvisited = [], set(keys_by_node)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            neighbors = (
                nodes_by_key.pop(key, set())
                for n in frontier
                for key in keys_by_node[n]
            )
            frontier = set().union(*neighbors) - component
        unvisited -= component
        components.append(component)
    return components
