"""Tests for graph algorithms against pure Python reference implementations."""

import random
from collections import defaultdict

import pytest

from bureaumill.operators.frames import create_lookup_df
from bureaumill.operators.graph import (
    label_connected_components,
    find_nearest_sources,
    find_root_ancestors,
)
from tests.brute_force import connected_components


def random_links(seed: int, num_nodes: int, num_rows: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (f"n{rng.randrange(num_nodes)}", f"l{rng.randrange(num_nodes)}")
        for _ in range(num_rows)
    ]


GRAPH_TOPOLOGIES = {
    "sorted chain": [
        (f"n{n + step:04}", f"l{n}") for n in range(1_500) for step in (0, 1)
    ],
    "one crowded link": [(f"n{n}", "crowd") for n in range(3_000)],
    "one crowded node": [
        (node, f"l{n}") for n in range(1_000) for node in ("zz", f"n{n}")
    ],
    "random": random_links(1, 1_000, 1_100),
    "no shared link": [("a", "x"), ("a", "x"), ("b", "y")],
}


@pytest.mark.parametrize("links", GRAPH_TOPOLOGIES.values(), ids=GRAPH_TOPOLOGIES)
def test_label_connected_components(spark, links):
    nodes_by_label = defaultdict(list)
    labels_df = label_connected_components(
        create_lookup_df(spark, links, "node string, link string")
    )
    for node, label in labels_df.collect():
        nodes_by_label[label].append(node)
    expected = [
        sorted(nodes) for nodes in connected_components(links) if len(nodes) > 1
    ]
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(expected)


def test_find_nearest_sources(spark):
    links = random_links(2, 300, 450)
    sources = ["n1", "n2", "n2", "n30", "n31", "unlinked"]
    expected = {source: (0, source) for source in sources}
    for hops in range(1, 5):
        candidates = sorted(
            (expected[visited_node][1], neighbor)
            for visited_node, link in links
            for neighbor, other_link in links
            if link == other_link and visited_node in expected
        )
        for source, node in candidates:
            expected.setdefault(node, (hops, source))

    actual_df = find_nearest_sources(
        create_lookup_df(spark, links, "node string, link string"),
        create_lookup_df(spark, zip(sources), "node string"),
        max_hops=4,
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        (n, *nearest) for n, nearest in expected.items()
    )


@pytest.mark.parametrize("length", [1, 2, 3, 8, 67])
def test_find_root_ancestors(spark, length):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(length)]
    cycle = [(f"l{n:02}", f"l{(n + 1) % length:02}") for n in range(length)]
    extra_edges = [("a", f"l{length // 2:02}"), ("top", None), ("child", "top")]
    roots_df = find_root_ancestors(
        create_lookup_df(
            spark, chain + cycle + extra_edges, "node string, parent string"
        )
    )
    assert dict(roots_df.collect()) == {
        **{node: f"c{length - 1}" for node, _ in chain},
        **{node: "l00" for node, _ in cycle},
        **{"a": "l00", "top": "top", "child": "top"},
    }
