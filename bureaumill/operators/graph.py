"""Graph algorithms implemented with joins and aggregations.

Nodes that share a value, such as an address, are linked through that value rather than pairwise,
so the cost stays linear even when a third of all nodes share one. Each iteration is checkpointed
to shared storage, which truncates the lineage and tolerates executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bureaumill.operators.frames import union_all
from bureaumill.operators.joins import join_summary
from bureaumill.sources.scratch import checkpoint, scratch_space


def label_connected_components(links: DataFrame) -> DataFrame:
    """Label each node in the (node, link) rows with its connected ``component``.

    The label is an arbitrary node of the component. Nodes that share no link are omitted.

    Each iteration merges every node into its first neighbour in a pseudo-random order, which
    shrinks the graph by a constant factor regardless of topology (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Each order is used for two iterations, which
    collapses any star graph.
    """
    hubs = links.groupBy("link").agg(F.min("node").alias("other"))
    with scratch_space(links.sparkSession) as scratch:
        edges = scratch.stage(_to_undirected_edges(join_summary(links, hubs, ["link"])))
        mappings = []
        for iteration in count():
            if mappings and edges.isEmpty():
                break
            mappings.append(
                scratch.stage(_find_min_neighbours(edges, seed=iteration // 2))
            )
            edges = scratch.stage(_contract_edges(edges, mappings[-1]))

        # Compose mappings in reverse, so each join is only as large as that iteration's graph.
        labels = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = labels.toDF("component", "final")
            labels = mapping.join(final_labels, "component", "left").select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return checkpoint(labels)


def find_nearest_sources(
    links: DataFrame, sources: DataFrame, max_hops: int
) -> DataFrame:
    """Return (node, hops, source) for each node within ``max_hops`` shared links of a source.

    Ties are broken by the smallest ``source``. The search is breadth-first, so each iteration
    expands only the current frontier. ``links`` is scanned in every iteration.
    """
    start_nodes = sources.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("source")
    )
    levels = [checkpoint(start_nodes.distinct())]
    while len(levels) <= max_hops and not levels[-1].isEmpty():
        frontier_links = links.join(levels[-1], "node")
        link_sources = frontier_links.groupBy("link").agg(
            F.min("source").alias("source")
        )
        # A neighbour of the frontier can only be in the previous, current or next level.
        visited = union_all(levels[-2:]).select("node")
        next_level = (
            join_summary(links, link_sources, ["link"])
            .groupBy("node")
            .agg(F.lit(len(levels)).alias("hops"), F.min("source").alias("source"))
            .join(visited, "node", "left_anti")
        )
        levels.append(checkpoint(next_level))
    return union_all(levels)


def find_root_ancestors(parents: DataFrame) -> DataFrame:
    """Return each node's root ancestor as ``top``, given (node, parent) rows with unique nodes.

    The root is the first ancestor whose parent is null or unknown. A chain that enters a cycle
    resolves to the cycle's smallest node. Pointer jumping doubles the depth covered per iteration.
    """
    known_nodes = parents.select(
        F.col("node").alias("parent"), F.col("node").alias("ancestor")
    )
    with scratch_space(parents.sparkSession) as scratch:
        chains = scratch.stage(
            parents.join(known_nodes, "parent", "left").select(
                "node",
                F.coalesce("ancestor", "node").alias("ancestor"),
                F.col("node").alias("least"),
                F.lit(False).alias("is_closed"),
            )
        )
        # A chain is closed if it has the same minimum node as its ancestor's chain, meaning it has
        # reached a cycle. Once every chain ends in a closed one, all cycles are fully traversed.
        # A root without a parent is treated as a self-loop.
        while True:
            chains = scratch.stage(
                _join_ancestor_chains(chains).select(
                    "node",
                    "onward.ancestor",
                    F.least("least", "onward.least").alias("least"),
                    (F.col("least") == F.col("onward.least")).alias("is_closed"),
                    F.col("onward.is_closed").alias("ends_closed"),
                )
            )
            if chains.filter(~F.col("ends_closed")).isEmpty():
                break
        return checkpoint(
            _join_ancestor_chains(chains).select(
                "node", F.col("onward.least").alias("top")
            )
        )


def _to_undirected_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate (node, other) pairs regardless of direction, and drop self-loops."""
    cols = ("node", "other")
    edges = pairs.filter(F.col("node") != F.col("other"))
    return edges.select(
        F.least(*cols).alias("node"), F.greatest(*cols).alias("other")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest seeded hash among itself and its neighbours."""
    node_is_min = F.xxhash64("node", F.lit(seed)) <= F.xxhash64("other", F.lit(seed))
    min_endpoint = (
        F.when(node_is_min, F.col("node")).otherwise(F.col("other")).alias("first")
    )
    candidates = edges.select(
        min_endpoint, F.explode(F.array("node", "other")).alias("node")
    )
    min_neighbour = F.min_by("first", F.xxhash64("first", F.lit(seed)))
    return candidates.groupBy("node").agg(min_neighbour.alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    other_mapping = mapping.toDF("other", "far")
    relabelled_edges = edges.join(mapping, "node").join(other_mapping, "other")
    return _to_undirected_edges(
        relabelled_edges.select("component", "far").toDF("node", "other")
    )


def _join_ancestor_chains(chains: DataFrame) -> DataFrame:
    """Self-join each node to the chain that starts at its ancestor."""
    lookup = chains.select("node", F.struct("ancestor", "least", "is_closed")).toDF(
        "via", "onward"
    )
    return chains.join(lookup, F.col("ancestor") == F.col("via"))
