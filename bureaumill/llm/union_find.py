"""Connected components using union-find."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bureaumill.operators.graph import label_connected_components
from bureaumill.operators.joins import join_summary
from bureaumill.sources.scratch import ScratchSpace

LINKS_PER_TASK = 500_000


class UnionFind:
    """Disjoint sets of ids, each rooted at its smallest member."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of the node's set, using path halving."""
        parents = self.parents
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    def union(self, node: int, other: int) -> bool:
        """Merge the sets of two nodes. Return False if they were already in the same set."""
        min_root, max_root = sorted((self.find(node), self.find(other)))
        self.parents[max_root] = min_root
        return min_root != max_root


def find_connected_components(
    edges_df: DataFrame, scratch: ScratchSpace, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (node, component) rows, where the component is the smallest id reachable from the node.

    ``edges_df`` holds materialized (node, other) edges. Each task reduces a bounded partition of
    the edges to a spanning forest. With multiple tasks, trees that share a node are merged by joins.
    """
    n_tasks = edges_df.count() // edges_per_task + 1
    forests_df = scratch.stage(
        edges_df.repartition(n_tasks).mapInArrow(
            _build_spanning_forest, "node long, link long"
        )
    )
    if n_tasks == 1:
        return forests_df.toDF("node", "component")
    merged_df = label_connected_components(forests_df).toDF("node", "tree")
    component_ids_df = merged_df.groupBy("tree").agg(F.min("node").alias("component"))
    return scratch.stage(
        join_summary(merged_df, component_ids_df, ["tree"]).drop("tree")
    )


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    union_find = UnionFind()
    for batch in batches:
        for node, other in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            union_find.union(node, other)
    if nodes := list(union_find.parents):
        yield pa.record_batch(
            {"node": nodes, "link": [union_find.find(node) for node in nodes]}
        )
