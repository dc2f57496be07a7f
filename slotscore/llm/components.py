"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscore.llm.storage import stored

# Nodes that a task brings together before it starts afresh.
NODES_AT_ONCE = 1 << 19


def _star_rows(parent: dict[int, int]) -> pa.RecordBatch:
    """Every node but the roots, in ascending order, with its root."""
    pairs = []
    for node in sorted(parent):
        # A parent is smaller than its node, so its own root is known by now.
        parent[node] = parent[parent[node]]
        if parent[node] != node:
            pairs.append((node, parent[node]))
    nodes, roots = zip(*pairs, strict=True) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["a", "b"])


def _joined_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the same nodes as the task's rows, as stars around
    the smallest node."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        if len(parent) > NODES_AT_ONCE:
            yield _star_rows(parent)
            parent.clear()
    yield _star_rows(parent)


def _drawn_together(links: DataFrame) -> DataFrame:
    """Fewer links that connect the same nodes."""
    return stored(links.repartition("a", "b").mapInArrow(_joined_in_task, "a long, b long"), "links")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.distinct().agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _stars(directed: DataFrame, keep: F.Column) -> DataFrame:
    """Link every kept neighbour ``b`` of ``a`` to the least node around ``a``."""
    least = directed.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
    return directed.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("_least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a``, ``b``), the
    root being the component's smallest node.

    Every task first joins what its own links connect.  Then two rewrites
    alternate that keep components but pull every node towards the smallest one
    it can see, until the links are stars around the roots.
    A node with very many neighbours is only ever a join key whose other side
    is one row.
    """
    edges = _drawn_together(links.where("a <> b").select("a", "b"))
    before = _state(edges)
    while True:
        large = _stars(_both_ways(edges), F.col("b") > F.col("a"))
        up = large.where("a <> b")
        downward = up.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = downward.groupBy("a").agg(F.min("b").alias("_least"))
        small = downward.join(least, "a")
        small = small.where("b <> _least").select(F.col("b").alias("a"), F.col("_least").alias("b")).union(
            least.select("a", F.col("_least").alias("b"))
        )
        edges = _drawn_together(small)
        state = _state(edges)
        if state == before:
            break
        before = state
    edges = edges.distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
