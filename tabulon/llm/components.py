"""Connected components of large graphs, and streams of grouped rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.workers import send_package
from tabulon.session import cut_lineage


EDGES_PER_TASK = 20_000


class Forest:
    """Union-find over any hashable items; the smallest item of a tree is its root."""

    def __init__(self):
        self.parent: dict = {}

    def root(self, x):
        parent = self.parent
        top = x
        while (above := parent.get(top, top)) != top:
            top = above
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    def link(self, a, b) -> bool:
        """Joins two trees; False if they were one already."""
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        low, high = (a, b) if a < b else (b, a)
        self.parent[high] = low
        self.parent.setdefault(low, low)
        return True


def _shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's own edges as stars around the smallest node of each tree."""
    for edges in batches:
        forest = Forest()
        for a, b in zip(edges.a.tolist(), edges.b.tolist()):
            forest.link(a, b)
        nodes = np.array([x for x in forest.parent if forest.root(x) != x], np.int64)
        yield pd.DataFrame({"a": np.array([forest.root(x) for x in nodes.tolist()], np.int64), "b": nodes})


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with an edge.

    Edges may repeat, run either way or join a node to itself.  Each task first
    shortens the edges that it holds.  Then every node hands its larger, and in
    turn its smaller, neighbours to the smallest one, until all that remains
    are stars around the components' smallest nodes.  Only minima per node are
    shuffled by node; a node with very many edges is joined, not gathered.  Steps
    run in as many tasks as the edges need, since most graphs are small.
    """
    send_package(edges.sparkSession)
    edges = edges.select(F.col(a).cast("bigint").alias("a"), F.col(b).cast("bigint").alias("b")).filter("a != b")
    edges = edges.mapInPandas(_shorten, "a bigint, b bigint")
    edges = cut_lineage(edges.distinct())  # used several times below; what finds the edges runs once
    tasks = 1 + edges.count() // EDGES_PER_TASK
    moved = True
    while moved:
        # a < b throughout.  Larger neighbours b of each node a go to a's smallest neighbour.
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.filter("b > a").join(lowest, "a").coalesce(tasks).groupBy(F.col("m").alias("a"), "b").agg(
            F.max(F.col("m") != F.col("a")).alias("moved"))
        # Smaller neighbours a of each node b, and b itself, go to the smallest.
        lowest = edges.groupBy("b").agg(F.min("a").alias("m"))
        edges = edges.join(lowest, "b").coalesce(tasks).withColumn("moved", F.col("moved") | (F.col("m") != F.col("a")))
        ends = F.explode(F.when(F.col("m") == F.col("a"), F.array("b")).otherwise(F.array("a", "b")))
        edges = edges.select(F.col("m").alias("a"), ends.alias("b"), "moved")
        edges = cut_lineage(edges.groupBy("a", "b").agg(F.max("moved").alias("moved")).coalesce(tasks))
        moved = edges.filter("moved").limit(1).count() > 0
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows equal in ``keys`` of a sorted stream, one at a time.

    Many small groups are cheaper to walk through this way than to pass to a
    function each.
    """
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch[k].to_numpy() for k in keys]
        changed = np.zeros(len(batch) - 1, bool)
        for c in columns:
            changed |= c[1:] != c[:-1]
        cuts = np.flatnonzero(changed) + 1
        if waiting and any(waiting[-1][k].iat[-1] != c[0] for k, c in zip(keys, columns)):
            yield pd.concat(waiting) if len(waiting) > 1 else waiting[0]
            waiting = []
        starts = [0, *cuts.tolist()]
        for start, end in zip(starts[:-1], starts[1:]):
            part = batch.iloc[start:end]
            if waiting:
                yield pd.concat([*waiting, part])
                waiting = []
            else:
                yield part
        waiting.append(batch.iloc[starts[-1]:])
    if waiting:
        yield pd.concat(waiting) if len(waiting) > 1 else waiting[0]
