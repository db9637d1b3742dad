"""Connected components of an edge table, by alternating star contraction.

Each step points every node's neighbours at the smallest node around, so
chains shorten by half or more and the edges end as one star per component.
Steps use grouped minima, which combine before the shuffle, and equi-joins,
so a component with a third of all nodes is no single task.  Before the first
step each task joins up the edges that it happens to hold, much as a partial
aggregate does; if one task holds them all, no step is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.storage import stored

#: Edges that a task joins up at once, which bounds its memory.
HELD_EDGES = 1 << 21


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.least(F.min("parent"), F.first("node")).alias("root"))
    return both.where("parent > node").join(least, "node").select(F.col("parent").alias("node"), F.col("root").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("parent").alias("root"))
    moved = edges.join(least, "node").where("parent != root").select(F.col("parent").alias("node"), F.col("root").alias("parent"))
    return moved.union(least.select("node", F.col("root").alias("parent")))


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from all other nodes of each component of the edges a-b to its smallest node."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    root, (a, b) = np.arange(len(nodes)), places.reshape(2, -1)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if np.array_equal(low, high):
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]


def _joined_up(edges: DataFrame) -> DataFrame:
    """Edges with the same components, where those of one task form stars."""

    def joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = (np.concatenate([batch[c].to_numpy() for batch in held]) for c in ("node", "parent"))
        return pa.record_batch(list(stars(*ends)), names=["node", "parent"])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= HELD_EDGES:
                yield joined(held)
                held = []
        if held:
            yield joined(held)

    return edges.mapInArrow(join_up, "node long, parent long")


def _unfinished(edges: DataFrame) -> bool:
    """Whether some node has two parents, or is itself a parent."""
    ends = edges.select("node", F.lit(1).alias("up")).union(edges.select("parent", F.lit(0)))
    seen = ends.groupBy("node").agg(F.sum("up").alias("parents"), F.min("up").alias("least"))
    return bool(seen.agg(F.bool_or(F.expr("parents > 1 or parents = 1 and least = 0"))).first()[0])


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``parent`` (the component's smallest node), for all nodes but the smallest.

    ``edges`` has two columns of node ids; loops, repeated edges, either
    direction and null ends are fine (a null end is no edge).
    """
    a, b = (F.col(c).cast("long") for c in edges.columns[:2])
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges = stored(_joined_up(edges.distinct()), "edges")
    while _unfinished(edges):
        edges = stored(_small_star(_large_star(edges)).distinct(), "edges")
    return edges
