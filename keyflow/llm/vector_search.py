"""Approximate nearest neighbours by largest inner product, with balanced posting lists.

Centroids are fitted on a bounded sample; every vector is posted to the list of
its nearest centroid and, if it lies near a boundary, to further lists.  A
query walks a neighbour graph of the centroids in memory, keeps the lists whose
centroid is not much farther than the nearest one, and is compared there with
exact inner products.  If these lists hold too few vectors, the next nearest are
read too.  Lists over twice the mean size are dealt to blocks.

Inner products become distances by one more coordinate, which brings all
vectors to the length of the longest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import stored, table

#: Bounds of what the driver holds: vectors to fit centroids on, and centroids.
SAMPLE, MOST_LISTS = 16_384, 2_048
#: Vectors for each list, as far as the bound on lists allows.
PER_LIST = 256
#: A vector is posted to lists within this ratio of its nearest centroid's distance, and to so many at most.
POST_RATIO, POST_MOST = 1.1, 4
#: A query reads lists within this ratio of the nearest centroid's distance, and so many at most.
READ_RATIO, READ_MOST = 1.35, 64


def fit_centroids(sample: np.ndarray, count: int, seed: int = 5, rounds: int = 10) -> np.ndarray:
    """k-means whose rounds replace the centroids of the smallest clusters by members of those over twice the mean size."""
    rng, sample = np.random.default_rng(seed), np.unique(sample, axis=0)
    count = min(count, len(sample))
    centroids = sample[rng.choice(len(sample), count, replace=False)]
    for left in range(rounds - 1, -1, -1):
        nearest = (sample @ centroids.T - (centroids**2).sum(1) / 2).argmax(1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        large = np.flatnonzero(sizes > 2 * len(sample) / count)
        if left > 1:
            for small, big in zip(np.argsort(sizes, kind="stable")[: len(large)], large, strict=True):
                centroids[small] = sample[rng.choice(np.flatnonzero(nearest == big))]
    return centroids


class CentroidGraph:
    """Centroids linked to their nearest ones, searched best first."""

    def __init__(self, centroids: np.ndarray, links: int = 24):
        self.centroids = centroids
        gaps = (centroids**2).sum(1) - 2 * centroids @ centroids.T
        np.fill_diagonal(gaps, np.inf)
        near = np.argsort(gaps, axis=1)[:, :links]
        both = [set(row.tolist()) for row in near]
        for i, row in enumerate(near):
            for j in row:
                both[j].add(i)
        self.links = [np.array(sorted(x), np.int64) for x in both]
        self.entries = np.arange(0, len(centroids), max(1, len(centroids) // 16))

    def search(self, query: np.ndarray, most: int, ratio: float) -> np.ndarray:
        """The nearest centroids found, within ``ratio`` of the distance of the nearest."""
        seen = np.zeros(len(self.centroids), bool)
        found: list[tuple[float, int]] = []
        waiting: list[tuple[float, int]] = []
        new = self.entries
        while True:
            seen[new] = True
            for gap, i in zip(((self.centroids[new] - query) ** 2).sum(1).tolist(), new.tolist(), strict=True):
                if len(found) < most or gap < -found[0][0]:
                    heapq.heappush(waiting, (gap, i))
                    heapq.heappush(found, (-gap, i))
                    if len(found) > most:
                        heapq.heappop(found)
            if not waiting or (len(found) == most and waiting[0][0] > -found[0][0]):
                break
            links = self.links[heapq.heappop(waiting)[1]]
            new = links[~seen[links]]
        least = min(-g for g, _ in found)
        return np.array([i for g, i in found if -g <= ratio**2 * least + 1e-12], np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Bring vectors to equal length by one more coordinate."""
    return np.c_[vectors, np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(1)))]


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _post(centroids: np.ndarray, longest: float):
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                x = _lift(_matrix(part["embedding"]), longest)
                gaps = np.maximum(0, (x**2).sum(1)[:, None] + (centroids**2).sum(1) - 2 * x @ centroids.T)
                most = min(POST_MOST, len(centroids))
                near = np.argpartition(gaps, most - 1, axis=1)[:, :most]
                close = np.take_along_axis(gaps, near, 1)
                row, place = np.nonzero(close <= POST_RATIO**2 * close.min(1)[:, None] + 1e-12)
                rows = part.take(pa.array(row))
                yield pa.record_batch([pa.array(near[row, place].astype(np.int32)), rows["vec_id"], rows["embedding"]], names=["list", "vec_id", "embedding"])

    return post


def _enough(lists: np.ndarray, query: np.ndarray, centroids: np.ndarray, held: np.ndarray, least: int) -> np.ndarray:
    """``lists``, and if they hold fewer than ``least`` vectors, the nearest ones that do and those not much farther."""
    if held[lists].sum() >= least:
        return lists
    gaps = ((centroids - query) ** 2).sum(1)
    order = np.argsort(gaps, kind="stable")
    needed = min(int(np.searchsorted(np.cumsum(held[order]), least)) + 1, len(order))
    close = int(np.searchsorted(gaps[order], READ_RATIO**2 * gaps[order[needed - 1]], side="right"))
    return np.union1d(lists, order[: max(needed, min(close, READ_MOST))])


def _route(centroids: np.ndarray, longest: float, held: np.ndarray, least: int):
    """Send each query to its lists; ``held`` counts each vector in one of the lists that have it."""
    graph = CentroidGraph(centroids)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["embedding"])
            for at in range(0, len(x), 1000):
                # Only a query's direction matters for its order of inner products.
                part = x[at : at + 1000] * (longest / np.sqrt((x[at : at + 1000] ** 2).sum(1)))[:, None]
                lists = [_enough(graph.search(q, READ_MOST, READ_RATIO), q, centroids, held, least) for q in np.c_[part, np.zeros(len(part))]]
                rows = batch.take(pa.array(at + np.repeat(np.arange(len(part)), [len(x) for x in lists])))
                yield pa.record_batch([pa.array(np.concatenate(lists).astype(np.int32)), rows["query"], rows["embedding"]], names=["list", "query", "embedding"])

    return route


def _compare(k: int):
    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if queries.num_rows and rows.num_rows:
            ids, first = np.unique(rows["vec_id"].to_numpy(), return_index=True)
            x = _matrix(rows["embedding"].combine_chunks())[first]
            keys = queries["query"].to_numpy()
            for at in range(0, len(keys), 256):
                scores = _matrix(queries["embedding"].slice(at, 256).combine_chunks()) @ x.T
                for key, own in zip(keys[at : at + 256].tolist(), scores, strict=True):
                    if len(own) > 4 * k:
                        some = np.flatnonzero(own >= np.partition(own, len(own) - k)[len(own) - k])
                        found = _top(ids[some], own[some], k)
                    else:
                        found = _top(ids, own, k)
                    out.append((key, *(a.tolist() for a in found)))
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.list_(pa.int64())), pa.array(columns[2], pa.list_(pa.float64()))], names=["query", "ids", "scores"])

    return compare


def _merge(k: int):
    def merge(group: pa.Table) -> pa.Table:
        ids, first = np.unique(np.concatenate(group["ids"].to_pylist()).astype(np.int64), return_index=True)
        ids, scores = _top(ids, np.concatenate(group["scores"].to_pylist())[first], k)
        return pa.table([pa.repeat(group["query"][0], len(ids)), ids, scores], names=["query", "vec_id", "score"])

    return merge


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query the ``k`` vectors found with the largest inner product, itself left out.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id.  Vectors that are
    null or all zero, or that hold a null, NaN or infinite component, and rows
    without an id take no part; repeated rows count once.  All others must
    have the same number of components.
    """
    finite = F.expr("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and x = x and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    vectors, queries = (df.select(F.col("vec_id").cast("long"), "embedding").where(F.coalesce(finite, F.lit(False))) for df in (vectors, queries))
    squares = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    count, longest = vectors.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    if not count:
        return vectors.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0D as score").limit(0)
    sample = np.array([r[0] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(SAMPLE).collect()], np.float64)
    centroids = fit_centroids(_lift(sample, longest), min(MOST_LISTS, count // PER_LIST + 1))

    posted = stored(vectors.mapInArrow(_post(centroids, longest), "list int, vec_id long, embedding array<float>"), "posting-lists")
    sizes = {r["list"]: r["count"] for r in posted.groupBy("list").count().collect()}
    held = np.zeros(len(centroids), np.int64)
    for r in posted.groupBy("vec_id").agg(F.min("list").alias("list")).groupBy("list").count().collect():
        held[r["list"]] = r["count"]
    full = max(64, 2 * sum(sizes.values()) // len(sizes))
    blocks = F.array(*(F.lit(sizes.get(i, 0) // full + 1) for i in range(len(centroids))))
    blocks = F.element_at(blocks, F.col("list") + 1)

    # Equal queries are searched once, with one neighbour more, as each leaves itself out.
    asked = queries.withColumn("query", F.xxhash64("embedding"))
    distinct = asked.groupBy("query").agg(F.first("embedding").alias("embedding"))
    routed = distinct.mapInArrow(_route(centroids, longest, held, k + 1), "list int, query long, embedding array<float>")
    routed = routed.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = posted.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
    near = routed.groupBy("list", "block").cogroup(rows.groupBy("list", "block")).applyInArrow(_compare(k + 1), "query long, ids array<long>, scores array<double>")
    best = near.groupBy("query").applyInArrow(_merge(k + 1), "query long, vec_id long, score double")
    pairs = asked.select(F.col("vec_id").alias("query_id"), "query").distinct().join(best, "query").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for each one whose id is divisible by 20."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
