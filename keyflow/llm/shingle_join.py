"""Similarity join of documents on their word shingles, with a prefix tree.

Two documents link when the Jaccard similarity of their shingle sets reaches a
percentage; the join returns each document's component of links.  It runs in
four steps, all exact:

1. *Filter.*  All shingles that a document shares with a partner occur in some
   other document, so a document with too few shared shingles has no partner.
   Shingles are ordered by hash, and for long sets only those below a fixed
   cut are sent, which still bounds the overlap.  Hashes travel packed.
2. *Prefix trees.*  The remaining sets meet in blocks that share a smallest
   hash.  A block stores its ordered sets in a prefix tree; a search carries
   the overlaps of many sets down shared prefixes, and a set leaves a subtree
   when the remaining lengths can't reach the similarity.  Hot keys are spread over many blocks.
3. *Rest.*  Links between components need a common shingle among the rarest
   that components share.  Documents connected by these form families, and
   each family is compared whole, part by part, with prefix trees again.
4. *Components* of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components, stars
from keyflow.llm.packed import bucket_count, lean_batches, lean_group, pack, record_batch, unpack
from keyflow.llm.storage import small_enough, stored, table
from keyflow.llm.textbytes import mix, shingle_sets

#: Sets up to this size are compared by all their hashes, longer ones by those below the cut.
SMALL_SET = 200
CUT = np.uint64(int(0.4 * 2**64))
#: A prefix tree holds at most so many sets and about so many shingles.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 20
#: Bytes that mark which of the sets searched for together have which shingle.
MARKS = 1 << 25
#: Shingles that a task posts at once, which bounds its memory.
HELD_SHINGLES = 1 << 20
#: The numbers of as many documents meet in one part as so many buckets have text of.
BUCKETS_PER_PART = 16

_POSTINGS = "bucket int, hashes binary, docs binary, numbers binary"
_COUNTS = "part int, docs binary, sizes binary, scores binary"


def _post(ids: list[int], sets: list[np.ndarray], percent: int, buckets: int) -> Iterator[tuple]:
    """Rows that tell each bucket of hashes which documents have them, and one that tells what each document needs."""
    docs, sizes = np.array(ids, np.int64), np.array([len(s) for s in sets], np.int64)
    below = np.array([np.searchsorted(s, CUT) for s in sets], np.int64)
    least = -(-percent * sizes // 100)
    need = np.where(sizes <= SMALL_SET, sizes, below) - (sizes - least)
    sent = np.where(sizes <= SMALL_SET * 100 // percent, sizes, below)
    hashes = np.concatenate([s[:k] for s, k in zip(sets, sent, strict=True)] or [np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(docs)), sent)
    order = np.argsort(hashes)
    hashes, owner = hashes[order], owner[order]
    shared = np.zeros(len(docs), np.int64)
    if len(hashes):
        # A hash that two documents of this batch have is counted here, and only its existence is sent on.
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        run = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(hashes)]))
        known = (np.diff(np.r_[first, len(hashes)]) > 1)[run]
        shared += np.bincount(owner[known], minlength=len(docs))
        once = np.zeros(len(hashes), bool)
        once[first] = True
        kept = ~known | once
        hashes, who, known = hashes[kept], docs[owner][kept], known[kept]
        bucket = (hashes >> np.uint64(32)).astype(np.int64) * buckets >> 32
        low = (hashes >> np.uint64(8)).astype(np.int64) & (2**40 - 1)
        edges = np.searchsorted(bucket, np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(edges)):
            x = slice(edges[b], edges[b + 1])
            here, own = low[x], ~known[x]
            # Hashes already known as shared go without documents.
            yield int(b), pack(here[own], 5), pack(who[x][own]), None
            if not own.all():
                yield int(b), pack(here[~own], 5), None, None
    yield int(docs[0] % buckets), None, pack(docs), pack(np.concatenate([sizes, shared - need]))


def _dealt(docs: np.ndarray, sizes: np.ndarray, scores: np.ndarray, parts: int) -> Iterator[tuple]:
    """Rows that tell each part of the documents their numbers."""
    part = (mix(docs.view(np.uint64)) >> np.uint64(32)).astype(np.int64) * parts >> 32
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(edges)):
        x = order[edges[p] : edges[p + 1]]
        yield int(p), pack(docs[x]), pack(sizes[x]), pack(scores[x])


def _count_shared(group: pa.Table, parts: int) -> pa.Table:
    """For one bucket: documents' numbers of hashes that occur in another, packed by part of the documents."""
    out = []
    posted: list[tuple] = []
    for hashes, docs, numbers in zip(*(group[c].to_pylist() for c in ("hashes", "docs", "numbers")), strict=True):
        docs = None if docs is None else unpack(docs)
        if hashes is None:
            sizes, scores = unpack(numbers).reshape(2, -1)
            out.append((docs, sizes, scores))
        else:
            hashes = unpack(hashes, 5)
            posted.append((hashes, np.zeros(len(hashes), np.int64) if docs is None else docs, np.full(len(hashes), docs is None)))
    if posted:
        hashes, docs, known = (np.concatenate(x) for x in zip(*posted, strict=True))
        order = np.argsort(hashes, kind="stable")
        hashes, docs, known = hashes[order], docs[order], known[order]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        shared = (np.maximum.reduceat(docs, first) != np.minimum.reduceat(docs, first)) | np.logical_or.reduceat(known, first)
        hits = docs[np.repeat(shared, np.diff(np.r_[first, len(hashes)])) & ~known]
        docs, counts = np.unique(hits, return_counts=True)
        out.append((docs, np.zeros(len(docs), np.int64), counts))
    return pa.Table.from_batches([record_batch(_COUNTS, list(_dealt(*(np.concatenate(x) for x in zip(*out, strict=True)), parts)))])


def _add_up(group: pa.Table) -> pa.Table:
    """For one part of the documents: the largest size and the sum of scores of each."""
    docs, sizes, scores = (np.concatenate([unpack(x) for x in group[c].to_pylist()]) for c in ("docs", "sizes", "scores"))
    order = np.argsort(docs, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(docs[order]) != 0])
    return pa.table([docs[order][first], np.maximum.reduceat(sizes[order], first), np.add.reduceat(scores[order], first)], names=["doc_id", "size", "score"])


def _shared_scores(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's set size, and a score that is negative if it can't have a partner."""
    buckets = bucket_count(docs)
    parts = -(-buckets // BUCKETS_PER_PART)
    counted = shingle_postings(docs, width, percent, buckets).groupBy("bucket").applyInArrow(lean_group(lambda group: _count_shared(group, parts)), _COUNTS)
    return counted.groupBy("part").applyInArrow(lean_group(_add_up), "doc_id long, size long, score long")


def shingle_postings(docs: DataFrame, width: int, percent: int, buckets: int) -> DataFrame:

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, held = batch["doc_id"].to_pylist(), [], 0
            for i, s in shingle_sets(batch["text"], width):
                found.append(s)
                held += len(s)
                if held >= HELD_SHINGLES or i == len(ids) - 1:
                    yield record_batch(_POSTINGS, list(_post(ids[i + 1 - len(found) : i + 1], found, percent, buckets)))
                    found, held = [], 0

    return docs.select("doc_id", "text").mapInArrow(lean_batches(post), _POSTINGS)


class PrefixTree:
    """Ordered sets of small integers in a tree of shared runs."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.root = self._node(0, len(sets), 0)

    def _node(self, low: int, high: int, depth: int) -> tuple:
        """(run, members, ranges of children, depth below the run, smallest and largest set size)"""
        a, b = self.sets[self.order[low]], self.sets[self.order[high - 1]]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[depth:n] != b[depth:n])
        end = depth + int(differ[0]) if len(differ) else n
        sizes = [len(self.sets[i]) for i in self.order[low:high]]
        inner = low
        while inner < high and sizes[inner - low] == end:
            inner += 1
        children, start = [], inner
        for k in range(inner + 1, high + 1):
            if k == high or self.sets[self.order[k]][end] != self.sets[self.order[start]][end]:
                children.append([start, k, None])
                start = k
        return a[depth:end], self.order[low:inner], children, end, min(sizes), max(sizes)

    def search(self, queries: list[np.ndarray], items: int) -> Iterator[tuple[int, np.ndarray]]:
        """For sets in the tree, the numbers of the queries whose similarity with them reaches the percentage.

        Queries go down the tree together, so each node is visited once for all
        that still need it.  Items are below ``items``.
        """
        some = max(1, MARKS // max(items, 1))
        for start in range(0, len(queries), some):
            for i, found in self._search(queries[start : start + some], items):
                yield i, found + start

    def _search(self, queries: list[np.ndarray], items: int) -> Iterator[tuple[int, np.ndarray]]:
        sizes, p = np.array([len(q) for q in queries]), self.percent
        owner = np.repeat(np.arange(len(queries)), sizes)
        flat, ends = np.concatenate(queries).astype(np.int64), np.cumsum(sizes)
        marks = np.zeros((items, len(queries)), np.uint8)
        marks[flat, owner] = 1
        flat += owner * items
        stack = [(self.root, np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            (run, members, children, depth, least, most), asked, overlap = stack.pop()
            for k in range(0, len(run), 255):
                # Up to 255 marks can be added up in a byte.
                overlap = overlap + np.add.reduce(marks[run[k : k + 255]], axis=0, dtype=np.uint8)[asked]
            size = sizes[asked]
            if members:
                found = asked[100 * overlap >= p * (size + depth - overlap)]
                if len(found):
                    yield from ((i, found) for i in members)
            if children:
                rest = ends[asked] - np.searchsorted(flat, asked * items + int(run[-1]), side="right") if len(run) else size
                best = overlap + np.minimum(rest, most - depth)
                near = (100 + p) * best >= p * (size + least)
                if near.any():
                    for child in children:
                        if child[2] is None:
                            child[2] = self._node(child[0], child[1], depth)
                        stack.append((child[2], asked[near], overlap[near]))


def link_block(ids: list[int], sets: list[np.ndarray], percent: int, stored_sets: int | None = None) -> list[tuple[int, int]]:
    """Edges that connect the components of one block of sets: each document with the smallest id it reaches.

    With ``stored_sets``, the tree holds only so many of the first sets, and only the others look for partners.
    """
    equal: dict[bytes, int] = {}
    same = np.array([equal.setdefault(s.tobytes(), i) for i, s in enumerate(sets)], np.int64)
    own = np.array(sorted(equal.values()), np.int64)
    links = [(np.arange(len(ids)), same)]
    held = len(own) if stored_sets is None else int(np.searchsorted(own, stored_sets))
    asking = 0 if stored_sets is None else held
    if len(own) > 1 and held and asking < len(own):
        items, places, counts = np.unique(np.concatenate([sets[i] for i in own]), return_inverse=True, return_counts=True)
        rank = np.empty(len(items), np.uint32)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(items))
        cuts = np.cumsum([len(sets[i]) for i in own])[:-1]
        ranked = [np.sort(x) for x in np.split(rank[places], cuts)]
        for i, found in PrefixTree(ranked[:held], percent).search(ranked[asking:], len(items)):
            links.append((np.full(len(found), own[i]), own[asking + found]))
    docs = np.array(ids, np.int64)
    nodes, least = stars(*(docs[np.concatenate(x)] for x in zip(*links, strict=True)))
    return list(zip(nodes.tolist(), least.tolist(), strict=True))


def _block_links(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, held = None, [], [], 0
        for batch in batches:
            rows = []
            for k, doc, data in zip(*(batch[c].to_pylist() for c in ("key", "doc_id", "hashes")), strict=True):
                if ids and (k != key or len(ids) >= BLOCK_SETS or held >= BLOCK_SHINGLES):
                    rows += link_block(ids, sets, percent) if len(ids) > 1 else []
                    ids, sets, held = [], [], 0
                key = k
                ids.append(doc)
                sets.append(np.frombuffer(data, np.uint64))
                held += len(sets[-1])
            yield record_batch("a long, b long", rows)
        yield record_batch("a long, b long", link_block(ids, sets, percent) if len(ids) > 1 else [])

    return link


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """Documents' shingle hashes as bytes, with two smallest hashes under different mixes as block keys."""
    schema = "doc_id long, size long, key_a long, key_b long, hashes binary"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch["doc_id"].to_pylist(), []
            for i, s in shingle_sets(batch["text"], width):
                if len(s):
                    rows.append((ids[i], len(s), int(s[0].astype(np.int64)), int(mix(s ^ np.uint64(0x5DEECE66D)).min().astype(np.int64)), s.tobytes()))
                if len(rows) == 1000:
                    yield record_batch(schema, rows)
                    rows = []
            yield record_batch(schema, rows)

    return docs.select("doc_id", "text").mapInArrow(lean_batches(build), schema)


def _first_shared(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set that other components share, as many as a link can't miss.

    A link needs ``percent`` of the larger set in common, all of it shingles
    that occur in both components.  So a set with fewer shared ones has no
    link, and of the others, rarest first, it is enough to look at those that
    could all be missing and one more.
    """

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, label, data in zip(*(batch[c].to_pylist() for c in ("doc_id", "label", "hashes")), strict=True):
                s = np.frombuffer(data, np.int64)
                yield pa.record_batch([s, np.full(len(s), doc), np.full(len(s), label), np.full(len(s), len(s))], names=["hash", "doc_id", "label", "size"])

    posted = sets.mapInArrow(lean_batches(items), "hash long, doc_id long, label long, size long")
    common = posted.groupBy("hash").agg(F.count("*").alias("uses"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("hash", "uses")
    own = Window.partitionBy("doc_id")
    ranked = posted.join(common, "hash").withColumns({"shared": F.count("*").over(own), "place": F.row_number().over(own.orderBy("uses", "hash"))})
    return ranked.where(f"place <= shared - ceil({percent} * size / 100) + 1").select("hash", "doc_id", "label", "size")


def _families(first: DataFrame) -> DataFrame:
    """``doc_id`` and ``family`` of the documents that are connected by rare shingles; only members of one family can link."""
    least = first.groupBy("hash").agg(F.min("doc_id").alias("least"))
    found = connected_components(first.join(least, "hash").select("doc_id", "least"))
    return found.union(found.select("parent", "parent").distinct()).toDF("doc_id", "family")


def _rest(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links between documents of different components.

    A family is dealt over parts of bounded size, and each two parts meet in
    one task, so no row stands for a pair of documents.
    """
    labelled = sets.join(components.select(F.col("node").alias("doc_id"), "parent"), "doc_id", "left").withColumn("label", F.coalesce("parent", "doc_id"))
    # Of equal sets in one component, one is enough.
    one = stored(labelled.withColumn("digest", F.xxhash64("hashes")).dropDuplicates(["label", "digest"]).select("doc_id", "label", "size", "hashes"), "distinct-sets")
    first = stored(_first_shared(one, percent), "rare-shingles")
    members = stored(one.join(_families(first), "doc_id").select("family", "doc_id", "size", "hashes"), "families")
    needed = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES))
    parts = members.groupBy("family").agg(F.least(F.count("*"), needed).alias("parts"))
    dealt = members.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    pairs = met.select("family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "doc_id", "hashes")

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        low, high = (group[c][0].as_py() for c in ("low", "high"))
        first_part = None if low == high else int(np.count_nonzero(group["part"].to_numpy() == low))
        found = [np.frombuffer(x, np.uint64) for x in group["hashes"].to_pylist()]
        return pa.Table.from_batches([record_batch("a long, b long", link_block(group["doc_id"].to_pylist(), found, percent, first_part))])

    return pairs.groupBy("family", "low", "high").applyInArrow(lean_group(link), "a long, b long")


def shingle_components(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Components of documents whose shingle sets are similar.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per document id: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id reachable over links.

    A text with fewer words than ``width`` is one shingle; a null text or one
    without words has none and no links.  Repeated rows are one document, and
    if one id has several texts, their sets count together.  Rows without an
    id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    scores = stored(_shared_scores(docs, width, percent), "shared-shingles")
    likely = small_enough(scores.where("score >= 0 and size > 0").select("doc_id"))
    sets = stored(_sets(docs.join(likely, "doc_id", "left_semi"), width), "shingle-sets")
    keyed = sets.select("doc_id", "hashes", F.explode(F.array("key_a", "key_b")).alias("key")).withColumn("spread", F.xxhash64("doc_id", "key"))
    blocks = keyed.repartitionByRange("key", "spread").sortWithinPartitions("key", "spread")
    links = connected_components(blocks.mapInArrow(lean_batches(_block_links(percent)), "a long, b long"))
    links = connected_components(links.union(_rest(sets, links, percent)))
    return scores.join(links, scores.doc_id == links.node, "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("parent", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table: five-word shingles, similarity 0.75."""
    return shingle_components(table(spark, sf_dir, "documents"))
