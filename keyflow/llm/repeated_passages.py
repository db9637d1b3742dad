"""Removal of passages that repeat anywhere in a corpus, by sampled prefix doubling.

A suffix array ranks positions by the text that follows, doubling the compared
length until a position is unique or the length reaches the threshold.  Here
the ranks are fingerprints, which any task can compute for any length, and the
first ranking runs on a sample of positions that cannot miss a repeat:

1. Every window of ``length`` bytes has an anchor, its half-length string of
   smallest fingerprint.  Equal windows have equal anchors, so one ranking of
   the anchors, at about a hundredth of all positions, drops all text that is
   unique at half the length.
2. Of the rest, windows that share an anchor are ranked at once by the string
   that spans them all.  If it repeats, so do they.
3. Only windows at the edges of repeats are left; they are ranked one by one
   at the full length.

Fingerprints have 64 bits.  Each slice of texts sends a repeated value once,
so a passage that a third of all documents share does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.packed import bucket_count, lean_batches, lean_group, pack, record_batch, unpack
from keyflow.llm.storage import small_enough, stored, table
from keyflow.llm.textbytes import mix, prefix_sums, repeats, span_hashes, text_slices

_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
_ANCHORS = "bucket int, ranks binary, spans binary, docs binary, starts binary, counts binary"
_SPANS = "row_key long, start long, windows long, inner boolean, open boolean, bucket long"
_GATHERED = "row_key long, starts array<long>, windows array<long>, buckets array<long>"
_WINDOWS = "bucket int, ranks binary, docs binary, starts binary, counts binary"
_RUNS = "row_key long, start long, stop long"


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Of each anchor: its row, rank, first window, number of windows, and the rank of the string that spans them."""
    half, size = length // 2, len(data)
    if size < length:
        return (np.zeros(0, np.int64),) * 5
    sums = prefix_sums(data)
    places = np.arange(size - half + 1)
    ranks = span_hashes(sums, places, places + half)
    least, width, span = (ranks & _HIGH) | places.astype(np.uint64), length - half + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + length <= offsets[row + 1])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    anchor, row = (least[starts] & _LOW).astype(np.int64), row[starts]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
    counts = np.diff(np.r_[first, len(starts)])
    start = starts[first]
    return row[first], ranks[anchor[first]], start - offsets[row[first]], counts, span_hashes(sums, start, start + counts - 1 + length)


def _bucket(ranks: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each anchor; mixed anew, since anchors are those of small rank."""
    return (mix(ranks) >> np.uint64(32)).astype(np.int64) * buckets >> 32


def _judge(ranks: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, ...]:
    """What is known of anchors that meet, all in one order: (order, repeated, inner, open, outermost).

    An anchor is ``inner`` if its span repeats, and ``open`` if its windows
    must be ranked: those of single spans, and those of one copy of each
    repeated span that meets others.  The anchors of smallest and largest
    span are the ``outermost`` of a rank; they show whether its spans differ.
    """
    order = np.lexsort((spans, ranks))
    ranks, spans = ranks[order], spans[order]
    new_rank = np.r_[True, ranks[1:] != ranks[:-1]]
    new_span = new_rank | np.r_[True, spans[1:] != spans[:-1]]
    last_rank, last_span = np.r_[new_rank[1:], True], np.r_[new_span[1:], True]
    group = np.cumsum(new_rank) - 1
    mixed = (spans[new_rank] != spans[last_rank])[group]
    inner = ~(new_span & last_span)
    return order, ~(new_rank & last_rank), inner, ~inner | (mixed & new_span), new_rank | last_rank


def _post_anchors(length: int, buckets: int):
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for at, data, offsets in text_slices(batch["text"]):
                row, ranks, starts, counts, spans = _anchors(data, offsets, length)
                if not len(row):
                    continue
                order, _, inner, unsure, sent = _judge(ranks, spans)
                key, starts, counts, ranks, spans = keys[at + row[order]], starts[order], counts[order], ranks[order], spans[order]
                bucket, rows, known = _bucket(ranks, buckets), [], np.flatnonzero(~sent | inner)
                if len(known):
                    state = (bucket * 4 + 2 * inner + (unsure & ~sent))[known]
                    rows.append((int(keys[at] % buckets), None, pack(state), pack(key[known]), pack(starts[known]), pack(counts[known])))
                sent = np.flatnonzero(sent)
                sent = sent[np.argsort(bucket[sent], kind="stable")]
                edges = np.searchsorted(bucket[sent], np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(edges)):
                    x = sent[edges[b] : edges[b + 1]]
                    rows.append((int(b), *(pack(v[x]) for v in (ranks, spans, key, starts, counts))))
                yield record_batch(_ANCHORS, rows)

    return post


def _repeated_anchors(group: pa.Table) -> pa.Table:
    """For one bucket: the anchors that occur elsewhere, as spans of windows."""
    out, posted = [], []
    for bucket, ranks, *packed in zip(*(c.to_pylist() for c in group.columns), strict=True):
        if ranks is None:
            state, keys, starts, counts = map(unpack, packed)
            out.append((keys, starts, counts, state & 2 > 0, state & 1 > 0, state >> 2))
        else:
            posted.append([unpack(x) for x in (ranks, *packed)])
    if posted:
        ranks, spans, keys, starts, counts = (np.concatenate(x) for x in zip(*posted, strict=True))
        order, repeated, inner, unsure, _ = _judge(ranks.view(np.uint64), spans.view(np.uint64))
        x = order[repeated]
        out.append((keys[x], starts[x], counts[x], inner[repeated], unsure[repeated], np.full(len(x), bucket)))
    return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], names=[f.split()[0] for f in _SPANS.split(", ")])


def _gather_spans(group: pa.Table) -> pa.Table:
    """For a part of the texts: the spans of each, as lists."""
    keys, *values = (group[c].to_numpy() for c in ("row_key", "start", "windows", "bucket"))
    order = np.argsort(keys, kind="stable")
    text = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
    cuts = pa.array(np.r_[text, len(keys)].astype(np.int32))
    return pa.table([keys[order][text], *(pa.ListArray.from_arrays(cuts, pa.array(v[order])) for v in values)], names=["row_key", "starts", "windows", "buckets"])


def _post_windows(length: int):
    """Send the rank of every window in the batch's open spans, in runs of successive windows."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, columns = batch["row_key"].to_numpy(), [batch[c].flatten().to_numpy() for c in ("starts", "windows", "buckets")]
            edges_of = np.r_[0, np.cumsum(batch["starts"].value_lengths().to_numpy())]
            for at, data, offsets in text_slices(batch["text"]):
                sums = prefix_sums(data)
                own = edges_of[at : at + len(offsets)]
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(own))
                start, count, bucket = (c[own[0] : own[-1]] for c in columns)
                n = int(count.sum())
                span = np.repeat(np.arange(len(row)), count)
                place = np.arange(n) - np.repeat(np.cumsum(count) - count, count) + start[span]
                begin = place + offsets[row[span]]
                ranks = span_hashes(sums, begin, begin + length)
                repeated, first = repeats(ranks)
                rows = []
                for kept, known in ((repeated, True), (first, False)):
                    x = np.flatnonzero(kept)
                    x = x[np.argsort(bucket[span[x]], kind="stable")]
                    if not len(x):
                        continue
                    runs = np.flatnonzero(np.r_[True, (np.diff(span[x]) != 0) | (np.diff(place[x]) != 1)])
                    sizes = np.diff(np.r_[runs, len(x)])
                    lead = x[runs]
                    edges = [0, len(runs)] if known else [*np.flatnonzero(np.r_[True, np.diff(bucket[span[lead]]) != 0]), len(runs)]
                    for a, b in zip(edges[:-1], edges[1:], strict=True):
                        part = slice(runs[a], runs[b] if b < len(runs) else len(x))
                        sent = None if known else pack(np.r_[ranks[x[part]]])
                        rows.append((int(bucket[span[lead[a]]]), sent, *(pack(v) for v in (keys[at + row[span[lead[a:b]]]], place[lead[a:b]], sizes[a:b]))))
                yield record_batch(_WINDOWS, rows)

    return post


def _repeated_windows(length: int):
    """For one bucket: the byte runs covered by windows that occur elsewhere."""

    def count(group: pa.Table) -> pa.Table:
        out, posted = [], []
        for _, ranks, *packed in zip(*(c.to_pylist() for c in group.columns), strict=True):
            keys, starts, counts = map(unpack, packed)
            if ranks is None:
                out.append((keys, starts, starts + counts - 1 + length))
            else:
                posted.append((unpack(ranks), np.repeat(keys, counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)))
        if posted:
            ranks, keys, places = (np.concatenate(x) for x in zip(*posted, strict=True))
            x = np.flatnonzero(repeats(ranks)[0])
            if len(x):
                first = np.flatnonzero(np.r_[True, (np.diff(keys[x]) != 0) | (np.diff(places[x]) != 1)])
                last = np.r_[first[1:], len(x)] - 1
                out.append((keys[x[first]], places[x[first]], places[x[last]] + length))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["row_key", "start", "stop"])

    return count


def repeated_runs(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Byte runs, possibly overlapping, of texts that repeated strings of ``length`` bytes cover; ``docs`` has ``row_key`` and ``text``."""
    posted = docs.select("row_key", "text").mapInArrow(lean_batches(_post_anchors(length, buckets)), _ANCHORS)
    spans = stored(posted.groupBy("bucket").applyInArrow(lean_group(_repeated_anchors), _SPANS), "repeated-anchors")
    part = F.pmod("row_key", F.lit(buckets)).alias("part")
    edges = spans.where("open").select("row_key", "start", "windows", "bucket").groupBy(part).applyInArrow(lean_group(_gather_spans), _GATHERED)
    edges = stored(edges, "repeat-edges")
    open_docs = docs.select("row_key", "text").join(small_enough(edges.select("row_key")), "row_key", "left_semi").join(edges, "row_key")
    windows = open_docs.mapInArrow(lean_batches(_post_windows(length)), _WINDOWS).groupBy("bucket").applyInArrow(lean_group(_repeated_windows(length)), _RUNS)
    return spans.where("inner").selectExpr("row_key", "start", f"start + windows - 1 + {length} as stop").union(windows)


def _merge_runs(group: pa.Table) -> pa.Table:
    """For a part of the texts: the maximal runs of each, as lists of starts and stops."""
    keys, starts, stops = (group[c].to_numpy() for c in ("row_key", "start", "stop"))
    order = np.lexsort((starts, keys))
    keys, starts, stops = keys[order], starts[order], stops[order]
    text = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    # Texts are laid out one after the other, so that the farthest stop so far never reaches into the next text.
    shift = np.repeat(np.r_[0, np.cumsum(np.maximum.reduceat(stops, text) + 1)[:-1]], np.diff(np.r_[text, len(keys)]))
    reach = np.maximum.accumulate(stops + shift)
    first = np.flatnonzero(np.r_[True, (starts + shift)[1:] > reach[:-1]])
    last = np.r_[first[1:], len(keys)] - 1
    cuts = pa.array(np.r_[np.searchsorted(first, text), len(first)].astype(np.int32))
    runs = (pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (starts[first], (reach - shift)[last]))
    return pa.table([keys[text], *runs], names=["row_key", "starts", "stops"])


def _cut(schema: T.StructType):
    """Cut the runs out of ``kept`` and count them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, removed, spans = [], [], []
            for text, starts, stops in zip(*(batch[c].to_pylist() for c in ("kept", "starts", "stops")), strict=True):
                left.append(b"".join(text[a:b] for a, b in zip((0, *stops), (*starts, len(text)), strict=True)))
                removed.append(len(text) - len(left[-1]))
                spans.append(len(starts))
            new = {"kept": pa.array(left, pa.binary()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())}
            yield pa.record_batch([new[n] if n in new else batch[n] for n in schema.fieldNames()], names=schema.fieldNames())

    return cut


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte out of ``text`` that a string of ``length`` bytes covers which also starts anywhere else.

    Strings count within one text and across texts, overlaps included, and are
    judged on the input.  Returns all columns of ``docs`` and ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the bytes
    left; columns of these names in ``docs`` are replaced.  Cut bytes can split
    a character.  A null text is empty.  Rows are told apart by id and text;
    repeated rows repeat each other's text.
    """
    new = ("n_bytes", "n_removed", "n_spans", "kept")
    docs = docs.drop(*new)
    keyed = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    buckets = bucket_count(docs)
    part = F.pmod("row_key", F.lit(buckets)).alias("part")
    merged = repeated_runs(keyed, length, buckets).groupBy(part).applyInArrow(lean_group(_merge_runs), "row_key long, starts array<long>, stops array<long>")
    runs = stored(merged, "repeated-runs")
    touched = small_enough(runs.select("row_key"))
    kept = keyed.drop("text").withColumn("kept", F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))).withColumn("n_bytes", F.length("kept").cast("long"))
    none = F.lit(0).cast("long")
    same = kept.join(touched, "row_key", "left_anti").withColumns({"n_removed": none, "n_spans": none}).drop("row_key")
    changed = kept.join(touched, "row_key", "left_semi").join(runs, "row_key").drop("row_key")
    return same.unionByName(changed.mapInArrow(lean_batches(_cut(same.schema)), same.schema)).select("row.*", *new)


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each text of ``documents`` repeats in strings of 400 bytes, with what is left and its digest.

    The digest is of the bytes left; in ``text``, a character that was cut in half is U+FFFD.
    """
    cut = remove_repeated_passages(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
