"""Resampling of a corpus towards the n-gram distribution of target texts.

Runs of one to three words are hashed to buckets.  A bucket's gain is the log
ratio of its share in the target texts to its share in the corpus; a text's
weight is the sum of its gains, and the texts of largest weight plus Gumbel
noise are a sample without replacement in proportion to their importance.

The corpus is counted by segments.  No word spans a line feed, so texts are cut
into lines, each distinct line's n-grams are counted once and multiplied by how
often the line occurs, and the n-grams that reach from one line into the next
are added separately.  A line that a third of all texts share is one row.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.packed import add_columns
from keyflow.llm.storage import stored, table
from keyflow.llm.textbytes import LOWER, text_slices, word_bounds

BUCKETS = 10_000
LONGEST = 3
#: Texts with fewer words are never drawn.
LEAST_WORDS = 20
#: Bytes outside words: ASCII other than letters and digits.
BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: Bytes of a word whose checksum is taken in step with that of other words; the rest of a longer one follows alone.
IN_STEP = 64


def _crc_table() -> np.ndarray:
    """What each byte does to the register of CRC-32."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> 1) ^ np.uint32(0xEDB88320), values >> 1).astype(np.uint32)
    return values


_CRC = _crc_table()
_ONES = np.uint32(0xFFFFFFFF)


def _step(register: np.ndarray, byte: np.ndarray | np.uint32) -> np.ndarray:
    return _CRC[(register ^ byte) & np.uint32(0xFF)] ^ (register >> np.uint32(8))


def extend_checksums(sums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of longer strings: each of ``sums`` goes on over the bytes from its start to its end."""
    sizes = np.minimum(ends - starts, IN_STEP)
    order = np.argsort(-sizes.astype(np.int8), kind="stable")
    register, begin = sums[order] ^ _ONES, starts[order]
    active = len(order) - np.cumsum(np.bincount(sizes, minlength=IN_STEP + 1))
    for k, n in enumerate(active[:IN_STEP]):
        if not n:
            break
        register[:n] = _step(register[:n], data[begin[:n] + k])
    out = np.empty_like(sums)
    out[order] = register ^ _ONES
    for i in np.flatnonzero(ends - starts > IN_STEP):
        out[i] = zlib.crc32(data[starts[i] + IN_STEP : ends[i]], int(out[i]))
    return out


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, between_lines: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every n-gram of a slice, and each row's number of words.

    With ``between_lines`` only the n-grams that reach over a line feed.
    """
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, BETWEEN)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    line = np.searchsorted(np.flatnonzero(data == 0x0A), starts) if between_lines else None
    held, sums = np.arange(len(starts)), np.zeros(len(starts), np.uint32)
    buckets, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if between_lines:
        # Only words near the end of a line begin such an n-gram.
        last = np.minimum(held + LONGEST - 1, first[row + 1] - 1)
        held = held[line[last] > line]
        sums = sums[: len(held)]
    for n in range(LONGEST):
        inside = held + n < first[row[held] + 1]
        held, sums = held[inside], sums[inside]
        if n:
            sums = _step(sums ^ _ONES, np.uint32(0x20)) ^ _ONES
        sums = extend_checksums(sums, data, starts[held + n], ends[held + n])
        wanted = line[held + n] > line[held] if between_lines else slice(None)
        buckets.append((sums[wanted] % BUCKETS).astype(np.int64))
        rows.append(row[held[wanted]])
    return np.concatenate(buckets), np.concatenate(rows), np.diff(first)


def _counted(texts: DataFrame, between_lines: bool) -> DataFrame:
    """N-grams by ``bucket`` in ``text``, each text taken ``times`` times; one row per task and bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            times = batch["times"].to_numpy()
            for at, data, offsets in text_slices(batch["text"]):
                buckets, row, _ = ngram_buckets(data, offsets, between_lines)
                order = np.argsort(buckets, kind="stable")
                new = np.flatnonzero(np.r_[True, np.diff(buckets[order]) != 0][: len(order)])
                if len(new):
                    total[buckets[order][new]] += np.add.reduceat(times[at + row[order]], new)
        used = np.flatnonzero(total)
        yield pa.record_batch([used, total[used]], names=["bucket", "n"])

    return texts.mapInArrow(count, "bucket long, n long")


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """N-grams of each bucket in the column ``text``, by distinct lines and what lies between lines."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).where("text != ''").groupBy("text").agg(F.count("*").alias("times"))
    whole = texts.select("text", F.lit(1).cast("long").alias("times")).where(F.contains("text", F.lit("\n")))
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in _counted(lines, False).union(_counted(whole, True)).groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    every, wanted = int(corpus.sum()), int(target.sum())
    ratios = ((t + 1) * (every + BUCKETS) / ((s + 1) * (wanted + BUCKETS)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def _weights(gains: np.ndarray):
    def weigh(batch: pa.RecordBatch) -> list[np.ndarray]:
        found = [[np.zeros(0, np.int64)] * 3]
        for _, data, offsets in text_slices(batch["text"]):
            buckets, row, words = ngram_buckets(data, offsets)
            order = np.argsort(row, kind="stable")
            sums = np.r_[0, np.cumsum(gains[buckets[order]])]
            edges = np.searchsorted(row[order], np.arange(len(words) + 1))
            found.append([words, np.diff(edges), np.diff(sums[edges])])
        return [np.concatenate(x) for x in zip(*found, strict=True)]

    return weigh


def _ranked(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with ``rank``, their place from 1 in an order that no task sees whole."""
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "resampled-order")
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    starts, before = {}, 0
    for number, size in sorted(placed.groupBy(part).count().collect()):
        starts[number], before = before, before + size
    if not starts:
        return placed.drop("_at").withColumn("rank", F.lit(None).cast("long"))
    begin = placed.sparkSession.createDataFrame(list(starts.items()), "_part long, _start long")
    return placed.withColumn("_part", part).join(F.broadcast(begin), "_part").withColumn("rank", F.col("_start") + within + 1).drop("_at", "_part", "_start")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, without: tuple[str, ...] = ()) -> DataFrame:
    """Draw ``percent`` of the texts of 20 words or more, in proportion to how much they resemble ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Returns all
    rows of ``docs``, with its columns but for those named in ``without``, and
    ``n_features`` (n-grams, repeats counted), ``weight``, ``score`` (weight and
    noise, in thousandths) and ``rank``, 1 for the highest score; texts that
    aren't drawn have no rank.  Equal scores go by smaller ``doc_id``.  Columns of
    these names in ``docs`` are replaced.

    A null text has no words.  The noise depends on ``seed`` and ``doc_id`` only,
    so reruns agree; repeated rows tie and may all be drawn; a null id counts as
    empty text and comes before others.  Without target texts, frequent n-grams
    count against a text.
    """
    new = ("n_words", "n_features", "weight", "score", "rank", "_at", "_part", "_start", "_row")
    docs = docs.drop(*new)
    gains = bucket_gains(count_ngrams(docs), count_ngrams(target))
    weighed = add_columns(docs, "n_words long, n_features long, weight long", _weights(gains), without)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = stored(scored, "importance-scores")
    long_enough = scored.where(F.col("n_words") >= LEAST_WORDS)
    # One row in a hundred more than are drawn pass this cut; the order is exact among them.
    several, cut = long_enough.agg(F.count("*"), F.percentile_approx("score", max(0.0, 0.99 - percent / 100), 10_000)).first()
    candidate = (F.col("n_words") >= LEAST_WORDS) & (F.col("score") >= F.lit(cut).cast("long"))
    order = [F.desc("score"), F.asc("doc_id"), F.asc("_row")]
    ranked = _ranked(scored.where(candidate).withColumn("_row", F.monotonically_increasing_id()), order).drop("_row")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= several * percent // 100, F.col("rank")))
    rest = scored.where(~F.coalesce(candidate, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("n_words")


def benchmark_resample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` with their importance towards the texts of ``benchmark``, and the rank of the twentieth that is drawn."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return resample(docs, table(spark, sf_dir, "benchmark").select("text"), without=("text",)).select("doc_id", "n_features", "weight", "score", "rank")
