"""Pack tokenised documents into sequences of a fixed length, from patterns fitted to the length histogram.

Only the histogram, at most one count per length, is planned in one place:

1. Patterns of up to three lengths that fill a sequence are enumerated on
   coarse lengths, and non-negative least squares fits how often to repeat each.
2. Rounded down, each pattern is drawn from exact lengths, the last one as the
   longest that still fits.
3. What rounding left over is packed best fit, longest first.

Pieces then find their place in Spark by their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.packed import record_batch
from keyflow.llm.running import running_total
from keyflow.llm.storage import stored, table
from keyflow.llm.textbytes import text_slices
from keyflow.llm.token_ids import token_ids

#: Coarse lengths of the fit: a sequence has so many.
GRID = 64
#: Id that ends each document.
END = 0


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |ax - b|, by adding and dropping columns of an active set."""
    gram, target = a.T @ a, a.T @ b
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max()))
    for _ in range(3 * a.shape[1]):
        gain = np.where(active, -np.inf, target - gram @ x)
        if gain.max() <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            columns = np.flatnonzero(active)
            best = np.linalg.lstsq(gram[np.ix_(columns, columns)], target[columns], rcond=None)[0]
            if (best > 0).all():
                x[:] = 0
                x[columns] = best
                break
            low = best <= 0
            step = np.min(x[columns][low] / np.maximum(x[columns][low] - best[low], 1e-300))
            x[columns] += step * (best - x[columns])
            drop = columns[low & (x[columns] <= 1e-12 * max(1.0, x.max()))]
            drop = drop if len(drop) else columns[low][:1]
            x[drop], active[drop] = 0, False
            if not active.any():
                break
    return x


def plan_packing(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how often each is used; together they use every piece of ``histogram`` once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    width = capacity / GRID
    coarse = np.ceil(np.arange(capacity + 1) / width).astype(int)
    patterns = [(a, b, GRID - a - b) for a in range(GRID, 0, -1) for b in range(min(a, GRID - a), -1, -1) if b >= GRID - a - b >= 0]
    matrix = np.zeros((GRID, len(patterns)))
    for j, pattern in enumerate(patterns):
        for part in filter(None, pattern):
            matrix[part - 1, j] += 1
    times = nonnegative_least_squares(matrix, np.bincount(coarse, left, GRID + 1)[1:]) if left.any() else np.zeros(len(patterns))
    free: dict[int, Counter] = defaultdict(Counter)

    def longest(low: int, high: int) -> int:
        found = np.flatnonzero(left[max(low, 1) : high + 1])
        return max(low, 1) + int(found[-1]) if len(found) else 0

    for j in np.argsort(-times, kind="stable"):
        repeat, parts = int(times[j]), [p for p in patterns[j] if p]
        while repeat > 0:
            drawn: list[int] = []
            for k, part in enumerate(parts):
                room = capacity - sum(drawn)
                last = k == len(parts) - 1
                length = longest(1 if last else int((part - 1) * width) + 1, room if last else min(room, int(part * width)))
                if not length:
                    break
                drawn.append(length)
                left[length] -= 1
            for length in drawn:
                left[length] += 1
            if len(drawn) < len(parts):
                break
            uses = Counter(drawn)
            n = min(repeat, *(int(left[x]) // c for x, c in uses.items()))
            for x, c in uses.items():
                left[x] -= n * c
            free[capacity - sum(drawn)][tuple(drawn)] += n
            repeat -= n
    for length in range(capacity, 0, -1):
        while left[length]:
            room = min((r for r, held in free.items() if r >= length and held), default=None)
            if room is None:
                n = int(left[length])
                free[capacity - length][(length,)] += n
            else:
                pattern, most = next(iter(free[room].items()))
                n = min(most, int(left[length]))
                free[room][pattern] -= n
                if not free[room][pattern]:
                    del free[room][pattern]
                free[room - length][(*pattern, length)] += n
            left[length] -= n
    return plan + [(pattern, n) for held in free.values() for pattern, n in held.items()]


def _pieces(capacity: int, ranks_path: str):
    """Tokenise texts and cut those over the capacity; the first piece takes the remainder."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(ranks_path)
        for batch in batches:
            docs = batch["doc_id"].to_pylist()
            for at, data, offsets in text_slices(batch["text"]):
                rows = []
                for doc, ids in zip(docs[at:], encoder.slice_ids(data, offsets), strict=False):
                    ids = np.append(ids, END).astype("<u4")
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity) if len(ids) > capacity else [len(ids)]
                    start = 0
                    for piece, end in enumerate(ends):
                        rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end])))
                        start = end
                yield record_batch(schema, rows)

    return cut, schema


def _placed(plan: list[tuple[tuple[int, ...], int]], columns: list[str]):
    """Give each piece its sequence and offset, by its length and rank."""
    slots, sequence = defaultdict(list), 0
    for pattern, repeat in plan:
        offset = 0
        for length in pattern:
            slots[length].append((repeat, sequence, offset))
            offset += length
        sequence += repeat
    lengths = np.array(sorted(slots), np.int64)
    repeats, sequences, offsets = (np.array([s[i] for x in lengths for s in slots[int(x)]], np.int64) for i in range(3))
    ends = np.cumsum(repeats)
    first = np.r_[0, ends][np.cumsum([0] + [len(slots[int(x)]) for x in lengths[:-1]])] if len(lengths) else ends

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = first[np.searchsorted(lengths, batch["length"].to_numpy())] + batch["rank"].to_numpy() - 1
            slot = np.searchsorted(ends, at, side="right")
            found = {"sequence_id": sequences[slot] + at - (ends - repeats)[slot], "offset": offsets[slot]}
            yield pa.record_batch([found[c] if c in found else batch[c] for c in columns], names=columns)

    return place


def pack_documents(docs: DataFrame, capacity: int = 2048, ranks_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``.  A document is its token ids and a
    closing 0; a null or empty text is the 0 alone.  Documents over the
    capacity are cut into full pieces after a first one with the rest.  Returns
    per piece ``doc_id``, ``piece``, ``start`` (ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``.  Repeated rows and null ids are packed like
    others.  ``ranks_path`` names a BPE rank file; by default that of the 50k
    byte-level vocabulary in ``TOKENIZER_DIR``.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    cut, schema = _pieces(capacity, ranks_path)
    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema), "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    bucket = F.pmod(F.hash("ids_crc32"), F.lit(64)).cast("int")
    one = pieces.withColumn("one", F.lit(1).cast("long"))
    ranked = running_total(one, "length", "one", bucket, F.struct("doc_id", "piece"), ["doc_id", "piece"], "rank").drop("one")
    columns = [*pieces.columns, "sequence_id", "offset"]
    return ranked.mapInArrow(_placed(plan_packing(histogram, capacity), columns), f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table in sequences of 2048 tokens."""
    return pack_documents(table(spark, sf_dir, "documents"))
