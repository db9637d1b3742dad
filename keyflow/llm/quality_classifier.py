"""Quality of texts from a regularised quadratic discriminant over simple statistics.

Each text becomes a short vector: sizes as logarithms, shares by the arcsine of
their square root, which makes both close to normal.  Labelled texts give a mean
and a covariance for good and for bad ones; the covariances are shrunk towards
their common average and towards its diagonal, so rare labels can't make them
singular.  A text's score is the difference of the two log densities, from
Mahalanobis distances with factors that are computed once.

Only sums over the labelled rows leave the executors, so all labels count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.packed import add_columns
from keyflow.llm.storage import table
from keyflow.llm.textbytes import mix, repeats, text_slices, word_bounds, word_hashes

#: Share of the common covariance in each class's own, and of its diagonal in the common one.
TOWARDS_COMMON, TOWARDS_DIAGONAL = 0.2, 0.1
#: From this score on a text counts as good.
GOOD_SCORE = 0.7
#: Added to each variance: statistics finer than a hundredth don't tell texts apart.
LEAST_VARIANCE = 1e-4

_ASCII = [chr(b) if b < 0x80 else "" for b in range(256)]
#: Bytes that are counted together: letters (other scripts by their first byte), capitals, digits, stops and symbols.
_KINDS = np.array(
    [
        [c.isalpha() or b >= 0xC0 for b, c in enumerate(_ASCII)],
        [c.isupper() for c in _ASCII],
        [c.isdigit() for c in _ASCII],
        [c != "" and c in ".,;:!?" for c in _ASCII],
        [c != "" and c in "#$%&*+/<=>@\\^_`{|}~" for c in _ASCII],
        [c == "\n" for c in _ASCII],
        [not 0x80 <= b < 0xC0 for b in range(256)],
    ],
    float,
).T
STATISTICS = ("log words", "log word length", "capitals", "digits", "stops", "symbols", "line breaks", "repeated words", "doubled words")


def _arc(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(np.minimum(1.0, part / np.maximum(1, whole))))


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` for each text of a slice; all 0 for a text without words."""
    rows = len(offsets) - 1
    of_byte = np.repeat(np.arange(rows), np.diff(offsets))
    letters, capitals, digits, stops, symbols, breaks, chars = (np.bincount(of_byte * 256 + data, minlength=256 * rows).reshape(rows, 256) @ _KINDS).T
    starts, ends, first = word_bounds(data, offsets)
    row, words, count = np.repeat(np.arange(rows), np.diff(first)), word_hashes(data, starts), np.diff(first)
    known, new = repeats(words ^ mix(row.astype(np.uint64) + np.uint64(1)))
    doubled = np.r_[False, (words[1:] == words[:-1]) & (row[1:] == row[:-1])][: len(words)]
    return np.where(
        count[:, None] > 0,
        np.column_stack(
            [
                np.log1p(count),
                np.log1p(np.bincount(row, ends - starts, rows) / np.maximum(1, count)),
                _arc(capitals, letters),
                _arc(digits, chars),
                _arc(stops, chars),
                _arc(symbols, chars),
                _arc(breaks, count),
                _arc(np.bincount(row, known & ~new, rows), count),
                _arc(np.bincount(row, doubled, rows), count),
            ]
        ),
        0.0,
    )


def _statistics(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(STATISTICS))), *(text_statistics(data, offsets) for _, data, offsets in text_slices(column))])


@dataclass(frozen=True)
class Discriminant:
    """Per class (bad, good): mean, inverse Cholesky factor of the covariance, and log density at the mean with the prior."""

    means: np.ndarray
    factors: np.ndarray
    heights: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row of ``x`` is good."""
        bad, good = (h - 0.5 * np.square((x - m) @ f.T).sum(1) for m, f, h in zip(self.means, self.factors, self.heights, strict=True))
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit_discriminant(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> Discriminant:
    """From each class's number of rows, sum of vectors and sum of their outer products.

    A class without rows takes the mean of all, so only the numbers of rows tell
    the classes apart; each number counts one more than it is.
    """
    size, known = sums.shape[1], np.maximum(1, counts)
    means = np.where(counts[:, None] > 0, sums / known[:, None], sums.sum(0) / max(1, counts.sum()))
    spread = squares - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    common = spread.sum(0) / max(1, counts.sum())
    common = (1 - TOWARDS_DIAGONAL) * common + TOWARDS_DIAGONAL * np.diag(np.diag(common))
    own = np.where(counts[:, None, None] > size, spread / known[:, None, None], common)
    lower = np.linalg.cholesky((1 - TOWARDS_COMMON) * own + TOWARDS_COMMON * common + LEAST_VARIANCE * np.eye(size))
    heights = np.log(counts + 1) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)
    return Discriminant(means, np.linalg.inv(lower), heights)


def learn_quality(examples: DataFrame) -> Discriminant:
    """Fit on rows of ``statistics`` (an array) and ``label`` (0 or 1)."""
    size = len(STATISTICS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x, label = batch["statistics"].flatten().to_numpy().reshape(-1, size), batch["label"].to_numpy()
            for k in (0, 1):
                own = x[label == k]
                total[k] += np.r_[len(own), own.sum(0), (own.T @ own).ravel()]
        yield pa.record_batch([np.repeat([0, 1], total.shape[1]), np.tile(np.arange(total.shape[1]), 2), total.ravel()], names=["label", "place", "value"])

    total = np.zeros((2, 1 + size + size * size))
    for label, place, value in examples.mapInArrow(add_up, "label long, place long, value double").groupBy("label", "place").agg(F.sum("value")).collect():
        total[label, place] = value
    return fit_discriminant(total[:, 0], total[:, 1 : size + 1], total[:, size + 1 :].reshape(2, size, size))


def classify_quality(docs: DataFrame, labels: DataFrame, without: tuple[str, ...] = ()) -> DataFrame:
    """Score every text by what the labelled ones among ``docs`` look like.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality``, 1 for good and 0 for bad.  Returns the columns of ``docs``, but
    for those named in ``without``, and ``score`` (0 to 1, higher for good) and
    ``predicted`` (1 from a score of 0.7 on); columns of these names are replaced.

    A null text, or one without words, has statistics of 0 and is scored like
    any other.  Repeated rows score alike, and a repeated document counts once
    for each of its rows.  Of contradicting labels the lower counts; other labels
    and ids without a label are left out.  Without any labels all scores are 0.5.
    """
    docs = docs.drop("score", "predicted")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("long").alias("label"))
    # Statistics come before the join, so texts aren't shuffled.
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    measured = add_columns(texts, "statistics array<double>", lambda batch: [list(_statistics(batch["text"]))], ("text",))
    model = learn_quality(measured.join(known, "doc_id").select("statistics", "label"))
    scored = add_columns(docs, "score double", lambda batch: [model.scores(_statistics(batch["text"]))], without)
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt from the labels of three quarters of them.

    The rest is ``held_out``: documents whose id, as text, has a CRC-32 of 2 modulo 4.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = table(spark, sf_dir, "labels").select("doc_id", "quality").where(~held_out)
    scored = classify_quality(table(spark, sf_dir, "documents").select("doc_id", "text"), labels, without=("text",))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
