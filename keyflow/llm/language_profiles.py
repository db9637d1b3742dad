"""Language identification by rank-order profiles of frequent n-grams.

A language's profile ranks its most frequent byte n-grams.  A text's own
ranking is compared with each: the distance is the sum of how far its n-grams
are out of place, and an n-gram missing from a profile counts as farthest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.packed import add_columns
from keyflow.llm.storage import table
from keyflow.llm.textbytes import LOWER, text_slices

#: Ranked n-grams of a language and of a text.
PROFILE = 300
SIZES = (1, 2, 3)
UNKNOWN = "und"
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
#: ASCII bytes that aren't letters separate words.
_PLAIN = np.where(_LETTER | (np.arange(256) >= 128), LOWER, 0x20).astype(np.uint64)


def _gram_counts(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, n-gram) pairs of a slice with their counts; ``group`` has a number below 2**30 for each row."""
    plain, keys = _PLAIN[data], []
    owner, left = np.repeat(group, np.diff(offsets)).astype(np.uint64) << np.uint64(24), np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    code = np.zeros(len(data), np.uint64)
    for k in range(max(SIZES)):
        code = (code << np.uint64(8)) | np.r_[plain[k:], np.zeros(k, np.uint64)][: len(data)]
        if k + 1 in SIZES:
            keys.append((owner | code)[(left > k) & (plain != 0x20 if k == 0 else True)])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (keys >> np.uint64(24)).astype(np.int64), (keys & np.uint64(0xFFFFFF)).astype(np.int64), counts


def learn_profiles(docs: DataFrame) -> DataFrame:
    """The ``PROFILE`` most frequent n-grams of each language: ``lang``, ``gram`` and ``rank`` from 0.

    ``docs`` has ``text`` and ``lang``.  Rows with a null in either are left
    out; ties go to the smaller n-gram code.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for at, data, offsets in text_slices(batch["text"]):
                lang, gram, counts = _gram_counts(data, offsets, langs.indices.to_numpy()[at : at + len(offsets) - 1])
                yield pa.record_batch([langs.dictionary.take(pa.array(lang)), gram, counts], names=["lang", "gram", "n"])

    counted = docs.select("text", "lang").where("text is not null and lang is not null").mapInArrow(count, "lang string, gram long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank).where(F.col("rank") <= PROFILE).select("lang", "gram", F.col("rank") - 1)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify_languages(docs: DataFrame, profiles: DataFrame, without: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred``, the language of the nearest profile, and ``score``.

    ``docs`` has ``text``; its other columns are kept, except those named in
    ``without``, and never used.  The score is 1 if all n-grams are in place
    and 0 if all are as far as can be.  A text that is null or has no letter,
    or any text if there are no profiles, is ``und`` with score 0.  Equal
    distances go to the first language in code point order.
    """
    rows = [tuple(r) for r in profiles.collect()]  # PROFILE rows for each language
    langs, grams = sorted({r[0] for r in rows}), np.unique(np.array([r[1] for r in rows], np.int64))
    places = np.full((len(grams) + 1, len(langs)), PROFILE, np.int64)
    for lang, gram, rank in rows:
        places[np.searchsorted(grams, gram), langs.index(lang)] = rank

    def compute(batch: pa.RecordBatch) -> list:
        found, scores = [], []
        for at, data, offsets in text_slices(batch["text"]):
            count = len(offsets) - 1
            row, gram, counts = _gram_counts(data, offsets, np.arange(count)) if len(data) else [np.zeros(0, np.int64)] * 3
            order = np.lexsort((gram, -counts, row))
            row, gram = row[order], gram[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            row, gram, rank = row[rank < PROFILE], gram[rank < PROFILE], rank[rank < PROFILE]
            spot = np.minimum(np.searchsorted(grams, gram), max(0, len(grams) - 1))
            known = places[np.where(grams[spot] == gram, spot, len(grams))] if langs else np.zeros((len(row), 0), np.int64)
            away = np.where(known == PROFILE, PROFILE, np.abs(known - rank[:, None]))
            distance = np.stack([np.bincount(row, a, count) for a in away.T], 1) if langs else np.zeros((count, 1))
            best, most = distance.argmin(1), PROFILE * np.maximum(1, np.bincount(row, minlength=count))
            letters = np.r_[0, np.cumsum(_LETTER[data])]
            plain = letters[offsets[1:]] > letters[offsets[:-1]]
            for i in range(count):
                known_text = langs and (plain[i] or _has_letter(batch["text"][at + i].as_py()))
                found.append(langs[best[i]] if known_text else UNKNOWN)
                scores.append(1 - distance[i, best[i]] / most[i] if known_text else 0.0)
        return [pa.array(found, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(docs.drop("lang_pred", "score"), "lang_pred string, score double", compute, without)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every text of ``documents``; a quarter, chosen by id, is held out of the profiles."""
    docs = table(spark, sf_dir, "documents").withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    return identify_languages(docs.select("doc_id", "held_out", "text"), learn_profiles(docs.where("not held_out")), without=("text",))
