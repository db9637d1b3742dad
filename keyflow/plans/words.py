"""The words exercises: a keyed log of words read as a table, counted and windowed.

Each record's key is a word's initial letter and its value the word as
plain text; a null value is a delete.  Keys and values are compared exactly
(``a`` and ``A`` are different keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import timefn
from keyflow.operators import aggregates, tables, windows
from keyflow.sources import logs

WINDOW_MS = 30_000
SLIDING_SPAN_MS = 5_000


ALL = ("topic", "partition", "offset", "timestamp", "key", "value")


def word_records(
    spark: SparkSession, log_dir: str, keep_deletes: bool = False, columns=ALL
) -> DataFrame:
    """One row per word record with a key (and, unless ``keep_deletes``, a value).

    Only ``columns`` (plus the record id) are carried through the
    de-duplicating shuffle.
    """
    rows = logs.read_log(spark, f"{log_dir}/word_log.parquet").filter(F.col("key").isNotNull())
    if not keep_deletes:
        rows = rows.filter(F.col("value").isNotNull())
    cols = list(dict.fromkeys(["topic", "partition", "offset", *columns]))
    return logs.distinct_records(rows.select(*cols))


def word_table_job(spark: SparkSession, log_dir: str) -> DataFrame:
    """Latest word per key; a null value deletes the key, an empty string does not."""
    return tables.latest_by_key(word_records(spark, log_dir, keep_deletes=True))


def word_table_changes(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each upsert and delete of the words table."""
    rows = tables.table_changes(word_records(spark, log_dir, keep_deletes=True))
    return rows.select("partition", "offset", "key", "op", "value")


def word_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Number of word records per key, repeats included."""
    return aggregates.count_by_key(word_records(spark, log_dir, columns=["key"]), ["key"])


def word_aggregates_job(spark: SparkSession, log_dir: str) -> DataFrame:
    """Per key, the sorted distinct words and the number of records."""
    return aggregates.distinct_values(word_records(spark, log_dir, columns=["key", "value"]))


def word_count_changelog(spark: SparkSession, log_dir: str, bucket_ms: int = 60_000) -> DataFrame:
    """Running count of each key after every record, in (timestamp, partition, offset) order."""
    running = aggregates.running_aggregates(
        word_records(spark, log_dir, columns=["timestamp", "key"]),
        ["key"],
        timefn.instant_to_millis("timestamp"),
        {"running_count": ("sum", F.lit(1).cast("bigint"))},
        bucket_ms=bucket_ms,
    )
    return running.select("partition", "offset", "key", "running_count")


def _join_with_hyphen(acc, value):
    return F.when(acc.isNull(), value).otherwise(F.concat(acc, F.lit("-"), value))


def _merge_joined(left, right):
    return F.when(left.isNull(), right).when(right.isNull(), left).otherwise(
        F.concat(left, F.lit("-"), right)
    )


def fold_words_joined(spark: SparkSession, log_dir: str, bucket_ms: int = 60_000) -> DataFrame:
    """Each key's words joined by ``-`` in log order (a fold with a hyphen-joining step)."""
    return aggregates.fold_by_key(
        word_records(spark, log_dir),
        "key",
        "value",
        timefn.instant_to_millis("timestamp"),
        step=_join_with_hyphen,
        merge=_merge_joined,
        bucket_ms=bucket_ms,
    )


def word_tumbling_count(spark: SparkSession, log_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Records per key and epoch-aligned tumbling window of record time."""
    return windows.tumbling(
        word_records(spark, log_dir, columns=["timestamp", "key"]),
        ["key"],
        timefn.instant_to_millis("timestamp"),
        size_ms,
        [F.count(F.lit(1)).alias("count")],
    )


def word_window_job(spark: SparkSession, log_dir: str, size_ms: int = WINDOW_MS, zone: str = "America/Chicago") -> DataFrame:
    """Tumbling word counts with window bounds shown as US Central wall-clock time."""
    counted = windows.localize(
        word_tumbling_count(spark, log_dir, size_ms),
        {"window_start_local": "window_start", "window_end_local": "window_end"},
        zone,
    )
    return counted.select("key", "window_start_local", "window_end_local", "count")


def word_sliding_count(spark: SparkSession, log_dir: str, span_ms: int = SLIDING_SPAN_MS) -> DataFrame:
    """For each key and distinct record time t, the key's records in [t - span, t]."""
    rows = word_records(spark, log_dir, columns=["timestamp", "key"]).withColumn(
        "_ms", timefn.instant_to_millis("timestamp")
    )
    return windows.sliding_count(rows, "key", "_ms", span_ms)
