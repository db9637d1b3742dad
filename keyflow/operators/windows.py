"""Event time, tumbling and sliding windows, and late data.

Event time of an order is its local order time read at a fixed offset; a
record without one takes the highest event time seen so far in its log
partition.  Stream time is the running maximum of event time per log
partition.  A record is late against its window when stream time has
passed the window end, and dropped once it has passed the end plus the
grace period.  All of this is computed in log order per partition with
the bucketed running values of ``keyflow.operators.ordered``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions import timefn
from keyflow.operators.ordered import cumulative, offset_block, time_bucket

ON_TIME, IN_GRACE, DROPPED, NO_TIME = "on_time", "in_grace", "dropped", "no_time"


def assign_event_time(
    df: DataFrame,
    local_time: str = "orderedDateTime",
    utc_offset: str = "-06:00",
    partition_cols: Sequence[str] = ("partition",),
    offset: str = "offset",
    block_size: int = 1 << 16,
    carry: DataFrame | None = None,
) -> DataFrame:
    """Add ``event_ms``/``event_time`` and ``stream_ms``/``stream_time``.

    ``event_time`` is ``local_time`` read at ``utc_offset`` as UTC wall-clock
    time in milliseconds, or, when that is null, the greatest event time at
    lower offsets of the same log partition (null if there is none).
    ``stream_time`` is the greatest event time up to and including the row.
    Input must hold one row per (partition, offset).  ``carry`` (columns
    ``partition_cols`` and ``carry_ms``) gives each partition's stream time
    before these rows, as a continuous job keeps it between batches.
    """
    raw = timefn.local_to_utc_millis(F.col(local_time), utc_offset)
    d = df.withColumn("_raw_ms", raw)
    d = cumulative(
        d,
        list(partition_cols),
        [F.col(offset)],
        offset_block(offset, block_size),
        {
            "_prev_ms": ("max", F.col("_raw_ms"), True),
            "stream_ms": ("max", F.col("_raw_ms"), False),
        },
    )
    if carry is not None:
        d = d.join(F.broadcast(carry), list(partition_cols), "left")
        d = d.withColumn("_prev_ms", F.greatest(F.col("_prev_ms"), F.col("carry_ms")))
        d = d.withColumn("stream_ms", F.greatest(F.col("stream_ms"), F.col("carry_ms"))).drop("carry_ms")
    return (
        d.withColumn("event_ms", F.coalesce(F.col("_raw_ms"), F.col("_prev_ms")))
        .withColumn("event_time", timefn.millis_to_ntz(F.col("event_ms")))
        .withColumn("stream_time", timefn.millis_to_ntz(F.col("stream_ms")))
        .drop("_raw_ms", "_prev_ms")
    )


def lateness_tag(
    event_ms: Column, stream_ms: Column, size_ms: int = 30_000, grace_ms: int = 15_000
) -> Column:
    """``on_time``, ``in_grace`` or ``dropped`` for a record's tumbling window."""
    end = timefn.window_start_millis(event_ms, size_ms) + F.lit(size_ms)
    return (
        F.when(event_ms.isNull(), F.lit(NO_TIME))
        .when(stream_ms >= end + F.lit(grace_ms), F.lit(DROPPED))
        .when(stream_ms >= end, F.lit(IN_GRACE))
        .otherwise(F.lit(ON_TIME))
    )


def tag_lateness(
    df: DataFrame, size_ms: int = 30_000, grace_ms: int = 15_000
) -> DataFrame:
    """Add ``window_start`` and ``tag`` to rows that carry ``event_ms`` and ``stream_ms``."""
    start = timefn.window_start_millis(F.col("event_ms"), size_ms)
    return df.withColumn("window_start", timefn.millis_to_ntz(start)).withColumn(
        "tag", lateness_tag(F.col("event_ms"), F.col("stream_ms"), size_ms, grace_ms)
    )


def tumbling(
    df: DataFrame,
    keys: Sequence[str],
    ms: Column,
    size_ms: int,
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate per key and epoch-aligned tumbling window of ``size_ms``.

    Adds ``window_start`` and ``window_end`` as UTC wall-clock
    ``timestamp_ntz``; start included, end excluded.  Rows with null time
    are left out.
    """
    start = timefn.window_start_millis(ms, size_ms)
    grouped = (
        df.filter(ms.isNotNull())
        .withColumn("_wstart", start)
        .groupBy(*keys, "_wstart")
        .agg(*aggs)
    )
    return grouped.select(
        *keys,
        timefn.millis_to_ntz(F.col("_wstart")).alias("window_start"),
        timefn.millis_to_ntz(F.col("_wstart") + F.lit(size_ms)).alias("window_end"),
        *[c for c in grouped.columns if c not in (*keys, "_wstart")],
    )


def sliding_count(
    df: DataFrame, key: str, ms: str, span_ms: int = 5_000, name: str = "count"
) -> DataFrame:
    """For each key and distinct time t, count the key's rows in ``[t - span, t]``.

    Rows are bucketed by ``span_ms`` and copied into the next bucket, so the
    range frame for any t in bucket b sees buckets b-1 and b only; a hot key
    never collects in one task.  Gives ``key, window_start, window_end,
    count`` with bounds as UTC wall-clock times.
    """
    base = df.select(F.col(key).alias("_k"), F.col(ms).alias("_ms")).withColumn(
        "_b", time_bucket(F.col("_ms"), span_ms)
    )
    own = base.withColumn("_own", F.lit(True))
    shifted = base.withColumn("_b", F.col("_b") + 1).withColumn("_own", F.lit(False))
    w = Window.partitionBy("_k", "_b").orderBy("_ms").rangeBetween(-span_ms, 0)
    counted = own.unionByName(shifted).withColumn(name, F.count(F.lit(1)).over(w))
    # Rows of one (key, time) share a bucket, so this grouping needs no new shuffle.
    result = counted.filter("_own").groupBy("_k", "_b", "_ms").agg(F.max(name).alias(name))
    return result.select(
        F.col("_k").alias(key),
        timefn.millis_to_ntz(F.col("_ms") - F.lit(span_ms)).alias("window_start"),
        timefn.millis_to_ntz(F.col("_ms")).alias("window_end"),
        F.col(name).cast("bigint").alias(name),
    )


def localize(df: DataFrame, columns: Mapping[str, str], zone: str = "America/Chicago") -> DataFrame:
    """Add wall-clock copies of UTC ``timestamp_ntz`` columns in ``zone`` (new name -> source)."""
    for new, src in columns.items():
        df = df.withColumn(new, timefn.utc_to_local(F.col(src), zone))
    return df
