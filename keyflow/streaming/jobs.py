"""Continuous jobs: the same decoding and aggregates as the batch plans, on streams.

Every job reads a topic log as a stream from its earliest offset, keeps its
progress in a checkpoint folder and resumes from it after a stop.  Results
go to stored tables: ``UpsertTable`` folders written per batch id (replays
overwrite the same batch) or, for append-only output, Spark's exactly-once
file sink.  ``trigger`` is passed to ``DataStreamWriter.trigger``; the
default processes what is available and stops, which is how a scheduled
job or a test runs them.

Copies of a record in a file log are removed with streaming de-duplication
on (topic, partition, offset).  Without a watermark that state keeps every
id seen.  A broker log has no copies, so ``dedupe=False`` skips it.  The store
totals remember runs of offsets, and the orders application (``orders_app``)
one offset per partition.
"""

from __future__ import annotations

import contextlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions import codec, timefn
from keyflow.functions.schemas import (
    ABBREVIATIONS_TOPIC,
    ADDRESS_FIELDS,
    DESCRIPTIONS_TOPIC,
    GREETING_TOPICS,
    RECORD_ID,
)
from keyflow.operators import aggregates, quality
from keyflow.plans import greetings as greeting_plans
from keyflow.plans import orders as order_plans
from keyflow.sources import logs
from keyflow.streaming.batches import Batch, BatchStore, take_once
from keyflow.streaming.upsert import DELETED, UpsertTable

AVAILABLE_NOW = {"availableNow": True}
#: Batches after which stored totals are written whole, so that readers open no more folders than that.
WHOLE_EVERY = 20


#: Join state in files on each machine, in one store for both sides.  By default all of it is in memory, in four stores.
JOIN_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@contextlib.contextmanager
def _state_settings(spark: SparkSession, settings: Mapping[str, str]):
    """Start a job with ``settings`` whose state has at most as many parts as the cluster has cores.

    In each batch, each part of each state writes files of its own, however few
    rows it has.  The job keeps the number of parts and the kind of state with
    which it first started.
    """
    name = "spark.sql.shuffle.partitions"
    parts = min(int(spark.conf.get(name)), spark.sparkContext.defaultParallelism)
    settings = {name: str(parts), **settings}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _start(df: DataFrame, checkpoint: str, trigger: Mapping | None, settings: Mapping[str, str] | None = None, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    with _state_settings(df.sparkSession, settings or {}):
        if "foreach_batch" in sink:
            writer = writer.outputMode(sink.get("mode", "update")).foreachBatch(sink["foreach_batch"])
            return writer.start()
        return writer.outputMode(sink.get("mode", "append")).format("parquet").start(sink["path"])


def _dedupe(df: DataFrame, dedupe: bool) -> DataFrame:
    return df.dropDuplicates(list(RECORD_ID)) if dedupe else df


def good_order_stream(spark: SparkSession, source: str, dedupe: bool = True, max_files_per_trigger=None) -> DataFrame:
    stream = logs.read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    good = quality.good(codec.decode_orders(stream)).drop("error")
    return _dedupe(good, dedupe)


# ---- order totals -------------------------------------------------------------------


def totals_table(path: str) -> UpsertTable:
    return UpsertTable(path, ["locationId", "orderType"])


def start_store_totals(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    trigger: Mapping | None = None, max_files_per_trigger: int | None = None, dedupe: bool = True,
) -> StreamingQuery:
    """Running count and revenue per store and type, upserted per batch into ``table_path``.

    Each batch's orders are added to the totals as of the batches before it, so a
    replayed batch rewrites the same rows.  Of the log, only runs of offsets that
    were counted are remembered, under ``table_path`` too.
    """
    rows = good_order_stream(spark, source, False, max_files_per_trigger).select(*RECORD_ID, "locationId", "orderType", "finalAmount")
    table, store = totals_table(table_path), BatchStore(f"{table_path}/counted")

    def add(batch: DataFrame, batch_id: int) -> None:
        whole, taken = batch_id % WHOLE_EVERY == WHOLE_EVERY - 1, Batch(store, batch_id)
        merge_totals_batch(table, take_once(taken, batch, whole) if dedupe else batch, batch_id, compact=whole)
        if dedupe:
            taken.commit(spark)

    return _start(rows, checkpoint, trigger, foreach_batch=add)


def merge_totals_batch(table: UpsertTable, batch: DataFrame, batch_id: int, compact: bool = False) -> None:
    """Add one batch of good orders to the stored totals (idempotent per ``batch_id``).

    The batch's deltas are added to the totals as of the batches before
    ``batch_id``, so writing the same batch again gives the same rows.  With
    ``compact`` the batch is written as a full snapshot of the table, and
    readers no longer look at older batches.
    """
    spark = batch.sparkSession
    delta = aggregates.revenue_totals(batch, ["locationId", "orderType"])
    before = table.read(spark, before=batch_id)
    if before is None:
        merged = delta
    else:
        old = before.withColumnsRenamed({"order_count": "_c", "revenue": "_r"})
        merged = delta.join(old, table.keys, "full" if compact else "left").select(
            *table.keys,
            (F.coalesce(F.col("order_count"), F.lit(0)) + F.coalesce(F.col("_c"), F.lit(0))).alias("order_count"),
            (F.coalesce(F.col("revenue"), F.lit(0)) + F.coalesce(F.col("_r"), F.lit(0))).cast("decimal(28,2)").alias("revenue"),
        )
    table.write_batch(merged, batch_id, snapshot=compact)


# ---- windowed totals by watermark ---------------------------------------------------


def start_window_totals_watermark(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    trigger: Mapping | None = None, max_files_per_trigger: int | None = None,
    size: str = "30 seconds", delay: str = "15 seconds", utc_offset: str = "-06:00",
) -> StreamingQuery:
    """Windowed store totals using Spark's global watermark in place of exact grace.

    Event time is the order time read at ``utc_offset`` (orders without one
    are left out); each window is written once, when the watermark passes
    its end.  Late rows are dropped by the engine, which judges lateness
    against the maximum event time over all partitions.
    """
    rows = good_order_stream(spark, source, False, max_files_per_trigger)
    rows = rows.withColumn("event_ts", F.timestamp_millis(timefn.local_to_utc_millis(F.col("orderedDateTime"), utc_offset)))
    rows = rows.filter(F.col("event_ts").isNotNull()).withWatermark("event_ts", delay)
    rows = rows.dropDuplicatesWithinWatermark(list(RECORD_ID))
    totals = rows.groupBy("locationId", "orderType", F.window("event_ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("finalAmount").cast("decimal(28,2)").alias("revenue")
    )
    out = totals.select(
        "locationId", "orderType",
        timefn.instant_to_ntz(F.col("w.start")).alias("window_start"),
        timefn.instant_to_ntz(F.col("w.end")).alias("window_end"),
        "order_count", "revenue",
    )
    return _start(out, checkpoint, trigger, path=out_path)


# ---- the stores table -------------------------------------------------------------------


STORE_VALUE_COLUMNS = [*ADDRESS_FIELDS, "contactNum", "partition", "offset"]


def stores_table(path: str) -> UpsertTable:
    return UpsertTable(path, ["locationId"])


def start_latest_by_key(
    rows: DataFrame, key: str, columns, table_path: str, checkpoint: str,
    trigger: Mapping | None = None, out_key: str | None = None,
) -> StreamingQuery:
    """Keep a table of the latest record per key, in (timestamp, partition, offset) order.

    The latest record per key is kept in the state store, so a record that
    arrives in a later batch but is older loses, whichever batch it is in.
    A null ``value`` deletes the key; deleted keys are written as tombstones.
    """
    out_key = out_key or key
    payload = F.struct(*[F.col(c) for c in columns], F.col("value").isNull().alias(DELETED))
    latest = rows.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(out_key)).agg(
        F.max_by(payload, F.struct("timestamp", "partition", "offset")).alias("_l")
    )
    out = latest.select(out_key, *[F.col(f"_l.{c}").alias(c) for c in [*columns, DELETED]])
    table = UpsertTable(table_path, [out_key])
    return _start(out, checkpoint, trigger, foreach_batch=lambda df, bid: table.write_batch(df, bid))


def start_store_table(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    trigger: Mapping | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the stores table current from the stores log; undecodable records are skipped."""
    stream = logs.read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    rows = codec.decode_stores(stream.filter(F.col("key").isNotNull())).filter(F.col("error").isNull())
    return start_latest_by_key(rows, "key", STORE_VALUE_COLUMNS, table_path, checkpoint, trigger, "locationId")


def start_word_table(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    trigger: Mapping | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the words table (latest word per key, null deletes) current as records arrive."""
    stream = logs.read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return start_latest_by_key(stream, "key", ["value", "partition", "offset"], table_path, checkpoint, trigger)


def totals_with_address(spark: SparkSession, totals_path: str, stores_path: str) -> DataFrame:
    """Join the stored totals and the stored stores table at read time."""
    totals = totals_table(totals_path).read(spark)
    stores = stores_table(stores_path).read(spark)
    return order_plans.totals_with_address(totals, stores)


# ---- greetings ----------------------------------------------------------------------------


def start_greetings_uppercase(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    trigger: Mapping | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upper-case greetings of both topics as they arrive, each record written once."""
    stream = logs.read_log_stream(spark, source, GREETING_TOPICS, max_files_per_trigger)
    rows = greeting_plans.uppercase_greetings(_dedupe(stream, True))
    return _start(rows, checkpoint, trigger, path=out_path)


# ---- alphabet joins ---------------------------------------------------------------------------


def start_alphabet_join(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, delay: str, how: str = "inner",
    trigger: Mapping | None = None, max_files_per_trigger: int | None = None, bound_seconds: int = 5,
) -> StreamingQuery:
    """Interval join of abbreviations and descriptions (inner, left or full), state bounded by watermarks.

    ``delay`` must be at least the greatest lateness of record time in the
    input; then every pair is emitted exactly once.  A record without a partner
    is emitted, with nulls for the other side, once the watermark has passed all
    times at which one could still come, and is forgotten then.  The state may
    be larger than memory.
    """
    def side(topic: str, name: str) -> DataFrame:
        s = logs.read_log_stream(spark, source, [topic], max_files_per_trigger)
        s = s.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
        s = s.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(list(RECORD_ID))
        return s.select(
            F.col("key").alias(f"{name}_key"), F.col("value").alias(name), F.col("timestamp").alias(f"{name}_ts"),
            F.col("partition").alias(f"{name}_partition"), F.col("offset").alias(f"{name}_offset"),
        )

    a = side(ABBREVIATIONS_TOPIC, "abbreviation")
    d = side(DESCRIPTIONS_TOPIC, "description")
    bound = F.expr(f"INTERVAL {int(bound_seconds)} SECONDS")
    cond = (
        (F.col("abbreviation_key") == F.col("description_key"))
        & (F.col("abbreviation_ts") > F.col("description_ts") - bound)
        & (F.col("abbreviation_ts") < F.col("description_ts") + bound)
    )
    pairs = a.join(d, cond, how).select(
        F.coalesce("abbreviation_key", "description_key").alias("key"), "abbreviation", "description",
        "abbreviation_ts", "description_ts", "abbreviation_partition", "abbreviation_offset",
        "description_partition", "description_offset",
    )
    # A batch without records only lets unmatched ones go, which an inner join doesn't emit.
    empty_batches = {"spark.sql.streaming.noDataMicroBatches.enabled": str(how != "inner").lower()}
    return _start(pairs, checkpoint, trigger, JOIN_STATE | empty_batches, path=out_path)


def alphabet_join_tables(path: str) -> tuple[UpsertTable, str]:
    return UpsertTable(f"{path}/table", ["key"]), f"{path}/changes"


def start_table_table_join(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    trigger: Mapping | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the join of the latest abbreviation and description per key.

    Both topics feed one aggregate that keeps each side's latest record, so
    an update on either side changes the row.  Each batch appends its
    changes (``upsert`` when both sides are live, else ``delete``) to a
    changelog and upserts the table.
    """
    stream = logs.read_log_stream(spark, source, [ABBREVIATIONS_TOPIC, DESCRIPTIONS_TOPIC], max_files_per_trigger)
    stream = stream.filter(F.col("key").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    latest = stream.groupBy("key").agg(
        F.max_by(F.struct(F.col("value").alias("v")), F.when(F.col("topic") == ABBREVIATIONS_TOPIC, order)).alias("_a"),
        F.max_by(F.struct(F.col("value").alias("v")), F.when(F.col("topic") == DESCRIPTIONS_TOPIC, order)).alias("_d"),
    )
    out = latest.select(
        "key", F.col("_a.v").alias("abbreviation"), F.col("_d.v").alias("description"),
    ).withColumn(DELETED, F.col("abbreviation").isNull() | F.col("description").isNull())
    table, changes = alphabet_join_tables(out_path)

    def write(df: DataFrame, batch_id: int) -> None:
        table.write_batch(df, batch_id)
        log = df.select(
            F.lit(int(batch_id)).alias("batch_id"), "key",
            F.when(F.col(DELETED), F.lit("delete")).otherwise(F.lit("upsert")).alias("op"),
            F.when(~F.col(DELETED), F.col("abbreviation")).alias("abbreviation"),
            F.when(~F.col(DELETED), F.col("description")).alias("description"),
        )
        log.write.mode("overwrite").parquet(f"{changes}/batch_id={int(batch_id)}")

    return _start(out, checkpoint, trigger, foreach_batch=write)


# ---- words --------------------------------------------------------------------------------------


def start_word_windows(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, delay: str,
    trigger: Mapping | None = None, max_files_per_trigger: int | None = None,
    size: str = "30 seconds",
) -> StreamingQuery:
    """Tumbling word counts per key, each window written once when the watermark closes it.

    ``delay`` must be at least the greatest lateness of record time in the
    input; then every record is counted.  A window closes when a record
    arrives that is later than its end by the delay.
    """
    stream = logs.read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    rows = stream.filter(F.col("key").isNotNull() & F.col("value").isNotNull()).withWatermark("timestamp", delay)
    rows = rows.dropDuplicatesWithinWatermark(list(RECORD_ID))
    counts = rows.groupBy("key", F.window("timestamp", size).alias("w")).agg(F.count(F.lit(1)).alias("count"))
    out = counts.select(
        "key",
        timefn.instant_to_ntz(F.col("w.start")).alias("window_start"),
        timefn.instant_to_ntz(F.col("w.end")).alias("window_end"),
        "count",
    )
    return _start(out, checkpoint, trigger, path=out_path)


def sliding_counts_table(path: str) -> UpsertTable:
    return UpsertTable(path, ["key", "window_end"])


def _sliding_counts(changed: DataFrame, span_ms: int) -> DataFrame:
    """Counts in ``[t - span, t]`` for the record times in the second half of each changed window."""
    end = timefn.instant_to_millis(F.col("part.end"))
    rows = changed.select("key", end.alias("end"), F.inline("seen"))
    frame = Window.partitionBy("key", "end").orderBy("ms").rangeBetween(-span_ms, 0)
    counted = rows.withColumn("count", F.count(F.lit(1)).over(frame)).filter(F.col("ms") >= F.col("end") - span_ms)
    return counted.groupBy("key", "end", "ms").agg(F.max("count").alias("count")).select(
        "key",
        timefn.millis_to_ntz(F.col("ms") - span_ms).alias("window_start"),
        timefn.millis_to_ntz(F.col("ms")).alias("window_end"),
        "count",
    )


def start_word_sliding_count(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    trigger: Mapping | None = None, max_files_per_trigger: int | None = None,
    span_ms: int = 5_000, lateness: str | None = None,
) -> StreamingQuery:
    """For each word key and record time t, the key's records in ``[t - span, t]``, kept current in a table.

    A record that comes late also corrects the stored counts of later times.
    The state holds the records of each key in windows twice as long as the
    span, of which each starts in the middle of the one before, so that all that
    a count needs is in one window; a copy of a record adds nothing to it.  With
    ``lateness`` (like ``1 hour``), windows that end so long before the latest
    record leave the state, and records for them are dropped.  Without it none
    is lost, and the state grows with the log.
    """
    stream = logs.read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    rows = stream.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    if lateness is not None:
        rows = rows.withWatermark("timestamp", lateness)
    part = F.window("timestamp", f"{2 * span_ms} milliseconds", f"{span_ms} milliseconds").alias("part")
    record = F.struct(timefn.instant_to_millis("timestamp").alias("ms"), "partition", "offset")
    seen = rows.groupBy("key", part).agg(F.collect_set(record).alias("seen"))
    table = sliding_counts_table(table_path)
    return _start(seen, checkpoint, trigger, foreach_batch=lambda df, bid: table.write_batch(_sliding_counts(df, span_ms), bid))


def start_word_count_changelog(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    trigger: Mapping | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running record count per word key: each batch appends the keys it changed, with their counts.

    The counts table (``UpsertTable(out_path + "/table", ["key"])``) ends at
    the batch ``word_counts``; the changelog under ``out_path/changes`` has
    one row per changed key and batch.
    """
    stream = logs.read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    rows = _dedupe(stream.filter(F.col("key").isNotNull() & F.col("value").isNotNull()), True)
    counts = aggregates.count_by_key(rows, ["key"])
    table = UpsertTable(f"{out_path}/table", ["key"])

    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite").parquet(
            f"{out_path}/changes/batch_id={int(batch_id)}"
        )
        table.write_batch(df, batch_id)

    return _start(counts, checkpoint, trigger, foreach_batch=write)


def _fold_step(step, init):
    """State step for ``applyInPandasWithState``: fold each key's new records in sequence order."""

    def run(key, batches, state):
        import pandas as pd

        parts = [pdf for pdf in batches]
        if not parts:
            return
        rows = pd.concat(parts).sort_values(["ms", "partition", "offset"])
        acc = state.get[0] if state.exists else init
        for v in rows["value"].tolist():
            acc = step(acc, v)
        state.update((acc,))
        yield pd.DataFrame({"key": [key[0]], "folded": [acc]})

    return run


def start_fold_words(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, step=None, init=None,
    trigger: Mapping | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Fold each word key's values continuously with a Python ``step(acc, value)``.

    The accumulator per key lives in the state store; each batch folds the
    key's new records in (timestamp, partition, offset) order and upserts the
    result.  Exact when each key's records arrive in that order.  The
    default step joins words with a hyphen.
    """
    step = step or (lambda acc, v: v if acc is None else f"{acc}-{v}")
    stream = logs.read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    rows = _dedupe(stream.filter(F.col("key").isNotNull() & F.col("value").isNotNull()), True).select(
        "key", timefn.instant_to_millis("timestamp").alias("ms"), "partition", "offset", "value"
    )
    from pyspark.sql.streaming.state import GroupStateTimeout

    folded = rows.groupBy("key").applyInPandasWithState(
        _fold_step(step, init),
        outputStructType="key string, folded string",
        stateStructType="acc string",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    table = UpsertTable(out_path, ["key"])
    return _start(folded, checkpoint, trigger, foreach_batch=lambda df, bid: table.write_batch(df, bid))
