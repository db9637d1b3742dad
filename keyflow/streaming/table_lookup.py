"""Events of one topic joined, as they come, with the table value in force at their time.

Only timestamps decide which value that is, not the order of reading: an event
waits until no earlier table record can arrive any more.  Per key, the job keeps
the value in force at the watermark and those after it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions import timefn
from keyflow.functions.schemas import ENVELOPE
from keyflow.operators import joins
from keyflow.sources import logs
from keyflow.streaming.batches import Batch, BatchStore, take_in_order


class TableLookup:
    """The join's stored results and state under ``path``.

    ``delay_ms`` is the greatest lateness of record time in the input.  With
    ``how`` left, events without a value in force have a null ``table_value``;
    with inner they are left out.
    """

    def __init__(self, path: str, event_topic: str, table_topic: str, delay_ms: int, how: str = "left"):
        self.store, self.event_topic, self.table_topic, self.delay_ms, self.how = BatchStore(path), event_topic, table_topic, delay_ms, how

    def process(self, batch: DataFrame, batch_id: int, ended: bool = False) -> None:
        """Take in a batch and emit the events that the watermark has passed, or all if the logs have ended."""
        spark, out = batch.sparkSession, Batch(self.store, batch_id)
        columns = ["topic", "partition", "offset", "timestamp", "key", "value", "ms"]
        records = out.hold(take_in_order(out, batch).withColumn("ms", timefn.instant_to_millis("timestamp")).select(columns))
        clock, held = (self.store.rows(spark, table, batch_id) for table in ("clock", "held"))
        times = records.select("ms") if clock is None else records.select("ms").unionByName(clock.select("ms"))
        last = out.write("clock", times.agg(F.max("ms").alias("ms")), whole=True).first().ms
        passed = F.lit(True) if ended else F.coalesce(F.col("ms") < F.lit(last).cast("bigint") - self.delay_ms, F.lit(False))

        known = records.filter("key is not null") if held is None else records.filter("key is not null").unionByName(held.select(columns))
        known = out.hold(known.withColumn("passed", passed))
        is_event = (F.col("topic") == self.event_topic) & F.col("value").isNotNull()
        is_version = F.col("topic") == self.table_topic
        events = known.filter(is_event & F.col("passed")).select("key", "timestamp", "partition", "offset", F.col("value").alias("event_value"), F.col("ms").alias("event_ms"))
        versions = known.filter(is_version).select("key", "ms", F.col("partition").alias("p"), F.col("offset").alias("o"), "value", F.col("value").alias("table_value"))
        joined = joins.asof_join(events, versions, "key", "event_ms", "ms", ["table_value"], table_seq=("p", "o"), how=self.how)
        out.write("joined", joined.drop("event_ms"))

        newest = F.max_by(F.struct(*[c for c in columns if c != "key"]), F.struct("ms", "partition", "offset")).alias("row")
        in_force = known.filter(is_version & F.col("passed")).groupBy("key").agg(newest).select("key", "row.*")
        out.write("held", known.filter((is_event | is_version) & ~F.col("passed")).select(columns).unionByName(in_force.select(columns)), whole=True)
        out.commit(spark)

    def close(self, spark: SparkSession) -> None:
        """Emit the events that still wait, once the logs have ended.

        If the job goes on after all, its next batch takes this one's place.
        """
        self.process(spark.createDataFrame([], ENVELOPE), self.store.last_batch(spark) + 1, ended=True)

    def joined(self, spark: SparkSession) -> DataFrame:
        """The emitted rows: ``key``, ``timestamp``, ``partition`` and ``offset`` of the event, ``event_value`` and ``table_value``."""
        return self.store.rows(spark, "joined").drop("batch_id")


def start_table_lookup(lookup: TableLookup, spark: SparkSession, source: str, checkpoint: str, trigger: Mapping | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Join events as they arrive in the log at ``source``; by default, process what is there and stop."""
    stream = logs.read_log_stream(spark, source, [lookup.event_topic, lookup.table_topic], max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(lookup.process).start()
