"""The orders application: decode, re-key, total, window and enrich orders.

Orders arrive as JSON on the ``orders`` topic keyed by order id; stores on
the table-like ``stores`` topic keyed by store id.  Good orders are counted
and summed per store and order type, over the whole log and per 30-second
event-time window with 15 seconds grace, and joined with the current store
record.  Bad records never contribute and can be inspected as dead letters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import codec, timefn
from keyflow.functions.schemas import ADDRESS_FIELDS, TYPE_BY_TOPIC
from keyflow.operators import aggregates, joins, quality, tables, transforms, windows
from keyflow.operators.ordered import offset_block, time_bucket
from keyflow.sources import logs, sinks

ORDER_COLUMNS = [
    "partition",
    "offset",
    "timestamp",
    "key",
    "orderId",
    "locationId",
    "finalAmount",
    "orderType",
    "orderLineItems",
    "orderedDateTime",
]
STORE_COLUMNS = ["locationId", *ADDRESS_FIELDS, "contactNum", "partition", "offset"]
WINDOW_MS = 30_000
GRACE_MS = 15_000


def order_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return logs.read_log(spark, f"{log_dir}/order_log.parquet")


def store_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return logs.read_log(spark, f"{log_dir}/store_log.parquet")


def decoded_orders(spark: SparkSession, log_dir: str, strict: bool = False) -> DataFrame:
    """Every record of the orders log with typed fields and ``error`` (copies included)."""
    return codec.decode_orders(order_log(spark, log_dir), strict=strict)


def good_orders(
    spark: SparkSession, log_dir: str, columns=ORDER_COLUMNS, strict: bool = False
) -> DataFrame:
    """One row per good order record with ``columns``.

    Copies of a record are removed after decoding and projection, so the
    de-duplicating shuffle carries only the needed typed columns.
    """
    cols = list(dict.fromkeys(["topic", "partition", "offset", *columns]))
    rows = quality.good(decoded_orders(spark, log_dir, strict)).select(*cols)
    return logs.distinct_records(rows).select(*columns)


def distinct_decoded(spark: SparkSession, log_dir: str, columns, strict: bool = False) -> DataFrame:
    """One row per record of the orders log, good or bad, with ``columns`` and ``error``."""
    cols = list(dict.fromkeys(["topic", "partition", "offset", *columns, "error"]))
    return logs.distinct_records(decoded_orders(spark, log_dir, strict).select(*cols))


# ---- decoding and bad records -------------------------------------------------


def ingest_orders(spark: SparkSession, log_dir: str) -> DataFrame:
    """Typed good orders, one row per record."""
    return good_orders(spark, log_dir)


def ingest_orders_strict(spark: SparkSession, log_dir: str) -> DataFrame:
    """Typed good orders where a field outside the schema also makes a record bad."""
    return good_orders(
        spark,
        log_dir,
        ["partition", "offset", "orderId", "locationId", "finalAmount", "orderType"],
        strict=True,
    )


def dead_letter_orders(spark: SparkSession, log_dir: str) -> DataFrame:
    """Undecodable order records with their raw envelope."""
    rows = distinct_decoded(spark, log_dir, ["timestamp", "key", "value"])
    return quality.dead_letters(rows)


def order_quality_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Good and bad record counts per log partition."""
    return quality.quality_counts(distinct_decoded(spark, log_dir, []))


def order_error_budget(spark: SparkSession, log_dir: str, budget: int = 10) -> DataFrame:
    """Per partition, bad records and the offset at which ``budget`` is exhausted."""
    return quality.error_budget(distinct_decoded(spark, log_dir, []), budget)


def ingest_orders_job(
    spark: SparkSession, log_dir: str, table_path: str, dead_letter_path: str
) -> int:
    """Write the typed orders table and the dead letters; return the number of bad records.

    Both outputs are overwritten, so re-running the job after a failure
    gives the same folders.
    """
    from pyspark.sql import Observation

    ingest_orders(spark, log_dir).write.mode("overwrite").parquet(table_path)
    seen = Observation("dead_letters")
    dead = dead_letter_orders(spark, log_dir).observe(seen, F.count(F.lit(1)).alias("bad"))
    dead.write.mode("overwrite").parquet(dead_letter_path)
    return int(seen.get["bad"])


def split_unwritable(spark: SparkSession, log_dir: str, max_bytes: int = 1000) -> DataFrame:
    """Each record with its value's UTF-8 size and whether a sink would accept it."""
    rows = logs.distinct_records(order_log(spark, log_dir).select("topic", "partition", "offset", "value"))
    return quality.mark_writable(rows, max_bytes).select("partition", "offset", "value_bytes", "writable")


def split_unwritable_job(
    spark: SparkSession, log_dir: str, accepted_path: str, rejected_path: str, max_bytes: int = 1000
) -> None:
    """Write records a sink accepts to one log and report rejected ones to another."""
    rows = quality.mark_writable(logs.distinct_records(order_log(spark, log_dir)), max_bytes)
    rows.filter("writable").drop("value_bytes", "writable").write.mode("overwrite").parquet(accepted_path)
    rows.filter(~F.col("writable")).drop("writable").write.mode("overwrite").parquet(rejected_path)


# ---- stateless stream work -----------------------------------------------------


def rekey_orders_by_store(spark: SparkSession, log_dir: str) -> DataFrame:
    """Good orders re-keyed from order id to store id; the value is unchanged."""
    rows = good_orders(spark, log_dir, ["partition", "offset", "key", "locationId", "value"])
    return transforms.select_key(rows, F.col("locationId")).select(
        "partition", "offset", "old_key", "key", "value"
    )


def general_orders(spark: SparkSession, log_dir: str) -> DataFrame:
    """Good orders of type GENERAL."""
    rows = good_orders(spark, log_dir, ["partition", "offset", "orderId", "locationId", "finalAmount", "orderType"])
    return rows.filter(F.col("orderType") == "GENERAL").drop("orderType")


def order_revenue(spark: SparkSession, log_dir: str) -> DataFrame:
    """Good orders projected to store and amount."""
    return good_orders(spark, log_dir, ["partition", "offset", "locationId", "finalAmount"])


def split_orders_by_type(spark: SparkSession, log_dir: str) -> DataFrame:
    """Good orders routed to general_orders or restaurant_orders, raw key and value kept."""
    rows = good_orders(spark, log_dir, ["partition", "offset", "key", "value", "orderType"])
    targets = {order_type: topic for topic, order_type in TYPE_BY_TOPIC.items()}
    return transforms.route(rows, F.col("orderType"), targets).select(
        "topic",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        "value",
    )


def append_orders_by_type(log: DataFrame, out_dir: str, partitions: int = 8) -> None:
    """Append the good orders of ``log`` that earlier runs haven't written to one keyed log per topic.

    ``log`` holds order records from the start of each partition.  Records of a
    key share a partition.  Offsets follow (source timestamp, partition,
    offset) within a run and continue after those of earlier runs; ``run``
    numbers the run that wrote a record, from 1.
    """
    spark = log.sparkSession
    fields = ["partition", "offset", "timestamp", "key", "value", "orderType"]
    good = logs.distinct_records(quality.good(codec.decode_orders(log)).select(*fields))
    targets = {order_type: topic for topic, order_type in TYPE_BY_TOPIC.items()}
    routed = transforms.route(good, F.col("orderType"), targets).select(
        "topic",
        sinks.partition_for(F.col("key"), partitions).alias("partition"),
        "timestamp",
        "key",
        "value",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    # One number for both topics, also if the last run had no orders for one of them.
    run = 1 + max(sinks.last_run(spark, f"{out_dir}/{topic}") for topic in TYPE_BY_TOPIC)
    for topic in TYPE_BY_TOPIC:
        path = f"{out_dir}/{topic}"
        new = sinks.not_yet_written(routed.filter(F.col("topic") == topic), path)
        numbered = sinks.number_offsets(
            new,
            ["timestamp", "source_partition", "source_offset"],
            time_bucket(timefn.instant_to_millis("timestamp"), 60_000),
            sinks.last_offsets(spark, path),
        )
        columns = ["topic", "partition", "offset", "timestamp", "key", "value", "source_partition", "source_offset"]
        sinks.append_log(numbered.select(*columns, F.lit(run).alias("run")), path)


def routed_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records that ``append_orders_by_type`` has written under ``out_dir``."""
    return spark.read.schema(sinks.WRITTEN).parquet(*(f"{out_dir}/{topic}" for topic in TYPE_BY_TOPIC))


def split_orders_by_type_job(spark: SparkSession, log_dir: str, out_dir: str) -> None:
    """Write new orders of each type to that type's log under ``out_dir``."""
    append_orders_by_type(order_log(spark, log_dir), out_dir)


def print_labeled_orders(spark: SparkSession, log_dir: str, label: str = "orders") -> DataFrame:
    """The re-keyed orders stream as ``[orders]: key, value`` lines."""
    rows = rekey_orders_by_store(spark, log_dir)
    return transforms.labeled_lines(rows, label).select("partition", "offset", "line")


def print_labeled_orders_job(spark: SparkSession, log_dir: str, out_path: str, label: str = "orders") -> None:
    """Write the labeled lines of the re-keyed orders stream to a text sink."""
    sinks.write_text(print_labeled_orders(spark, log_dir, label), out_path)


def encode_orders(spark: SparkSession, log_dir: str) -> DataFrame:
    """Good orders turned back into keyed JSON records in the source's text form."""
    rows = codec.encode_orders(good_orders(spark, log_dir))
    return rows.select(
        "partition", "offset", F.col("orderId").cast("string").alias("key"), F.col("encoded").alias("value")
    )


def _keyed_by_store(log: DataFrame, partitions: int) -> DataFrame:
    good = quality.good(codec.decode_orders(log)).select("partition", "offset", "timestamp", "locationId", "value")
    return logs.distinct_records(good).select(
        F.lit("orders_by_store").alias("topic"),
        sinks.partition_for(F.col("locationId"), partitions).alias("partition"),
        "timestamp",
        F.col("locationId").alias("key"),
        "value",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def _numbered_by_store(keyed: DataFrame, last: DataFrame | None = None) -> DataFrame:
    numbered = sinks.number_offsets(
        keyed,
        ["timestamp", "source_partition", "source_offset"],
        time_bucket(timefn.instant_to_millis("timestamp"), 60_000),
        last,
    )
    return numbered.select(
        "partition", "offset", "timestamp", "key", "value", "source_partition", "source_offset"
    )


def write_orders_by_store(spark: SparkSession, log_dir: str, partitions: int = 8) -> DataFrame:
    """Good orders as a log keyed by store id over ``partitions`` partitions.

    Offsets run 0, 1, 2, ... per output partition in (source timestamp,
    source partition, source offset) order.
    """
    return _numbered_by_store(_keyed_by_store(order_log(spark, log_dir), partitions))


def append_orders_by_store(log: DataFrame, out_path: str, partitions: int = 8) -> None:
    """Append the good orders of ``log`` that earlier runs haven't written to the store-keyed log.

    ``log`` holds order records from the start of each partition.  Offsets
    continue after those of earlier runs; ``run`` numbers the run, from 1.
    """
    spark = log.sparkSession
    new = sinks.not_yet_written(_keyed_by_store(log, partitions), out_path)
    rows = _numbered_by_store(new, sinks.last_offsets(spark, out_path))
    run = 1 + sinks.last_run(spark, out_path)
    sinks.append_log(rows.withColumns({"topic": F.lit("orders_by_store"), "run": F.lit(run)}), out_path)


def orders_by_store(spark: SparkSession, out_path: str) -> DataFrame:
    """All records that ``append_orders_by_store`` has written to ``out_path``."""
    return sinks.written_log(spark, out_path).drop("topic")


def write_orders_by_store_job(spark: SparkSession, log_dir: str, out_path: str, partitions: int = 8) -> None:
    """Append new good orders to the store-keyed log."""
    append_orders_by_store(order_log(spark, log_dir), out_path, partitions)


def read_orders_from_offsets(
    spark: SparkSession, log_dir: str, starting: str | Mapping[int, int] = "earliest"
) -> DataFrame:
    """Raw order records from given start offsets per partition (``earliest``/``latest``/mapping)."""
    rows = logs.from_offsets(order_log(spark, log_dir), starting)
    return logs.distinct_records(rows)


# ---- totals ----------------------------------------------------------------------


def store_order_totals(spark: SparkSession, log_dir: str) -> DataFrame:
    """Order count and exact revenue per store and order type over the whole log."""
    rows = good_orders(spark, log_dir, ["partition", "offset", "locationId", "orderType", "finalAmount"])
    return aggregates.revenue_totals(rows, ["locationId", "orderType"])


def store_totals_changelog(spark: SparkSession, log_dir: str, bucket_ms: int = 60_000) -> DataFrame:
    """Running count and revenue of each store and type after every order."""
    rows = good_orders(spark, log_dir, ["partition", "offset", "timestamp", "locationId", "orderType", "finalAmount"])
    running = aggregates.running_aggregates(
        rows,
        ["locationId", "orderType"],
        timefn.instant_to_millis("timestamp"),
        {
            "order_count": ("sum", F.lit(1).cast("bigint")),
            "revenue": ("sum", F.col("finalAmount").cast("decimal(28,2)")),
        },
        bucket_ms=bucket_ms,
    )
    return running.select(
        "partition", "offset", "locationId", "orderType", "order_count",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def store_changes(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every upsert and delete of the stores table, undecodable records left out."""
    rows = store_records(spark, log_dir)
    return tables.table_changes(rows).select(
        "partition", "offset", "timestamp", F.col("key").alias("locationId"), "op",
        "addressLine1", "city", "zip", "contactNum",
    )


def store_records(spark: SparkSession, log_dir: str) -> DataFrame:
    """Keyed store records that decode, plus deletes (null values); one row per record."""
    rows = logs.distinct_records(store_log(spark, log_dir).filter(F.col("key").isNotNull()))
    return codec.decode_stores(rows).filter(F.col("error").isNull())


def build_store_table(spark: SparkSession, log_dir: str) -> DataFrame:
    """The stores table: latest record per store key, deletes applied."""
    latest = tables.latest_by_key(
        store_records(spark, log_dir),
        columns=[*ADDRESS_FIELDS, "contactNum", "partition", "offset"],
    )
    return latest.select(F.col("key").alias("locationId"), *STORE_COLUMNS[1:])


def store_totals_with_address(spark: SparkSession, log_dir: str) -> DataFrame:
    """Order totals of stores that exist at the end of the stores log, with their record."""
    return totals_with_address(store_order_totals(spark, log_dir), build_store_table(spark, log_dir))


def totals_with_address(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Inner join of totals and the stores table on the exact store id."""
    return totals.join(stores.drop("partition", "offset"), "locationId", "inner").select(
        "locationId", "orderType", "order_count", "revenue", *ADDRESS_FIELDS, "contactNum"
    )


def orders_with_store_asof(spark: SparkSession, log_dir: str, bucket_ms: int = 60_000) -> DataFrame:
    """Each good order with the store record in force when it arrived (left join)."""
    orders = good_orders(spark, log_dir, ["partition", "offset", "timestamp", "locationId", "finalAmount"])
    orders = orders.withColumn("_ms", timefn.instant_to_millis("timestamp"))
    stores = store_records(spark, log_dir).withColumn("_tms", timefn.instant_to_millis("timestamp"))
    joined = joins.asof_join(
        orders,
        stores.withColumnRenamed("key", "locationId").select(
            "locationId", "_tms", "partition", "offset", "value",
            F.col("city").alias("s_city"), F.col("zip").alias("s_zip"), F.col("contactNum").alias("s_contact"),
        ),
        key="locationId",
        event_ms="_ms",
        table_ms="_tms",
        payload=["s_city", "s_zip", "s_contact"],
        how="left",
        bucket_ms=bucket_ms,
    )
    return joined.select(
        "partition", "offset", "locationId", "finalAmount",
        F.col("s_city").alias("city"), F.col("s_zip").alias("zip"), F.col("s_contact").alias("contactNum"),
    )


# ---- event time and windows -----------------------------------------------------


def orders_with_event_time(spark: SparkSession, log_dir: str, columns=("locationId", "orderType", "finalAmount")) -> DataFrame:
    rows = good_orders(spark, log_dir, ["partition", "offset", "orderedDateTime", *columns])
    return windows.assign_event_time(rows)


def assign_event_time(spark: SparkSession, log_dir: str) -> DataFrame:
    """Event time of each good order, and its partition's stream time."""
    return orders_with_event_time(spark, log_dir, ()).select("partition", "offset", "event_time", "stream_time")


def tag_order_lateness(
    spark: SparkSession, log_dir: str, size_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """on_time, in_grace or dropped for each good order with an event time."""
    rows = orders_with_event_time(spark, log_dir, ()).filter(F.col("event_ms").isNotNull())
    return windows.tag_lateness(rows, size_ms, grace_ms).select(
        "partition", "offset", "event_time", "window_start", "tag"
    )


def late_orders_report(
    spark: SparkSession, log_dir: str, size_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Orders and revenue per store and lateness tag (no_time when there is no event time)."""
    rows = windows.tag_lateness(orders_with_event_time(spark, log_dir, ("locationId", "finalAmount")), size_ms, grace_ms)
    return aggregates.revenue_totals(rows, ["locationId", "tag"])


def store_window_totals(
    spark: SparkSession, log_dir: str, size_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Count and revenue per store, type and tumbling window; orders past grace are dropped."""
    rows = windows.tag_lateness(orders_with_event_time(spark, log_dir), size_ms, grace_ms)
    kept = rows.filter(F.col("event_ms").isNotNull() & (F.col("tag") != windows.DROPPED))
    return window_totals(kept, size_ms)


def window_totals(kept: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Tumbling-window count and exact revenue per store and type of rows with ``event_ms``."""
    return windows.tumbling(
        kept,
        ["locationId", "orderType"],
        F.col("event_ms"),
        size_ms,
        [
            F.count(F.lit(1)).alias("order_count"),
            F.sum("finalAmount").cast("decimal(28,2)").alias("revenue"),
        ],
    )


def store_window_totals_job(spark: SparkSession, log_dir: str, table_path: str) -> None:
    """Write the window totals table partitioned by the window's UTC date."""
    out = store_window_totals(spark, log_dir).withColumn("window_date", F.to_date("window_start"))
    out.write.mode("overwrite").partitionBy("window_date").parquet(table_path)


def read_window_totals(spark: SparkSession, table_path: str, date_from=None, date_to=None) -> DataFrame:
    """Read the stored window totals; date bounds prune partitions."""
    df = spark.read.parquet(table_path)
    if date_from is not None:
        df = df.filter(F.col("window_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        df = df.filter(F.col("window_date") <= F.lit(date_to).cast("date"))
    return df.drop("window_date")


def localize_window_bounds(spark: SparkSession, log_dir: str, zone: str = "America/Chicago") -> DataFrame:
    """Window totals with their bounds shown as US Central wall-clock time."""
    rows = windows.localize(
        store_window_totals(spark, log_dir),
        {"window_start_local": "window_start", "window_end_local": "window_end"},
        zone,
    )
    return rows.select(
        "locationId", "orderType", "window_start", "window_start_local", "window_end_local", "order_count"
    )
