"""Laws that tie the queries together, checked on the full small scale and on odd rows."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyflow.functions import codec
from keyflow.plans import alphabet, orders, results, words
from tests.compare import spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def log_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_encoding_then_decoding_gives_the_same_order(spark, log_dir):
    typed = orders.ingest_orders(spark, log_dir)
    encoded = orders.encode_orders(spark, log_dir)
    again = codec.decode_orders(encoded).filter(F.col("error").isNull())
    cols = ["partition", "offset", "orderId", "locationId", "finalAmount", "orderType", "orderLineItems", "orderedDateTime"]
    assert spark_rows(again.select(*cols)) == spark_rows(typed.select(*cols))
    keys = encoded.join(typed.select("partition", "offset", "orderId"), ["partition", "offset"]).filter(
        F.col("key") != F.col("orderId").cast("string")
    )
    assert keys.count() == 0


def test_good_and_bad_records_cover_the_log_once(spark, log_dir):
    distinct = orders.order_log(spark, log_dir).select("partition", "offset").distinct().count()
    good = orders.ingest_orders(spark, log_dir).count()
    bad = orders.dead_letter_orders(spark, log_dir).count()
    assert good + bad == distinct
    counts = orders.order_quality_counts(spark, log_dir).agg(F.sum("good"), F.sum("bad")).first()
    assert (counts[0], counts[1]) == (good, bad)
    budget = orders.order_error_budget(spark, log_dir).agg(F.sum("bad_count")).first()[0]
    assert budget == bad
    assert orders.ingest_orders_strict(spark, log_dir).join(
        orders.ingest_orders(spark, log_dir), ["partition", "offset"], "left_anti"
    ).count() == 0


def test_routing_partitions_the_good_records(spark, log_dir):
    routed = orders.split_orders_by_type(spark, log_dir)
    assert routed.count() == orders.ingest_orders(spark, log_dir).count()
    assert routed.select("source_partition", "source_offset").distinct().count() == routed.count()
    general = orders.general_orders(spark, log_dir).count()
    assert routed.filter(F.col("topic") == "general_orders").count() == general


def test_store_keyed_log(spark, log_dir):
    out = orders.write_orders_by_store(spark, log_dir, partitions=5)
    assert out.count() == orders.ingest_orders(spark, log_dir).count()
    assert out.groupBy("key").agg(F.countDistinct("partition").alias("n")).filter("n > 1").count() == 0
    dense = out.groupBy("partition").agg(F.min("offset"), F.max("offset"), F.count(F.lit(1)), F.countDistinct("offset")).collect()
    for _, lo, hi, n, nd in dense:
        assert lo == 0 and hi == n - 1 and nd == n
    w = Window.partitionBy("partition").orderBy("offset")
    prev = F.lag(F.struct("timestamp", "source_partition", "source_offset")).over(w)
    ordered = out.withColumn("_prev", prev).filter(F.col("_prev") > F.struct("timestamp", "source_partition", "source_offset"))
    assert ordered.count() == 0


def test_reading_from_offsets(spark, log_dir):
    log = orders.order_log(spark, log_dir).select("partition", "offset").distinct()
    starts = {0: 50, 1: 10_000_000}
    want = log.filter(((F.col("partition") == 0) & (F.col("offset") >= 50)) | (F.col("partition") > 1)).count()
    assert orders.read_orders_from_offsets(spark, log_dir, starts).count() == want
    assert orders.read_orders_from_offsets(spark, log_dir, "latest").count() == 0


def test_writable_split_counts_bytes(spark, log_dir):
    rows = orders.split_unwritable(spark, log_dir, max_bytes=300).collect()
    log = {(r.partition, r.offset): r.value for r in orders.order_log(spark, log_dir).collect()}
    for r in rows:
        v = log[(r.partition, r.offset)]
        size = None if v is None else len(v.encode("utf-8"))
        assert r.value_bytes == size and r.writable == (size is None or size <= 300)


def _apply_changes(changes, key, columns):
    order = F.struct("timestamp", "partition", "offset")
    latest = changes.groupBy(key).agg(F.max_by(F.struct("op", *columns), order).alias("l"))
    return latest.filter(F.col("l.op") == "upsert").select(key, *[F.col(f"l.{c}").alias(c) for c in columns])


def test_store_changes_rebuild_the_table(spark, log_dir):
    cols = ["addressLine1", "city", "zip", "contactNum"]
    rebuilt = _apply_changes(orders.store_changes(spark, log_dir), "locationId", cols)
    assert spark_rows(rebuilt) == spark_rows(orders.build_store_table(spark, log_dir).select("locationId", *cols))


def test_word_changes_rebuild_the_table(spark, log_dir):
    changes = words.word_table_changes(spark, log_dir).join(
        words.word_records(spark, log_dir, keep_deletes=True).select("partition", "offset", "timestamp"), ["partition", "offset"]
    )
    rebuilt = _apply_changes(changes, "key", ["value"])
    assert spark_rows(rebuilt) == spark_rows(words.word_table_job(spark, log_dir).select("key", "value"))


def test_running_counts_end_at_the_totals(spark, log_dir):
    log = words.word_count_changelog(spark, log_dir).groupBy("key").agg(F.max("running_count").alias("count"))
    assert spark_rows(log) == spark_rows(words.word_counts(spark, log_dir))


def test_outer_joins_contain_the_inner_join(spark, log_dir):
    inner = spark_rows(alphabet.interval_join_inner(spark, log_dir))
    left = alphabet.interval_join_left(spark, log_dir)
    assert spark_rows(left.filter(F.col("description_offset").isNotNull())) == inner
    abbr = alphabet.alphabet_records(spark, log_dir, "alphabet_abbreviations").count()
    assert left.select("abbreviation_offset", "abbreviation_ts").distinct().count() <= abbr
    full = alphabet.interval_join_full(spark, log_dir)
    both = full.filter(F.col("description_offset").isNotNull() & F.col("abbreviation_offset").isNotNull())
    assert spark_rows(both) == inner
    st_left = alphabet.stream_table_join_left(spark, log_dir)
    assert spark_rows(st_left.filter(F.col("description").isNotNull())) == spark_rows(alphabet.stream_table_join_inner(spark, log_dir))
    assert st_left.count() == abbr


def test_result_queries_reshape_the_totals(spark, log_dir):
    totals = orders.store_order_totals(spark, log_dir)
    general = totals.filter(F.col("orderType") == "GENERAL").select("locationId", F.col("order_count").alias("orderCount"))
    assert spark_rows(results.orders_count_by_type(spark, log_dir)) == spark_rows(general)
    assert results.orders_count_all(spark, log_dir).count() == totals.count()
    nested = results.revenue_all(spark, log_dir).select("locationId", "orderType", "totalRevenue.runningRevenue")
    assert spark_rows(nested) == spark_rows(totals.select("locationId", "orderType", "revenue"))
    windows = orders.store_window_totals(spark, log_dir)
    assert results.window_count_all(spark, log_dir).count() == windows.count()
    for kind in ("general_orders", "restaurant_orders"):
        with_kind = results.window_count_by_type(spark, log_dir, kind).count()
        assert with_kind == windows.filter(F.col("orderType") == kind.split("_")[0].upper()).count()
    assert results.window_count_range(spark, log_dir, "2024-03-31T00:00:00", "2024-03-01T00:00:00").count() == 0


def test_lateness_report_covers_every_good_order(spark, log_dir):
    report = orders.late_orders_report(spark, log_dir).groupBy("locationId").agg(F.sum("order_count").alias("n"))
    good = orders.ingest_orders(spark, log_dir).groupBy("locationId").agg(F.count(F.lit(1)).alias("n"))
    assert spark_rows(report) == spark_rows(good)
    local = orders.localize_window_bounds(spark, log_dir)
    shifted = local.filter(
        (F.col("window_start") < F.lit("2024-03-10 08:00:00").cast("timestamp_ntz"))
        & (F.col("window_start_local") != F.col("window_start") - F.expr("INTERVAL 6 HOURS"))
    )
    assert shifted.count() == 0
