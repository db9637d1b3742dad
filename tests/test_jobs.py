"""Jobs that write: typed orders and dead letters, routed topics, a store-keyed log, window and text outputs."""

import datetime as dt

from pyspark.sql import functions as F

from keyflow.functions.schemas import ENVELOPE
from keyflow.plans import greetings, orders
from keyflow.streaming import jobs
from tests.logs import write_log
from tests.test_orders_golden import BAD_VALUES, STANDARD_ROUND, order, order_rows


def test_ingest_job_writes_orders_and_dead_letters(spark, scratch):
    write_log(spark, scratch, "order_log", order_rows(STANDARD_ROUND + BAD_VALUES))
    bad = orders.ingest_orders_job(spark, scratch, f"{scratch}/out/orders", f"{scratch}/out/dead")
    assert bad == len(BAD_VALUES)
    assert spark.read.parquet(f"{scratch}/out/orders").count() == 4
    dead = spark.read.parquet(f"{scratch}/out/dead")
    assert dead.count() == len(BAD_VALUES) and "value" in dead.columns


def test_routing_job_appends_only_new_orders(spark, scratch):
    rows, out = order_rows(STANDARD_ROUND * 4), f"{scratch}/routed"
    log = spark.createDataFrame(rows, ENVELOPE)
    for seen in (5, 5, len(rows), len(rows)):
        orders.append_orders_by_type(log.filter(F.col("offset") < seen), out, partitions=2)
    written = orders.routed_orders(spark, out).collect()
    assert sorted(r.source_offset for r in written) == list(range(len(rows)))
    assert all((r.run == 1) == (r.source_offset < 5) for r in written)
    for topic, partition in {(r.topic, r.partition) for r in written}:
        own = sorted((r.offset, r.run) for r in written if (r.topic, r.partition) == (topic, partition))
        assert [o for o, _ in own] == list(range(len(own))) and [n for _, n in own] == sorted(n for _, n in own)


def test_a_run_has_one_number_for_both_types(spark, scratch):
    values = [order(i, "s", "1.00", "GENERAL" if i < 3 else "RESTAURANT") for i in range(6)]
    log, out = spark.createDataFrame(order_rows(values), ENVELOPE), f"{scratch}/routed"
    for seen in (3, 6):
        orders.append_orders_by_type(log.filter(F.col("offset") < seen), out, partitions=2)
    assert {(r.topic, r.run) for r in orders.routed_orders(spark, out).collect()} == {("general_orders", 1), ("restaurant_orders", 2)}


def test_window_table_is_partitioned_by_date(spark, scratch):
    values = [order(i, "s", "1.00", "GENERAL", when=w) for i, w in enumerate(["2024-03-01T10:00:00", "2024-03-02T10:00:00"])]
    write_log(spark, scratch, "order_log", order_rows(values, start="2024-03-01 16:00:00"))
    table = f"{scratch}/windows"
    orders.store_window_totals_job(spark, scratch, table)
    one_day = orders.read_window_totals(spark, table, "2024-03-02", "2024-03-02")
    assert [r.window_start for r in one_day.collect()] == [dt.datetime(2024, 3, 2, 16, 0)]
    assert "PartitionFilters: [isnotnull(window_date" in one_day._jdf.queryExecution().executedPlan().toString()


def test_text_and_topic_outputs(spark, scratch):
    write_log(spark, scratch, "order_log", order_rows(STANDARD_ROUND))
    orders.print_labeled_orders_job(spark, scratch, f"{scratch}/lines")
    lines = [r.value for r in spark.read.text(f"{scratch}/lines").collect()]
    assert len(lines) == 4 and all(line.startswith("[orders]: store_") for line in lines)
    orders.split_unwritable_job(spark, scratch, f"{scratch}/ok", f"{scratch}/rejected", max_bytes=100)
    assert spark.read.parquet(f"{scratch}/ok").count() == 0
    assert spark.read.parquet(f"{scratch}/rejected").count() == 4
    rows = [("greetings", 0, 0, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), None, '{"message":"hi","timeStamp":null}')]
    write_log(spark, scratch, "greeting_log", rows)
    greetings.write_greetings_uppercase(spark, scratch, f"{scratch}/topics")
    assert [r.message for r in spark.read.parquet(f"{scratch}/topics/greetings_uppercase").collect()] == ["HI"]


def test_store_totals_count_each_record_once_in_a_log_with_gaps(spark, scratch):
    """A made-up log with copies in other files, late records and missing offsets."""
    value = '{"orderId":1,"locationId":"s","finalAmount":1.5,"orderType":"GENERAL"}'
    parts = [[0, 1, 1, 5, 2000], [1, 3, 5, 2001, 2003], [0, 2, 2000, 2002, 4000]]
    for offsets in parts:
        rows = [("orders", p, o, None, "k", value) for p in (0, 1) for o in offsets]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        query = jobs.start_store_totals(spark, f"{scratch}/source", f"{scratch}/out", f"{scratch}/checkpoint", max_files_per_trigger=1)
        query.awaitTermination()
    count = 2 * len({o for offsets in parts for o in offsets})
    assert [(r.order_count, float(r.revenue)) for r in jobs.totals_table(f"{scratch}/out").read(spark).collect()] == [(count, 1.5 * count)]


def test_state_has_no_more_parts_than_the_cluster_has_cores(spark, scratch):
    """Made-up words; each part of the state writes files in every batch."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.createDataFrame([("words", 0, 0, None, "k", "v")], ENVELOPE).write.parquet(f"{scratch}/source")
    spark.conf.set(name, "50")
    try:
        query = jobs.start_word_table(spark, f"{scratch}/source", f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert spark.conf.get(name) == "50"
    finally:
        spark.conf.set(name, before)
    assert query.lastProgress.stateOperators[0].numShufflePartitions <= spark.sparkContext.defaultParallelism


def test_interval_join_keeps_one_state_store_for_both_sides(spark, scratch):
    """Made-up terms, whose descriptions come after a restart: one in time, one five seconds later."""
    before = {name: spark.conf.get(name, None) for name in jobs.JOIN_STATE}
    for topic, seconds in (("alphabet_abbreviations", (1, 1)), ("alphabet_descriptions", (3, 6))):
        rows = [(topic, 0, i, dt.datetime(2024, 3, 1, 0, 0, s, tzinfo=dt.timezone.utc), "ab"[i], topic) for i, s in enumerate(seconds)]
        spark.createDataFrame(rows * 2, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        query = jobs.start_alphabet_join(spark, f"{scratch}/source", f"{scratch}/out", f"{scratch}/checkpoint", "1 minute")
        query.awaitTermination()
        join = query.lastProgress.stateOperators[0]
        assert join.operatorName == "symmetricHashJoin" and join.numStateStoreInstances == join.numShufflePartitions
    assert [(r.key, r.abbreviation_offset, r.description_offset) for r in spark.read.parquet(f"{scratch}/out").collect()] == [("a", 0, 0)]
    assert before == {name: spark.conf.get(name, None) for name in jobs.JOIN_STATE}
