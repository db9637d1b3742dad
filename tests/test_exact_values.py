"""A value is good only if it is exactly one JSON object, and a log is read once and as it lies."""

import os

import pytest

from keyflow.functions import codec
from keyflow.plans import orders, words
from keyflow.streaming.upsert import UpsertTable

# Made up for the test.
GOOD = '{"orderId":1,"locationId":"store_1","finalAmount":2.5,"orderType":"GENERAL","orderLineItems":[],"orderedDateTime":"2024-03-01T10:00:00"}'


@pytest.mark.parametrize("value", [GOOD + " xyz", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "]", "[" + GOOD + "]", "", GOOD.replace(':00"', ':00\\n"')])
def test_anything_but_one_object_is_bad(spark, value):
    rows = spark.createDataFrame([(GOOD,), (value,)], "value string")
    errors = [r["error"] for r in codec.decode_orders(rows).select("value", "error").orderBy((rows.value == GOOD).desc()).collect()]
    assert errors[0] is None and errors[1] is not None


@pytest.mark.parametrize("query", [orders.store_totals_changelog, words.word_count_changelog])
def test_running_values_read_their_log_once(spark, data_root, query):
    frame = query(spark, os.path.join(data_root, "sf0.001"))
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Scan parquet") == 1 and "RoundRobin" not in plan


def test_failed_replay_leaves_the_table_as_it_was(spark, tmp_path):
    table = UpsertTable(str(tmp_path / "totals"), ["key"])
    table.write_batch(spark.createDataFrame([("a", 1)], "key string, n long"), 0)
    table.write_batch(spark.createDataFrame([("a", 2)], "key string, n long"), 1)
    broken = spark.createDataFrame([("a", 9)], "key string, n long").selectExpr("key", "raise_error('lost')::bigint as n")
    with pytest.raises(Exception, match="lost"):
        table.write_batch(broken, 1)
    assert [tuple(r) for r in table.read(spark).select("key", "n").collect()] == [("a", 2)]
    table.write_batch(spark.createDataFrame([("a", 3)], "key string, n long"), 1)
    assert [tuple(r) for r in table.read(spark).select("key", "n").collect()] == [("a", 3)]
