"""Executed plans: each log is read once, and no table that grows with the log is broadcast."""

import pytest

from keyflow.plans import alphabet, orders

SCANS = {
    orders.assign_event_time: 1,
    orders.tag_order_lateness: 1,
    orders.late_orders_report: 1,
    orders.store_window_totals: 1,
    orders.store_totals_changelog: 1,
    orders.write_orders_by_store: 1,
    orders.orders_with_store_asof: 2,
    alphabet.stream_table_join_inner: 2,
    alphabet.stream_table_join_left: 2,
    alphabet.interval_join_left: 2,
    alphabet.interval_join_full: 2,
}


def final_plan(result):
    result.collect()
    return result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("query", SCANS, ids=lambda q: q.__name__)
def test_reads_each_log_once(spark, data_root, query):
    assert final_plan(query(spark, f"{data_root}/sf0.001")).count("FileScan parquet") == SCANS[query]


@pytest.mark.parametrize("query", [orders.store_totals_changelog, orders.orders_with_store_asof], ids=lambda q: q.__name__)
def test_values_of_earlier_buckets_are_not_broadcast(spark, data_root, query):
    assert "Broadcast" not in final_plan(query(spark, f"{data_root}/sf0.001"))
