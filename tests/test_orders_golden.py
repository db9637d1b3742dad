"""Golden cases of the orders application on small logs built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyflow.plans import orders, results
from tests.logs import ts, write_log

GENERAL = (
    '{"orderId":12345,"locationId":"store_1234","finalAmount":27.00,"orderType":"GENERAL",'
    '"orderLineItems":[{"item":"Bananas","count":2,"amount":2.00},{"item":"Iphone Charger","count":1,"amount":25.00}],'
    '"orderedDateTime":"2022-12-05T08:55:27"}'
)
RESTAURANT = (
    '{"orderId":12345,"locationId":"store_1234","finalAmount":15.00,"orderType":"RESTAURANT",'
    '"orderLineItems":[{"item":"Pizza","count":2,"amount":12.00},{"item":"Coffee","count":1,"amount":3.00}],'
    '"orderedDateTime":"2022-12-05T08:55:27"}'
)


def order(order_id, store, amount, kind, when="2023-02-21T21:25:01", extra=""):
    return (
        f'{{"orderId":{order_id},"locationId":"{store}","finalAmount":{amount},"orderType":"{kind}",'
        f'"orderLineItems":[],"orderedDateTime":"{when}"{extra}}}'
    )


def order_rows(values, start="2023-02-22 03:25:01", partition=0):
    base = ts(start)
    return [
        ("orders", partition, i, base + dt.timedelta(seconds=i), None if v is None else str(i), v)
        for i, v in enumerate(values)
    ]


def test_encoding_round_trips_the_source_text(spark, scratch):
    write_log(spark, scratch, "order_log", order_rows([GENERAL, RESTAURANT]))
    got = {r.offset: r.value for r in orders.encode_orders(spark, scratch).collect()}
    assert got == {0: GENERAL, 1: RESTAURANT}


def test_encoding_keeps_fractions_nulls_and_accents(spark, scratch):
    value = (
        '{"orderId":7,"locationId":"store_é","finalAmount":1.005,"orderType":"GENERAL",'
        '"orderedDateTime":"2024-03-01T10:00:00.120"}'
    )
    write_log(spark, scratch, "order_log", order_rows([value]))
    row = orders.encode_orders(spark, scratch).collect()[0]
    assert row.key == "7"
    assert row.value == (
        '{"orderId":7,"locationId":"store_é","finalAmount":1.01,"orderType":"GENERAL",'
        '"orderLineItems":null,"orderedDateTime":"2024-03-01T10:00:00.12"}'
    )


BAD_VALUES = [
    "{oops",
    "",
    '[{"orderId":1}]',
    order(3000000000, "s", "1.00", "GENERAL"),
    order('"12"', "s", "1.00", "GENERAL"),
    order(1, "s", "1.00", "BAD"),
    order(1, "s", "1.00", "general"),
    order(1, "s", "null", "GENERAL"),
    order(1, "s", '"1.00"', "GENERAL"),
    order(1, "s", "1.00", "GENERAL", when="2024-03-01T10:00:00Z"),
    '{"orderId":1,"locationId":5,"finalAmount":1.0,"orderType":"GENERAL"}',
    '{"orderId":1,"locationId":"s","finalAmount":1.0,"orderType":"GENERAL","orderLineItems":[{"item":"x","count":1,"amount":"2.00"}]}',
    '{"orderId":1,"locationId":"s","finalAmount":1.0,"orderType":"GENERAL","orderLineItems":[{"item":"x","count":3000000000,"amount":2.0}]}',
    '{"orderId":1,"locationId":"s","finalAmount":1.0,"orderType":"GENERAL","orderLineItems":[null,{"item":"x","count":1,"amount":2.0}]}',
    '{"orderId":1,"locationId":"s","finalAmount":1.0,"orderType":"GENERAL","orderLineItems":[{"item":"x","count":1,"amount":12345678901234567.0}]}',
    '{"orderId":1,"locationId":"s","finalAmount":1.0,"orderType":"GENERAL"},"end"] trailing text',
    '{"orderId":1,"locationId":"s","finalAmount":1.0,"orderType":"GENERAL"} {}',
    '{"orderId":1,"locationId":"s","finalAmount":1.0,"orderType":"GENERAL"},{}',
    None,
]


def test_bad_orders_are_set_aside_with_their_envelope(spark, scratch):
    good = [order(1, "s", "1.00", "GENERAL"), order(2, "s", "2.50", "RESTAURANT", extra=',"couponCode":"X"')]
    rows = order_rows(good + BAD_VALUES)
    write_log(spark, scratch, "order_log", rows + rows[:3])  # the first three records appear twice
    assert sorted(r.offset for r in orders.ingest_orders(spark, scratch).collect()) == [0, 1]
    dead = orders.dead_letter_orders(spark, scratch).collect()
    assert sorted(r.offset for r in dead) == list(range(2, 2 + len(BAD_VALUES)))
    assert {r.value for r in dead} == set(BAD_VALUES)
    counts = orders.order_quality_counts(spark, scratch).collect()[0]
    assert (counts.good, counts.bad) == (2, len(BAD_VALUES))


def test_strict_rule_rejects_unknown_fields(spark, scratch):
    values = [
        order(1, "s", "1.00", "GENERAL"),
        order(2, "s", "1.00", "GENERAL", extra=',"couponCode":"X"'),
        '{"orderId":3,"locationId":"s","finalAmount":1.0,"orderType":"GENERAL","orderLineItems":[{"item":"x","count":1,"amount":2.0,"note":"n"}]}',
    ]
    write_log(spark, scratch, "order_log", order_rows(values))
    assert [r.offset for r in orders.ingest_orders_strict(spark, scratch).collect()] == [0]
    assert orders.ingest_orders(spark, scratch).count() == 3


def test_a_bad_order_stays_rejected_when_one_column_is_selected(spark, scratch):
    write_log(spark, scratch, "order_log", order_rows([order(3000000000, "s", "1.00", "GENERAL")]))
    assert orders.good_orders(spark, scratch, ["locationId"]).count() == 0


def test_error_budget_fails_on_the_eleventh_bad_record(spark, scratch):
    values = []
    for i in range(14):
        values += [order(i, "s", "1.00", "GENERAL"), "{oops"]
    rows = order_rows(values) + order_rows([order(1, "s", "1.00", "GENERAL")], partition=1)
    write_log(spark, scratch, "order_log", rows)
    report = {r.partition: r for r in orders.order_error_budget(spark, scratch).collect()}
    assert report[0].bad_count == 14 and report[0].failing_offset == 21
    assert report[1].bad_count == 0 and report[1].failing_offset is None
    from keyflow.operators.quality import enforce_error_budget

    with pytest.raises(Exception, match="error budget exhausted in partition 0 at offset 21"):
        enforce_error_budget(orders.order_error_budget(spark, scratch)).collect()


STANDARD_ROUND = [
    order(12345, "store_1234", "27.00", "GENERAL"),
    order(54321, "store_1234", "15.00", "RESTAURANT"),
    order(12345, "store_4567", "27.00", "GENERAL"),
    order(12345, "store_4567", "27.00", "RESTAURANT"),
]
STORE_999 = [order(1, "store_999", a, "RESTAURANT") for a in ("27.00", "15.00", "15.00")]
STORES = [
    ("store_1234", '{"locationId":"store_1234","address":{"addressLine1":"1234 Street 1 ","addressLine2":"","city":"City1","state":"State1","zip":"12345"},"contactNum":"1234567890"}'),
    ("store_4567", '{"locationId":"store_4567","address":{"addressLine1":"1234 Street 2 ","addressLine2":"","city":"City2","state":"State2","zip":"541321"},"contactNum":"0987654321"}'),
]


def _stores(extra=()):
    rows = [("stores", 0, i, ts("2023-02-01 00:00:00") + dt.timedelta(minutes=i), k, v) for i, (k, v) in enumerate(STORES)]
    return rows + list(extra)


def test_totals_count_repeated_order_ids_and_join_live_stores(spark, scratch):
    write_log(spark, scratch, "order_log", order_rows(STANDARD_ROUND * 100 + STORE_999))
    write_log(spark, scratch, "store_log", _stores())
    totals = {(r.locationId, r.orderType): (r.order_count, str(r.revenue)) for r in orders.store_order_totals(spark, scratch).collect()}
    assert totals[("store_1234", "GENERAL")] == (100, "2700.00")
    assert totals[("store_4567", "RESTAURANT")] == (100, "2700.00")
    assert totals[("store_999", "RESTAURANT")] == (3, "57.00")
    joined = orders.store_totals_with_address(spark, scratch).collect()
    assert len(joined) == 4 and {r.locationId for r in joined} == {"store_1234", "store_4567"}
    first = [r for r in joined if r.locationId == "store_1234"][0]
    assert (first.addressLine1, first.addressLine2, first.zip) == ("1234 Street 1 ", "", "12345")
    assert [r.orderCount for r in results.orders_count_by_location(spark, scratch, "general_orders", "store_1234").collect()] == [100]
    assert results.orders_count_by_location(spark, scratch, "general_orders", "store_9999").count() == 0
    with pytest.raises(ValueError):
        results.orders_count_by_type(spark, scratch, "GENERAL")
    nested = results.revenue_by_type(spark, scratch, "general_orders").collect()
    assert {r.totalRevenue.runnuingOrderCount for r in nested} == {100}


def test_deleted_and_recreated_stores(spark, scratch):
    later = ts("2023-03-01 00:00:00")
    extra = [
        ("stores", 0, 2, later, "store_4567", None),
        ("stores", 1, 0, later + dt.timedelta(seconds=1), "store_1234", '{"locationId":"store_1234","address":{"addressLine1":"New","city":"C"},"contactNum":null}'),
        ("stores", 1, 1, later, "store_bad", '{"locationId":"store_bad","address":'),
        ("stores", 1, 2, later, None, STORES[0][1]),
        ("stores", 1, 3, later, "STORE_1234 ", STORES[0][1]),
    ]
    write_log(spark, scratch, "store_log", _stores(extra))
    table = {r.locationId: r for r in orders.build_store_table(spark, scratch).collect()}
    assert set(table) == {"store_1234", "STORE_1234 "}
    assert (table["store_1234"].addressLine1, table["store_1234"].addressLine2, table["store_1234"].contactNum) == ("New", None, None)
    changes = orders.store_changes(spark, scratch).collect()
    assert sorted((r.locationId, r.op) for r in changes) == sorted(
        [("store_1234", "upsert"), ("store_4567", "upsert"), ("store_4567", "delete"), ("store_1234", "upsert"), ("STORE_1234 ", "upsert")]
    )


def test_event_time_falls_back_to_the_partition_time_so_far(spark, scratch):
    times = [None, "2023-02-21T21:25:01", "2023-02-21T21:20:00", None, "2023-07-01T12:00:00"]
    values = [
        '{"orderId":1,"locationId":"s","finalAmount":1,"orderType":"GENERAL"' + ("" if t is None else f',"orderedDateTime":"{t}"') + "}"
        for t in times
    ]
    write_log(spark, scratch, "order_log", order_rows(values))
    got = {r.offset: (r.event_time, r.stream_time) for r in orders.assign_event_time(spark, scratch).collect()}
    d = dt.datetime
    assert got[0] == (None, None)
    assert got[1] == (d(2023, 2, 22, 3, 25, 1), d(2023, 2, 22, 3, 25, 1))
    assert got[2] == (d(2023, 2, 22, 3, 20), d(2023, 2, 22, 3, 25, 1))
    assert got[3] == (d(2023, 2, 22, 3, 25, 1), d(2023, 2, 22, 3, 25, 1))
    assert got[4] == (d(2023, 7, 1, 18, 0), d(2023, 7, 1, 18, 0))


def test_lateness_tags_and_grace(spark, scratch):
    local = ["2023-02-27T02:45:40", "2023-02-27T02:46:14", "2023-02-27T02:45:58", "2023-02-27T02:46:15",
             "2023-02-27T02:45:58", "2023-02-26T02:46:15", "2023-02-28T02:46:15", "2023-02-27T02:46:20"]
    values = [order(i, "store_1234", "15.00", "RESTAURANT", when=t) for i, t in enumerate(local)]
    write_log(spark, scratch, "order_log", order_rows(values))
    tags = {r.offset: r.tag for r in orders.tag_order_lateness(spark, scratch).collect()}
    assert tags == {0: "on_time", 1: "on_time", 2: "in_grace", 3: "on_time", 4: "dropped",
                    5: "dropped", 6: "on_time", 7: "dropped"}
    windows = {(r.window_start.strftime("%d %H:%M:%S"), r.order_count) for r in orders.store_window_totals(spark, scratch).collect()}
    assert windows == {("27 08:45:30", 2), ("27 08:46:00", 2), ("28 08:46:00", 1)}
    local_rows = orders.localize_window_bounds(spark, scratch).collect()
    assert {r.window_start_local.strftime("%d %H:%M:%S") for r in local_rows} == {"27 02:45:30", "27 02:46:00", "28 02:46:00"}
    report = {(r.tag, r.order_count) for r in orders.late_orders_report(spark, scratch).collect()}
    assert report == {("on_time", 4), ("in_grace", 1), ("dropped", 3)}


def test_window_range_query_includes_both_ends(spark, scratch):
    values = [order(i, "store_1234", "15.00", "RESTAURANT", when=f"2023-02-16T05:27:{s:02d}") for i, s in enumerate(range(0, 60, 2))]
    write_log(spark, scratch, "order_log", order_rows(values, start="2023-02-16 11:27:00"))
    rows = results.window_count_range(spark, scratch, "2023-02-16T11:27:00", "2023-02-16T11:27:00").collect()
    assert [(r.orderCount, r.endWindow) for r in rows] == [(15, dt.datetime(2023, 2, 16, 11, 27, 30))]
    assert results.window_count_range(spark, scratch, "2023-02-16T11:27:00", "2023-02-16T11:27:30").count() == 2
    assert results.window_count_range(spark, scratch, "2023-02-16T11:28:00", "2023-02-16T11:27:00").count() == 0
    revenue = results.window_revenue_by_type(spark, scratch, "restaurant_orders").collect()
    assert sorted(str(r.totalRevenue.runningRevenue) for r in revenue) == ["225.00", "225.00"]


def test_routing_rekeying_and_printing(spark, scratch):
    write_log(spark, scratch, "order_log", order_rows(STANDARD_ROUND + [None]))
    routed = {r.source_offset: r.topic for r in orders.split_orders_by_type(spark, scratch).collect()}
    assert routed == {0: "general_orders", 1: "restaurant_orders", 2: "general_orders", 3: "restaurant_orders"}
    lines = {r.offset: r.line for r in orders.print_labeled_orders(spark, scratch).collect()}
    assert lines[0] == "[orders]: store_1234, " + STANDARD_ROUND[0]
    rekeyed = orders.rekey_orders_by_store(spark, scratch).collect()
    assert {(r.old_key, r.key) for r in rekeyed} == {("0", "store_1234"), ("1", "store_1234"), ("2", "store_4567"), ("3", "store_4567")}
    assert orders.general_orders(spark, scratch).count() == 2
    sizes = {r.offset: (r.value_bytes, r.writable) for r in orders.split_unwritable(spark, scratch, max_bytes=100).collect()}
    assert sizes[4] == (None, True) and sizes[0][1] is False


def test_store_keyed_log_numbers_offsets_per_partition(spark, scratch):
    write_log(spark, scratch, "order_log", order_rows(STANDARD_ROUND * 5))
    out = orders.write_orders_by_store(spark, scratch, partitions=3).collect()
    by_partition = {}
    for r in out:
        by_partition.setdefault(r.partition, []).append(r)
    for part, rows in by_partition.items():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == list(range(len(rows)))
        assert len({r.key for r in rows}) >= 1
        assert [r.source_offset for r in rows] == sorted(r.source_offset for r in rows)
    assert len({(r.key, r.partition) for r in out}) == 2


def test_reading_from_start_offsets(spark, scratch):
    rows = order_rows(STANDARD_ROUND) + order_rows(STANDARD_ROUND, partition=1)
    write_log(spark, scratch, "order_log", rows + rows)
    assert orders.read_orders_from_offsets(spark, scratch).count() == 8
    assert orders.read_orders_from_offsets(spark, scratch, {0: 2}).count() == 6
    assert orders.read_orders_from_offsets(spark, scratch, "latest").count() == 0


def test_asof_store_lookup_uses_the_record_in_force(spark, scratch):
    write_log(spark, scratch, "order_log", order_rows(STANDARD_ROUND[:2], start="2023-02-01 00:00:30"))
    extra = [("stores", 0, 2, ts("2023-02-01 00:00:31"), "store_1234", None)]
    write_log(spark, scratch, "store_log", _stores(extra))
    got = {r.offset: r.city for r in orders.orders_with_store_asof(spark, scratch).collect()}
    assert got == {0: "City1", 1: None}
