"""Sales reports against plain loops over the ingested orders, on tables with odd rows."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from keyflow.plans import orders, results, sales


@pytest.fixture(scope="module")
def log_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def good(spark, log_dir):
    return orders.good_orders(spark, log_dir, [*orders.ORDER_COLUMNS, "value"]).collect()


def test_items(spark, log_dir, good):
    units, revenue, count, discount, both = Counter(), Counter(), Counter(), Counter(), Counter()
    for order in good:
        lines = order.orderLineItems or []
        for line in lines:
            units[line.item] += line["count"] or 0
            revenue[line.item] += line.amount or 0
        for item in {line.item for line in lines}:
            count[item] += 1
            discount[item] += sum(line.amount or 0 for line in lines) - order.finalAmount
        both.update(combinations(sorted({line.item for line in lines} - {None}), 2))
    got = sales.order_lines_revenue(spark, log_dir).collect()
    assert count and {r.item: tuple(r)[1:] for r in got} == {i: (units[i], revenue[i], count[i], discount[i]) for i in count}
    pairs = sales.items_bought_together(spark, log_dir).collect()
    assert sorted(map(tuple, pairs)) == sorted((a, b, n, count[a], count[b]) for (a, b), n in both.items())


def test_days_and_resent_orders(spark, log_dir, good):
    states = {r.locationId: r.state for r in orders.build_store_table(spark, log_dir).collect()}
    days, copies = defaultdict(list), defaultdict(list)
    for order in good:
        day = order.orderedDateTime and order.orderedDateTime.date()
        days[states.get(order.locationId), day, order.orderType].append(order)
        copies[order.value].append(order)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sales.daily_sales_report(spark, log_dir).collect()}
    assert got == {k: (len(v), sum(o.finalAmount for o in v), len({o.locationId for o in v})) for k, v in days.items()}
    again = defaultdict(list)
    for same in copies.values():
        for order in same[1:]:
            again[order.locationId, order.orderType].append(order.finalAmount)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in sales.resent_order_totals(spark, log_dir).collect()}
    assert got == {k: (len(v), sum(v)) for k, v in again.items()}


def test_store_history_ends_in_the_stores_table(spark, log_dir):
    history = sales.store_history(spark, log_dir)
    now = history.filter("valid_to is null").select(*orders.STORE_COLUMNS).collect()
    assert sorted(now, key=repr) == sorted(orders.build_store_table(spark, log_dir).collect(), key=repr)
    spans = defaultdict(list)
    for r in history.collect():
        spans[r.locationId].append((r.valid_from, r.valid_to or dt.datetime.max))
    for own in spans.values():
        own.sort()
        assert all(a[1] <= b[0] for a, b in zip(own, own[1:]))


def test_stored_tables_answer_the_store_report(spark, log_dir):
    got = results.store_report_from_tables(spark, log_dir, from_time="2024-03-10T06:00:00", to_time="2024-03-12T12:00:00")
    windows = results.window_count_range(spark, log_dir, "2024-03-10T06:00:00", "2024-03-12T12:00:00").collect()
    totals = orders.store_order_totals(spark, log_dir).collect()
    rows = got.collect()
    assert {(r.locationId, r.orderType, r.orderCount, r.totalRevenue.runningRevenue) for r in rows} == {tuple(r) for r in totals}
    assert windows and sum(len(r.windows) for r in rows) == len(windows)
    assert all(list(r.windows) == sorted(r.windows) for r in rows)
    assert all(r.windows == [] for r in results.store_report_from_tables(spark, log_dir, from_time="2024-03-11T00:00:00", to_time="2024-03-10T00:00:00").collect())
    assert results.store_report_from_tables(spark, log_dir, "no such store").count() == 0


def test_stores_are_reconciled(spark, log_dir, good):
    def plain(store):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in store.strip(" "))

    records = {r.locationId for r in orders.build_store_table(spark, log_dir).collect()}
    count, revenue = Counter(o.locationId for o in good), Counter()
    for order in good:
        revenue[order.locationId] += order.finalAmount
    ids = records | set(count)
    got = {r.locationId: tuple(r)[1:] for r in sales.reconcile_stores(spark, log_dir).collect()}
    others = {i: sorted(o for o in ids if o != i and plain(o) == plain(i)) for i in ids}
    assert got == {i: (count[i], revenue[i], i in records, others[i]) for i in ids}


def test_weeks_are_compared_by_hour(spark, log_dir, good):
    week, totals = dt.timedelta(days=7), defaultdict(lambda: [0, 0])
    for order in good:
        hour = order.timestamp.replace(minute=0, second=0, microsecond=0)
        totals[order.locationId, hour][0] += 1
        totals[order.locationId, hour][1] += order.finalAmount
    first, last = min(h for _, h in totals), max(h for _, h in totals)
    want = {}
    for store, hour in {*totals, *((s, h + week) for s, h in totals if h + week <= last)}:
        before = tuple(totals.get((store, hour - week), (0, 0))) if hour - week >= first else (None, None)
        want[store, hour] = (*totals.get((store, hour), (0, 0)), *before)
    got = sales.store_week_over_week(spark, log_dir).collect()
    assert len(got) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want
