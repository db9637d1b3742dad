"""Sales reports on good orders: items, discounts, days and states, weeks compared, stores without records, and what re-sent records add."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions import timefn
from keyflow.operators import aggregates, quality
from keyflow.plans import orders
from keyflow.sources import logs

HOUR_MS = 3_600_000
WEEK_MS = 7 * 24 * HOUR_MS


def order_lines_revenue(spark: SparkSession, log_dir: str) -> DataFrame:
    """Units, revenue, orders and discounts per item name; lines without an item form one row.

    An order's discount is the sum of its lines minus its final amount, and
    counts once, in full, at each item that the order contains.
    """
    rows = orders.good_orders(spark, log_dir, ["partition", "offset", "finalAmount", "orderLineItems"])
    total = F.expr("aggregate(orderLineItems, cast(0 as decimal(28,2)), (t, l) -> cast(t + coalesce(l.amount, 0) as decimal(28,2)))")
    # Each line gives its units and revenue, and each different item of an order one more entry for the order itself.
    lines = F.expr(
        "transform(orderLineItems, l -> struct(l.item as item, cast(coalesce(l.count, 0) as bigint) as units, "
        "cast(coalesce(l.amount, 0) as decimal(28,2)) as revenue, 0L as orders, cast(0 as decimal(28,2)) as discount))"
    )
    once = F.expr(
        "transform(array_distinct(transform(orderLineItems, l -> l.item)), i -> struct(i as item, 0L as units, "
        "cast(0 as decimal(28,2)) as revenue, 1L as orders, discount))"
    )
    priced = rows.withColumn("discount", (total - F.col("finalAmount")).cast("decimal(28,2)"))
    return priced.select(F.inline(F.concat(lines, once))).groupBy("item").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("orders").alias("order_count"),
        F.sum("discount").cast("decimal(28,2)").alias("discount"),
    )


def items_bought_together(spark: SparkSession, log_dir: str) -> DataFrame:
    """For every two items that share an order, the orders with both and with each."""
    rows = orders.good_orders(spark, log_dir, ["partition", "offset", "orderLineItems"])
    items = F.expr("array_sort(array_distinct(filter(transform(orderLineItems, l -> l.item), i -> i is not null)))")
    each = rows.select(items.alias("items")).select("items", F.posexplode("items").alias("place", "item_a"))
    # An item's pair with itself counts the orders that contain it.
    pairs = each.select("item_a", F.explode(F.expr("slice(items, place + 1, size(items))")).alias("item_b"))
    counts = aggregates.count_by_key(pairs, ["item_a", "item_b"], "order_count")
    alone = F.max(F.when(F.col("item_a") == F.col("item_b"), F.col("order_count")))
    return counts.select(
        "item_a", "item_b", "order_count",
        alone.over(Window.partitionBy("item_a")).alias("item_a_orders"),
        alone.over(Window.partitionBy("item_b")).alias("item_b_orders"),
    ).filter("item_a != item_b")


def daily_sales_report(spark: SparkSession, log_dir: str) -> DataFrame:
    """Orders, revenue and selling stores per state, local day and order type.

    Orders are totalled per store and day before they meet the stores table.
    """
    rows = orders.good_orders(spark, log_dir, ["partition", "offset", "locationId", "orderType", "finalAmount", "orderedDateTime"])
    days = aggregates.revenue_totals(
        rows.withColumn("order_date", F.to_date("orderedDateTime")), ["locationId", "order_date", "orderType"]
    )
    states = orders.build_store_table(spark, log_dir).select("locationId", "state")
    return days.join(states, "locationId", "left").groupBy("state", "order_date", "orderType").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("store_count"),
    )


def resent_order_totals(spark: SparkSession, log_dir: str) -> DataFrame:
    """Orders and revenue per store and type that records sent again add to the totals.

    Records with the same raw value are one order; a SHA-256 digest stands for
    the value, so the text itself isn't shuffled.
    """
    fields = ["locationId", "orderType", "finalAmount"]
    good = quality.good(orders.decoded_orders(spark, log_dir))
    records = logs.distinct_records(good.select("partition", "offset", *fields, F.sha2("value", 256).alias("digest")))
    sent = records.groupBy("digest", *fields).agg((F.count(F.lit(1)) - 1).alias("again")).filter("again > 0")
    return sent.groupBy("locationId", "orderType").agg(
        F.sum("again").alias("resent_count"),
        F.sum(F.col("again") * F.col("finalAmount")).cast("decimal(28,2)").alias("resent_revenue"),
    )


def store_history(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each version of a store's record with the span of time in which it was in force."""
    following = F.lead("timestamp").over(Window.partitionBy("key").orderBy("timestamp", "partition", "offset"))
    rows = orders.store_records(spark, log_dir).withColumn("valid_to", following).filter(F.col("value").isNotNull())
    return rows.select(
        F.col("key").alias("locationId"), F.col("timestamp").alias("valid_from"), "valid_to", *orders.STORE_COLUMNS[1:]
    )


def reconcile_stores(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each store id with its sales, whether it has a live record, and other spellings of it.

    Spellings of an id differ only in the case of A to Z or in spaces at either end.
    """
    totals = orders.store_order_totals(spark, log_dir).groupBy("locationId").agg(
        F.sum("order_count").alias("order_count"), F.sum("revenue").alias("revenue")
    )
    records = orders.build_store_table(spark, log_dir).select("locationId", F.lit(True).alias("has_record"))
    letters = string.ascii_uppercase
    plain = F.translate(F.trim("locationId"), letters, letters.lower())
    spellings = F.sort_array(F.collect_list("locationId").over(Window.partitionBy(plain)))
    return totals.join(records, "locationId", "full").select(
        "locationId",
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce("has_record", F.lit(False)).alias("has_record"),
        F.filter(spellings, lambda other: other != F.col("locationId")).alias("other_spellings"),
    )


def store_week_over_week(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each store's orders and revenue per UTC hour beside those of the same hour a week earlier.

    A store has a row for each hour with orders in either week, up to the last
    hour of the log.  The earlier values are null where the log starts later.
    """
    rows = orders.good_orders(spark, log_dir, ["partition", "offset", "timestamp", "locationId", "finalAmount"])
    hour = timefn.window_start_millis(timefn.instant_to_millis("timestamp"), HOUR_MS)
    hours = aggregates.revenue_totals(rows.withColumn("hour", hour), ["locationId", "hour"])
    # Each hour's totals also go to the hour a week later, as its earlier values.
    moved = hours.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(WEEK_MS)))).withColumn("hour", F.col("hour") + F.col("shift"))
    both = moved.groupBy("locationId", "hour").agg(
        *(F.sum(F.when(F.col("shift") == shift, F.col(c)).otherwise(0)).alias(prefix + c)
          for shift, prefix in ((0, ""), (WEEK_MS, "previous_")) for c in ("order_count", "revenue"))
    )
    first, last = (hours.agg(f("hour")).scalar() for f in (F.min, F.max))
    known = F.col("hour") - WEEK_MS >= first
    return both.filter(F.col("hour") <= last).select(
        "locationId",
        timefn.millis_to_ntz("hour").alias("hour_start"),
        "order_count",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        F.when(known, F.col("previous_order_count")).alias("previous_count"),
        F.when(known, F.col("previous_revenue").cast("decimal(28,2)")).alias("previous_revenue"),
    )
