"""Read-side queries over the stored totals and window tables.

Each takes the totals (or window totals) as a DataFrame, so it serves a
table read from storage as well as one computed on the spot.  ``order_type``
names an order type by its topic, ``general_orders`` or
``restaurant_orders``; anything else raises ``ValueError``.  Unknown stores
and reversed time ranges give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.schemas import order_type_for
from keyflow.plans import orders
from keyflow.session import scratch_path

WINDOW_COLUMNS = ["locationId", "orderCount", "orderType", "startWindow", "endWindow"]


def _total_revenue() -> F.Column:
    return F.struct(
        F.col("locationId"),
        F.col("order_count").alias("runnuingOrderCount"),
        F.col("revenue").cast("decimal(28,2)").alias("runningRevenue"),
    ).alias("totalRevenue")


def counts_by_type(totals: DataFrame, order_type: str = "general_orders") -> DataFrame:
    wanted = order_type_for(order_type)
    return totals.filter(F.col("orderType") == wanted).select(
        "locationId", F.col("order_count").alias("orderCount")
    )


def count_for_location(totals: DataFrame, order_type: str = "general_orders", location_id: str = "store_1001") -> DataFrame:
    return counts_by_type(totals, order_type).filter(F.col("locationId") == F.lit(location_id))


def counts_all(totals: DataFrame) -> DataFrame:
    return totals.select("locationId", F.col("order_count").alias("orderCount"), "orderType")


def revenue_for_type(totals: DataFrame, order_type: str = "general_orders") -> DataFrame:
    wanted = order_type_for(order_type)
    return totals.filter(F.col("orderType") == wanted).select("locationId", "orderType", _total_revenue())


def revenue_all_types(totals: DataFrame) -> DataFrame:
    return totals.select("locationId", "orderType", _total_revenue())


def _window_counts(window_totals: DataFrame) -> DataFrame:
    return window_totals.select(
        "locationId",
        F.col("order_count").alias("orderCount"),
        "orderType",
        F.col("window_start").alias("startWindow"),
        F.col("window_end").alias("endWindow"),
    )


def window_counts_by_type(window_totals: DataFrame, order_type: str = "general_orders") -> DataFrame:
    wanted = order_type_for(order_type)
    return _window_counts(window_totals.filter(F.col("orderType") == wanted))


def window_counts_in_range(
    window_totals: DataFrame, from_time: str = "2024-03-10T12:00:00", to_time: str = "2024-03-10T13:00:00"
) -> DataFrame:
    """Windows whose start lies in [from_time, to_time] (UTC wall-clock), both types."""
    start = F.col("window_start")
    lo = F.lit(from_time).cast("timestamp_ntz")
    hi = F.lit(to_time).cast("timestamp_ntz")
    return _window_counts(window_totals.filter((start >= lo) & (start <= hi)))


def window_revenue_for_type(window_totals: DataFrame, order_type: str = "general_orders") -> DataFrame:
    wanted = order_type_for(order_type)
    return window_totals.filter(F.col("orderType") == wanted).select(
        "locationId",
        _total_revenue(),
        "orderType",
        F.col("window_start").alias("startWindow"),
        F.col("window_end").alias("endWindow"),
    )


def store_report(
    totals: DataFrame,
    window_totals: DataFrame,
    location_id: str | None = None,
    from_time: str = "2024-03-10T00:00:00",
    to_time: str = "2024-03-10T23:59:30",
) -> DataFrame:
    """Totals per store and type, with a list of their windows that start in [from_time, to_time] (UTC)."""
    start = F.col("window_start")
    wanted = window_totals.filter(start.between(F.lit(from_time).cast("timestamp_ntz"), F.lit(to_time).cast("timestamp_ntz")))
    if location_id is not None:
        totals, wanted = (t.filter(F.col("locationId") == F.lit(location_id)) for t in (totals, wanted))
    window = F.struct(
        start.alias("startWindow"), F.col("window_end").alias("endWindow"), F.col("order_count").alias("orderCount"), "revenue"
    )
    lists = wanted.groupBy("locationId", "orderType").agg(F.sort_array(F.collect_list(window)).alias("windows"))
    return totals.join(lists, ["locationId", "orderType"], "left").select(
        "locationId", "orderType", F.col("order_count").alias("orderCount"), _total_revenue(),
        F.coalesce("windows", F.array().cast(lists.schema["windows"].dataType)).alias("windows"),
    )


def store_report_from_tables(
    spark: SparkSession,
    log_dir: str,
    location_id: str | None = None,
    from_time: str = "2024-03-10T00:00:00",
    to_time: str = "2024-03-10T23:59:30",
) -> DataFrame:
    """Store the totals and window tables, then answer ``store_report`` from these alone.

    The window table is partitioned by date, so only the days asked for are read.
    """
    totals, windows = scratch_path(spark, "store-totals"), scratch_path(spark, "window-totals")
    orders.store_order_totals(spark, log_dir).write.parquet(totals)
    orders.store_window_totals_job(spark, log_dir, windows)
    days = orders.read_window_totals(spark, windows, from_time[:10], to_time[:10])
    return store_report(spark.read.parquet(totals), days, location_id, from_time, to_time)


# ---- the same queries over a log folder -------------------------------------------


def orders_count_by_type(spark: SparkSession, log_dir: str, order_type: str = "general_orders") -> DataFrame:
    return counts_by_type(orders.store_order_totals(spark, log_dir), order_type)


def orders_count_by_location(
    spark: SparkSession, log_dir: str, order_type: str = "general_orders", location_id: str = "store_1001"
) -> DataFrame:
    return count_for_location(orders.store_order_totals(spark, log_dir), order_type, location_id)


def orders_count_all(spark: SparkSession, log_dir: str) -> DataFrame:
    return counts_all(orders.store_order_totals(spark, log_dir))


def revenue_by_type(spark: SparkSession, log_dir: str, order_type: str = "general_orders") -> DataFrame:
    return revenue_for_type(orders.store_order_totals(spark, log_dir), order_type)


def revenue_all(spark: SparkSession, log_dir: str) -> DataFrame:
    return revenue_all_types(orders.store_order_totals(spark, log_dir))


def window_count_by_type(spark: SparkSession, log_dir: str, order_type: str = "general_orders") -> DataFrame:
    return window_counts_by_type(orders.store_window_totals(spark, log_dir), order_type)


def window_count_all(spark: SparkSession, log_dir: str) -> DataFrame:
    return _window_counts(orders.store_window_totals(spark, log_dir))


def window_count_range(
    spark: SparkSession, log_dir: str, from_time: str = "2024-03-10T12:00:00", to_time: str = "2024-03-10T13:00:00"
) -> DataFrame:
    return window_counts_in_range(orders.store_window_totals(spark, log_dir), from_time, to_time)


def window_revenue_by_type(spark: SparkSession, log_dir: str, order_type: str = "general_orders") -> DataFrame:
    return window_revenue_for_type(orders.store_window_totals(spark, log_dir), order_type)
