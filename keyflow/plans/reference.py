"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>_reference.sql`` file is a plain, single-node statement of
a query's result over the raw topic logs, registered as views under their
table names (``order_log``, ``store_log``, ``word_log``, ...).  The tests
run both and compare; the Spark plans are the implementation.
"""

from __future__ import annotations

from importlib import resources

# Queries whose result is stated by a reference file of the same name.
REFERENCED = (
    "good_orders",
    "order_revenue",
    "general_orders",
    "store_order_totals",
    "order_quality_counts",
    "assign_event_time",
    "tag_order_lateness",
    "store_window_totals",
    "late_orders_report",
    "store_totals_changelog",
    "build_store_table",
    "word_counts",
    "word_table_job",
    "word_aggregates_job",
    "word_count_changelog",
    "fold_words_joined",
    "word_tumbling_count",
    "word_sliding_count",
    "interval_join_inner",
    "interval_join_full",
    "stream_table_join_left",
    "table_table_join",
    "greetings_uppercase_job",
    "orders_count_all",
    "orders_count_by_type",
    "orders_count_by_location",
    "revenue_by_type",
    "revenue_all",
    "window_count_all",
    "window_count_by_type",
    "window_count_range",
    "window_revenue_by_type",
    "localize_window_bounds",
    "rekey_orders_by_store",
    "split_orders_by_type",
    "print_labeled_orders",
    "dead_letter_orders",
    "read_orders_from_offsets",
    "split_unwritable",
    "merge_greetings",
    "word_table_changes",
    "store_changes",
    "orders_with_store_asof",
    "interval_join_left",
    "word_window_job",
    "stream_table_join_inner",
)


def reference_sql(name: str) -> str:
    """The reference statement for query ``name``."""
    return resources.files("keyflow.plans").joinpath(f"sql/{name}_reference.sql").read_text()
