"""Aggregates per key: counts, revenue totals, distinct values, changelogs, folds.

Whole-table aggregates use Spark's partial (map-side) aggregation, so a hot
key is pre-aggregated in every task before the shuffle.  Changelogs and
folds, which depend on record order, run through time buckets so that only
the rows of one key and bucket meet in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import cumulative, time_bucket

SEQ = ("timestamp", "partition", "offset")


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Number of records per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def revenue_totals(
    df: DataFrame,
    keys: Sequence[str],
    amount: str = "finalAmount",
    count_name: str = "order_count",
    sum_name: str = "revenue",
) -> DataFrame:
    """Per key, the number of records and the exact decimal sum of ``amount``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(F.col(amount)).cast("decimal(28,2)").alias(sum_name),
    )


def distinct_values(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Per key, the sorted distinct values (``valueList``) and the record count (``runningCount``).

    Strings sort by code point.  The set is built with map-side
    de-duplication, so repeats of a hot key's words never travel.
    """
    return df.groupBy(key).agg(
        F.sort_array(F.collect_set(F.col(value))).alias("valueList"),
        F.count(F.lit(1)).alias("runningCount"),
    )


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    ms: Column,
    aggs: dict[str, tuple[str, Column]],
    seq: Sequence[str] = SEQ,
    bucket_ms: int = 60_000,
) -> DataFrame:
    """Changelog of an aggregate: each row gets the aggregate up to and including itself.

    Rows of a key are ordered by ``seq`` (by default timestamp, partition,
    offset); ``ms`` is the epoch-millisecond form of its first column and
    drives the time buckets.  ``aggs`` maps a name to (``sum`` | ``max``,
    column).
    """
    spec = {name: (kind, col, False) for name, (kind, col) in aggs.items()}
    return cumulative(df, keys, [F.col(c) for c in seq], time_bucket(ms, bucket_ms), spec)


def fold_by_key(
    df: DataFrame,
    key: str,
    value: str,
    ms: Column,
    step: Callable[[Column, Column], Column],
    merge: Callable[[Column, Column], Column],
    init: Column | None = None,
    seq: Sequence[str] = SEQ,
    bucket_ms: int = 60_000,
    name: str = "folded",
) -> DataFrame:
    """Fold each key's values in ``seq`` order: ``acc = step(acc, value)`` from ``init``.

    ``step`` and ``merge`` build Spark columns, so the fold stays in the JVM.
    ``merge`` must satisfy ``fold(a ++ b) == merge(fold(a), fold(b))``: each
    time bucket of a key is folded on its own and the bucket results are
    merged in bucket order, so a task only ever holds one bucket's rows or
    one key's bucket results.  For a step without such a merge, use
    ``fold_by_key_sequential``.
    """
    init = init if init is not None else F.lit(None).cast("string")
    item = F.struct(*[F.col(c) for c in seq], F.col(value).alias("_v"))
    partial = (
        df.withColumn("_b", time_bucket(ms, bucket_ms))
        .groupBy(key, "_b")
        .agg(
            F.aggregate(
                F.sort_array(F.collect_list(item)), init, lambda acc, x: step(acc, x["_v"])
            ).alias("_part")
        )
    )
    parts = F.sort_array(F.collect_list(F.struct(F.col("_b"), F.col("_part"))))
    return partial.groupBy(key).agg(
        F.aggregate(parts, init, lambda acc, x: merge(acc, x["_part"])).alias(name)
    )


def fold_by_key_sequential(
    df: DataFrame,
    key: str,
    value: str,
    step: Callable,
    init=None,
    seq: Sequence[str] = SEQ,
    result_type: str = "string",
    name: str = "folded",
) -> DataFrame:
    """Fold each key's values in ``seq`` order with a Python ``step(acc, value)``.

    The general, order-dependent form: rows are clustered by key and sorted
    within each task, then streamed through ``mapInPandas`` batch by batch,
    keeping only the current key's accumulator in memory.  A key is folded
    by one task, which is inherent to a step that cannot be merged.
    """
    ordered = (
        df.select(F.col(key).alias("_k"), *[F.col(c) for c in seq], F.col(value).alias("_v"))
        .repartition("_k")
        .sortWithinPartitions("_k", *seq)
    )
    out_schema = f"{key} string, {name} {result_type}"

    def run(batches):
        import pandas as pd

        missing = object()
        current, acc = missing, init
        for pdf in batches:
            keys_out, vals_out = [], []
            for k, v in zip(pdf["_k"].tolist(), pdf["_v"].tolist()):
                if current is missing or k != current:
                    if current is not missing:
                        keys_out.append(current)
                        vals_out.append(acc)
                    current, acc = k, init
                acc = step(acc, v)
            if keys_out:
                yield pd.DataFrame({key: keys_out, name: vals_out})
        if current is not missing:
            yield pd.DataFrame({key: [current], name: [acc]})

    return ordered.mapInPandas(run, out_schema)
