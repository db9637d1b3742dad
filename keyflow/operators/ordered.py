"""Running values in a fixed order, computed without one task per key.

A window over ``partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a hot key (or a log partition holding a third of the log)
becomes one long sort.  Here the order is cut into buckets that are
monotone in it (a time bucket, or a block of offsets).  Each row's value is
the aggregate of all earlier buckets, taken from a small table of
per-bucket aggregates, combined with a running window inside its own
bucket.  Only rows of one (key, bucket) ever meet in a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"
_KINDS = {"sum": F.sum, "max": F.max, "min": F.min}


def time_bucket(ms, width_ms: int) -> Column:
    """Bucket number of epoch milliseconds ``ms`` for buckets ``width_ms`` wide."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.floor(ms / F.lit(int(width_ms))).cast("bigint")


def offset_block(offset, size: int) -> Column:
    """Block number of a log offset for blocks of ``size`` offsets."""
    offset = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(offset / F.lit(int(size))).cast("bigint")


def _combine(kind: str, before: Column, within: Column) -> Column:
    if kind == "sum":
        return F.when(before.isNull() & within.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
        )
    if kind == "max":
        return F.greatest(before, within)
    return F.least(before, within)


def cumulative(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    aggs: Mapping[str, tuple[str, Column, bool]],
) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order``.

    ``aggs`` maps an output name to ``(kind, column, exclusive)``: kind is
    ``sum``, ``max`` or ``min``; exclusive aggregates stop before the current
    row, inclusive ones include it.  ``bucket`` must never decrease along
    ``order`` within a key; rows with equal order values must not straddle
    buckets.  Rows with a null key or bucket are left out.
    """
    keys = list(keys)
    # The join below would add this filter to one side only, and the two sides
    # could then no longer share one exchange.
    d = df.withColumn(_BUCKET, bucket)
    for key in (*keys, _BUCKET):
        d = d.filter(F.col(key).isNotNull())
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    for name, (kind, col, exclusive) in aggs.items():
        frame = w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
        d = d.withColumn(f"_in_{name}", _KINDS[kind](col).over(frame))
    # The per-bucket table is taken from the windowed rows, which are already
    # clustered by (keys, bucket): no new shuffle, and both uses of ``d`` share
    # one exchange, so the input is computed once.
    # Greatest and least values don't depend on repeated rows, so Spark would drop
    # a ``distinct`` below ``d`` in this use alone and read the input again; the
    # count of rows keeps it.
    per_bucket = d.groupBy(*keys, _BUCKET).agg(
        *[_KINDS[kind](col).alias(f"_bt_{name}") for name, (kind, col, _) in aggs.items()],
        F.count(F.lit(1)).alias("_rows"),
    ).filter("_rows > 0")
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *keys,
        _BUCKET,
        *[
            _KINDS[kind](F.col(f"_bt_{name}")).over(earlier).alias(f"_before_{name}")
            for name, (kind, _, _) in aggs.items()
        ],
    )
    # With many keys this table has nearly as many rows as the input.  Spark may take
    # it for small and broadcast it, so a merge join is asked for; ``d`` is sorted for it.
    out = d.join(carry.hint("merge"), [*keys, _BUCKET], "inner")
    for name, (kind, _, _) in aggs.items():
        out = out.withColumn(
            name, _combine(kind, F.col(f"_before_{name}"), F.col(f"_in_{name}"))
        ).drop(f"_in_{name}", f"_before_{name}")
    return out.drop(_BUCKET)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    name: str = "position",
) -> DataFrame:
    """Add the 0-based position of each row within its ``keys`` in ``order``."""
    out = cumulative(df, keys, order, bucket, {name: ("sum", F.lit(1).cast("bigint"), False)})
    return out.withColumn(name, F.col(name) - 1)
