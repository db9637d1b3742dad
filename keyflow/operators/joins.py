"""Key joins of streams and tables, in batch.

* Interval join: records of two streams with the same key whose times are
  less than a bound apart.  Rows are put into time buckets as wide as the
  bound and the right side is copied into the neighbouring buckets, so the
  equi-join runs on (key, bucket) and a hot key is spread over its buckets.
  Every pair is found exactly once because each left row has one bucket.
* As-of (stream-table) join: each event gets the table value in force at
  its time.  The last table record of every earlier bucket comes from a
  small per-bucket table; inside the bucket a running ``last`` finishes.
* Table-table join: the latest rows of two tables joined on key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.ordered import time_bucket

SEQ = ("timestamp", "partition", "offset")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ms: str,
    right_ms: str,
    bound_ms: int = 5_000,
    how: str = "inner",
    inclusive: bool = False,
) -> DataFrame:
    """Pairs of left and right rows with equal ``key`` and times under ``bound_ms`` apart.

    ``how`` is ``inner``, ``left`` or ``full``.  With ``inclusive`` a
    difference of exactly ``bound_ms`` also joins.  Column names of the two
    sides must be disjoint except for ``key``.  Unmatched rows get nulls on the other side; the result has one ``key``.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    lk, rk = "_lkey", "_rkey"
    # Buckets and the test of closeness are never null, so Spark infers no filter
    # for one use of a side only, and both uses share what lies below.
    l = left.withColumnRenamed(key, lk).withColumn("_lb", F.coalesce(time_bucket(F.col(left_ms), bound_ms), F.lit(0)))
    r = right.withColumnRenamed(key, rk).withColumn("_rb0", F.coalesce(time_bucket(F.col(right_ms), bound_ms), F.lit(0)))
    r = r.withColumn("_rb", F.explode(F.array(F.col("_rb0") - 1, F.col("_rb0"), F.col("_rb0") + 1)))
    diff = F.abs(F.col(left_ms) - F.col(right_ms))
    close = F.coalesce(diff <= F.lit(bound_ms) if inclusive else diff < F.lit(bound_ms), F.lit(False))
    cond = (F.col(lk) == F.col(rk)) & (F.col("_lb") == F.col("_rb")) & close
    joined = l.join(r, cond, "inner" if how == "inner" else "left")
    out_key = F.coalesce(F.col(lk), F.col(rk)).alias(key)
    right_cols = [c for c in right.columns if c != key]
    left_cols = [c for c in left.columns if c != key]
    pairs = joined.select(out_key, *left_cols, *right_cols)
    if how != "full":
        return pairs
    # A right record is unmatched if none of its copies finds a left one.  Equal
    # records fare alike, so as many are unmatched as each bucket has copies left.
    lonely = r.join(l, cond, "left_anti").groupBy(rk, *right_cols)
    places = [F.count_if(F.col("_rb") - F.col("_rb0") == shift) for shift in (-1, 0, 1)]
    unmatched = lonely.agg(F.least(*places).cast("int").alias("_left"))
    unmatched = unmatched.withColumn("_left", F.explode(F.array_repeat(F.lit(0), F.col("_left"))))
    filler = [F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols]
    return pairs.unionByName(unmatched.select(F.col(rk).alias(key), *filler, *right_cols))


def asof_join(
    events: DataFrame,
    table_log: DataFrame,
    key: str,
    event_ms: str,
    table_ms: str,
    payload: Sequence[str],
    deleted: Column | None = None,
    table_seq: Sequence[str] = ("partition", "offset"),
    how: str = "inner",
    bucket_ms: int = 60_000,
) -> DataFrame:
    """Add to each event the ``payload`` of the table record in force at its time.

    The record in force is the one with the same key and the greatest
    (``table_ms``, ``table_seq``) with ``table_ms <= event_ms``; a record at
    the same instant applies first.  If it is a delete (``deleted``, default
    a null ``value``) nothing is in force.  ``inner`` keeps only events with
    a record in force, ``left`` keeps all with null payload.  Event columns
    and ``payload`` names must be disjoint, except for ``key``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    deleted = deleted if deleted is not None else F.col("value").isNull()
    state = F.struct(
        F.col(table_ms).alias("_ms"),
        *[F.col(c).alias(f"_seq{i}") for i, c in enumerate(table_seq)],
        deleted.alias("_deleted"),
        *[F.col(c) for c in payload],
    )
    t = table_log.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(table_ms).alias("_t"),
        time_bucket(F.col(table_ms), bucket_ms).alias("_b"),
        state.alias("_state"),
    )
    e = events.withColumn("_k", F.col(key)).withColumn("_t", F.col(event_ms)).withColumn(
        "_b", time_bucket(F.col(event_ms), bucket_ms)
    )
    # One pass over events and table records together: inside a bucket,
    # table rows sort before events of the same instant.
    ev_cols = [c for c in e.columns if c not in ("_k", "_t", "_b")]
    ev_type = e.select(F.struct(*[F.col(c) for c in ev_cols]).alias("_ev")).schema["_ev"].dataType
    state_type = t.schema["_state"].dataType
    tagged_e = e.select(
        "_k", "_t", "_b", F.lit(1).alias("_side"), F.lit(None).cast(state_type).alias("_state"),
        F.struct(*[F.col(c) for c in ev_cols]).alias("_ev"),
    )
    tagged_t = t.select("_k", "_t", "_b", F.lit(0).alias("_side"), "_state", F.lit(None).cast(ev_type).alias("_ev"))
    w = Window.partitionBy("_k", "_b").orderBy("_t", "_side", "_state").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The join below needs these values; asked for here, both of its sides are filtered alike.
    both = tagged_e.unionByName(tagged_t).filter("_k is not null and _b is not null")
    both = both.withColumn("_in", F.last("_state", ignorenulls=True).over(w))
    # The last table record of each bucket, carried into later buckets.  It is
    # taken from the windowed rows, already clustered by (key, bucket), so
    # events are read once and the two uses share one exchange.
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # The count keeps Spark from dropping a ``distinct`` below ``both`` in this
    # use alone, which would read the input again.
    last = both.groupBy("_k", "_b").agg(F.max("_state").alias("_bstate"), F.count(F.lit(1)).alias("_rows"))
    carry = last.filter("_rows > 0").select(
        "_k", "_b", F.last("_bstate", ignorenulls=True).over(earlier).alias("_carry")
    )
    within = both.filter(F.col("_side") == 1)
    # This table can have nearly as many rows as there are events: never broadcast it.
    resolved = within.join(carry.hint("merge"), ["_k", "_b"], "inner").withColumn(
        "_force", F.coalesce(F.col("_in"), F.col("_carry"))
    )
    live = F.col("_force").isNotNull() & ~F.col("_force._deleted")
    if how == "inner":
        resolved = resolved.filter(live)
    return resolved.select(
        *[F.col(f"_ev.{c}").alias(c) for c in ev_cols],
        *[F.when(live, F.col(f"_force.{c}")).alias(c) for c in payload],
    )


def table_join(
    left: DataFrame, right: DataFrame, key: str = "key", how: str = "inner"
) -> DataFrame:
    """Join two tables (one row per key each) on their key."""
    return left.join(right, key, how)
