"""Bucketed operators equal brute-force answers, whatever the bucket width.

The inputs are small random logs with a hot key, repeated times and ties
exactly at the join bound, so rows fall on bucket edges.
"""

import random

import pytest
from pyspark.sql import functions as F

from keyflow.operators import aggregates, joins, ordered, windows


def _events(spark, seed, n=300, keys="AAAAABC"):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((rng.choice(keys), rng.randrange(0, 60_000, 250), rng.randrange(2), i, f"v{rng.randrange(20)}"))
    return rows, spark.createDataFrame(rows, "key string, ms bigint, partition int, offset bigint, value string")


@pytest.mark.parametrize("width", [1_000, 7_000, 1_000_000])
def test_running_count_and_sum(spark, width):
    rows, df = _events(spark, width)
    out = aggregates.running_aggregates(
        df, ["key"], F.col("ms"), {"n": ("sum", F.lit(1)), "s": ("sum", F.col("offset"))},
        seq=("ms", "partition", "offset"), bucket_ms=width,
    ).collect()
    got = {(r.partition, r.offset): (r.n, r.s) for r in out}
    for k, ms, p, o, _ in rows:
        before = [r for r in rows if r[0] == k and (r[1], r[2], r[3]) <= (ms, p, o)]
        assert got[(p, o)] == (len(before), sum(r[3] for r in before))


@pytest.mark.parametrize("block", [3, 50, 1 << 20])
def test_running_max_by_offset_blocks(spark, block):
    rows, df = _events(spark, block)
    out = ordered.cumulative(
        df, ["partition"], [F.col("offset")], ordered.offset_block("offset", block),
        {"prev": ("max", F.col("ms"), True), "cur": ("max", F.col("ms"), False)},
    ).collect()
    got = {(r.partition, r.offset): (r.prev, r.cur) for r in out}
    for _, ms, p, o, _ in rows:
        earlier = [r[1] for r in rows if r[2] == p and r[3] < o]
        assert got[(p, o)] == (max(earlier) if earlier else None, max(earlier + [ms]))


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("bound", [500, 5_000])
def test_interval_join_against_nested_loops(spark, how, bound):
    lrows, left = _events(spark, 1, 120)
    rrows, right = _events(spark, 2, 120, keys="AAABD")
    left = left.select("key", F.col("ms").alias("lms"), F.col("offset").alias("lo"))
    right = right.select("key", F.col("ms").alias("rms"), F.col("offset").alias("ro"))
    out = joins.interval_join(left, right, "key", "lms", "rms", bound, how).collect()
    got = sorted(((r.key, r.lo, r.ro) for r in out), key=repr)
    pairs = [(l[0], l[3], r[3]) for l in lrows for r in rrows if l[0] == r[0] and abs(l[1] - r[1]) < bound]
    want = list(pairs)
    if how in ("left", "full"):
        matched = {p[1] for p in pairs}
        want += [(l[0], l[3], None) for l in lrows if l[3] not in matched]
    if how == "full":
        matched = {p[2] for p in pairs}
        want += [(r[0], None, r[3]) for r in rrows if r[3] not in matched]
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("width", [1_000, 9_000, 10_000_000])
def test_asof_join_against_brute_force(spark, width):
    erows, events = _events(spark, 3, 150)
    trows, table = _events(spark, 4, 150, keys="AAB")
    trows = [(k, ms, p, o, None if o % 7 == 0 else v) for k, ms, p, o, v in trows]
    table = spark.createDataFrame(trows, "key string, ms bigint, partition int, offset bigint, value string")
    events = events.select("key", F.col("ms").alias("ems"), F.col("offset").alias("eo"))
    table = table.withColumnRenamed("ms", "tms").withColumn("desc", F.col("value"))
    out = joins.asof_join(events, table, "key", "ems", "tms", ["desc"], how="left", bucket_ms=width).collect()
    got = {r.eo: r.desc for r in out}
    assert len(got) == len(erows)
    for k, ms, _, o, _ in erows:
        cands = [t for t in trows if t[0] == k and t[1] <= ms]
        want = max(cands, key=lambda t: (t[1], t[2], t[3]))[4] if cands else None
        assert got[o] == want


def test_sliding_count_against_brute_force(spark):
    rows, df = _events(spark, 5, 200)
    out = windows.sliding_count(df, "key", "ms", 1_000).collect()
    got = {(r.key, r.window_end): r["count"] for r in out}
    import datetime as dt

    for k, ms in {(r[0], r[1]) for r in rows}:
        end = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
        assert got[(k, end)] == sum(1 for r in rows if r[0] == k and ms - 1_000 <= r[1] <= ms)
    assert len(got) == len({(r[0], r[1]) for r in rows})


def test_bucketed_fold_equals_sequential_fold(spark):
    rows, df = _events(spark, 6, 200)
    step = lambda acc, v: F.when(acc.isNull(), v).otherwise(F.concat(acc, F.lit("-"), v))
    merge = lambda a, b: F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.concat(a, F.lit("-"), b))
    seq = ("ms", "partition", "offset")
    bucketed = aggregates.fold_by_key(df, "key", "value", F.col("ms"), step, merge, seq=seq, bucket_ms=2_000)
    sequential = aggregates.fold_by_key_sequential(
        df, "key", "value", lambda acc, v: v if acc is None else f"{acc}-{v}", seq=seq
    )
    want = {}
    for k, ms, p, o, v in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        want[k] = v if k not in want else f"{want[k]}-{v}"
    assert {r.key: r.folded for r in bucketed.collect()} == want
    assert {r.key: r.folded for r in sequential.collect()} == want
