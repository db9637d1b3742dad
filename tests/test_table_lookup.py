"""The continuous stream-table join against a plain loop, for any order of reading."""

import datetime as dt
import random

import pytest

from keyflow.functions.schemas import ENVELOPE
from keyflow.streaming.table_lookup import TableLookup

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_events_get_the_value_in_force_at_their_time(spark, scratch, how):
    rng, rows = random.Random(2), []
    # Made-up records up to 20 seconds late, with equal times, deletes and a null key.
    for i in range(240):
        topic, key = rng.choice(["events", "table"]), rng.choice(["a", "b", "c", None])
        value = None if rng.random() < 0.2 else f"v{i}"
        rows.append((topic, i % 2, i, T0 + dt.timedelta(seconds=i - rng.randrange(20)), key, value))
    offsets: dict = {}
    rows = [(t, p, offsets.setdefault((t, p), []).append(0) or len(offsets[t, p]) - 1, *rest) for t, p, _, *rest in rows]
    want = set()
    for _, p, o, at, key, value in (r for r in rows if r[0] == "events" and r[4] and r[5]):
        before = [(x[3], x[1], x[2], x[5]) for x in rows if x[0] == "table" and x[4] == key and x[3] <= at]
        found = max(before, key=lambda x: x[:3])[3] if before else None
        if found or how == "left":
            want.add((key, p, o, value, found))

    lookup, counts = TableLookup(f"{scratch}/lookup", "events", "table", 40_000, how), []
    parts = [rows[:80], rows[80:160] + rows[:10], rows[160:]]
    for batch_id, part in enumerate([*parts, parts[2]]):
        lookup.process(spark.createDataFrame(part, ENVELOPE), min(batch_id, 2))
        counts.append(lookup.joined(spark).count())
    lookup.close(spark)
    got = [(r.key, r.partition, r.offset, r.event_value, r.table_value) for r in lookup.joined(spark).collect()]
    assert len(got) == len(want) and set(got) == want
    assert 0 < counts[0] < counts[1] < counts[2] == counts[3] < len(want)
