"""Importance resampling against a plain Python version on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from keyflow.llm.importance_resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent=5):
    def bucket(f):
        return zlib.crc32(f.encode()) % 10_000

    s, t = (Counter(bucket(f) for text in texts for f in features(text)[1]) for texts in ([d[1] for d in docs], target))
    every, wanted = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (every + 10_000) / ((s[b] + 1) * (wanted + 10_000)))) for b in s}
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for i, r in enumerate(able[: len(able) * percent // 100]):
        r[4] = i + 1
    return [tuple(r[:5]) for r in rows]


def test_weights_and_ranks_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["The", "über", "a1", "naïve", "x" * 90, "ONE", "two", "é", "1984", "w" * 64, "end"] + [f"w{i}" for i in range(60)]
    odd = [None, "", "\n\n", "...", "one\ntwo\nthree", "a\n\nb c\n \nd\ne", "\x00tab\tand\rreturn\x7f", " lead\n trail \n", "one"]
    texts = odd + ["".join(rng.choice(words) + rng.choice([" ", "  ", "\n", ", ", "\n\n", "-"]) for _ in range(rng.randrange(1, 90))) for _ in range(400)]
    texts += ["a line that many texts share\nand " + rng.choice(words) for _ in range(200)] + ["long text of words\n" * 40_000]
    docs = list(enumerate(texts)) + [(None, texts[50])]
    target = [None, "w1 w2 w3\nw4 The über a1", "w5 " * 30, "one two"]
    frame = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, weight string").repartition(5)
    for percent in (5, 60):
        found = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent).collect()
        got = [(r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in found]
        assert sorted(got, key=repr) == sorted(expected(docs, target, percent), key=repr)


def test_ties_repeated_rows_and_empty_tables(spark):
    text, none = "five words are in it " * 5, spark.createDataFrame([], "text string")
    docs = spark.createDataFrame([(1, text)] * 40 + [(2, text)] * 20, "doc_id long, text string")
    ranks = sorted(r["rank"] for r in resample(docs, none, 10).collect() if r["rank"])
    assert ranks == list(range(1, 7))
    assert resample(docs.limit(0), none).count() == 0
