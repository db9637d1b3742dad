"""Stages of the corpus pipeline on small made-up documents."""

import random
from collections import Counter

from corpus_pipeline import STAGES, keep_one_of_each_group, run
from keyflow.llm.storage import stored


def test_different_texts_of_one_id_all_stay(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join(f"word{rng.randrange(500)}" for _ in range(80)) for _ in range(4))
    rows = [(1, a, "x"), (1, b, "y"), (1, b, "y"), (2, c, "x"), (3, c + " more", "x"), (3, d, "y"), (4, a + " more", "y"), (None, a, "x"), (None, a, "x")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string, number string"), "").collect()
    expected = [(1, a, "x"), (1, b, "y"), (2, c, "x"), (3, d, "y"), (None, a, "x"), (None, a, "x")]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_every_stage_does_its_work(spark, tmp_path):
    rng = random.Random(9)

    vocabulary = ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randrange(3, 9))) for _ in range(60)]

    def words(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    passage, clean = words(55), {i: words(150) for i in range(100)}
    rows = [(i, text, "en", f"s{i % 3}") for i, text in clean.items()]
    rows += [(200 + i, f"{clean[i]} more", "en", "s1") for i in range(20)]
    rows += [(300 + i, f"{words(90)}\n{passage}\n{words(90)}", "en", "s2") for i in range(10)]
    rows += [(400 + i, "junk $$$ " * 60, "en", "s0") for i in range(10)] + [(500, None, None, None), (501, "", "en", "s0")]
    labels = [(i, int(i < 400), 0) for i, *_ in rows if i % 2 == 0 and i < 500]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        kept.append([(r.doc_id, r.text) for r in docs.collect()])
    good, single, cut, mixed = kept
    assert {i for i, _ in good} == {i for i, *_ in rows if i < 400}
    assert {i for i, _ in single} == {*range(100), *range(300, 310)}
    assert all(text == clean[i] if i < 100 else passage not in text and len(text.split()) >= 178 for i, text in cut)
    assert set(mixed) <= set(cut) and max(Counter(mixed).values()) <= 2
    pieces = [(p.doc_id, p.piece, p.length, p.ids_crc32) for p in STAGES[-1][1](spark, docs, str(tmp_path)).collect()]
    assert len(pieces) == len(mixed) and Counter(i for i, *_ in pieces) == Counter(i for i, _ in mixed)
    assert sorted(pieces) == sorted((p.doc_id, p.piece, p.length, p.ids_crc32) for p in run(spark, str(tmp_path)).collect())
