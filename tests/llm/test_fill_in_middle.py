"""Fill-in-middle texts against a plain Python version on made-up rows."""

import hashlib
import re

from keyflow.llm.fill_in_middle import fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", text
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored_exactly(spark):
    odd = [None, "", " ", "one", " \n two  words \t", "a <P> mark", "close < P> <S", "$1 \\ $2 costs", "é ñ 𝄞𝄞   no break", "x\x1cy\x85z", "line\r\nbreak\n\n", "<S <M P> <"]
    rows = [(i, odd[i % len(odd)], "kept") for i in range(10 * len(odd))] + [(None, "a text without an id", "kept"), (7, None, "again")]
    rows += [(1000 + i, "many words, é and more " * 20_000 + "end ", "long") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fill_in_middle(docs.withColumn("row", docs["form"]).withColumn("start", docs["form"]))
    found = made.withColumn("again", restored(made["form"], made["output"])).collect()
    assert len(found) == len(rows) and {r.row for r in found} == {"kept", "again", "long"}
    for r in found:
        assert (r.n_units, r.form, r.output) == expected(r.doc_id, r.text)
        assert r.again == (r.text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
