"""Packing, archives, URL filter and vector search: exact round trips and brute force on made-up rows."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import zstandard
from pyarrow import fs

from keyflow.llm.packing import pack_documents, plan_packing
from keyflow.llm.url_filter import Rule, filter_urls
from keyflow.llm.vector_search import nearest_vectors
from keyflow.llm.warc_bundles import read_bundles, read_seek_table, write_bundles


def test_pieces_hold_the_tokenizers_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "It's  a test\n\n of é  x ", "<|endoftext|> 123 !?", "a   <|endoftext|>   b<|endoftext|><|endoftext|>\n\n c", "<|endoftext",  "many words here " * 2000, "word"]
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for i, text in enumerate(texts):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert sum(p.length for p in own) == len(ids) and all(p.length == 2048 for p in own[1:])
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length]) for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048


def test_plan_uses_each_piece_once_and_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 2049, 20_000)
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    plan, used = plan_packing(histogram, 2048), {}
    for pattern, times in plan:
        assert sum(pattern) <= 2048
        for length in pattern:
            used[length] = used.get(length, 0) + times
    assert used == histogram
    assert sum(times for _, times in plan) <= 1.01 * lengths.sum() / 2048


def test_archives_give_back_every_payload(spark, tmp_path):
    big = "<p>é" * 600
    pages = [(1, "http://a.example/ x", big), (2, None, big), (7, "http://b.example/", big), (3, "u", None), (4, "u", "small"), (5, "u", "small"), (None, "u", "\r\n\r\n" * 9)]
    index = write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "bundles"))
    rows = {r.page_id: r for r in read_bundles(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items() if r.record_type == "revisit"} == {1: ("revisit", 7), 2: ("revisit", 7)}
    for page_id, _, html in pages:
        assert rows[page_id].payload_bytes == len((html or "").encode())
        assert rows[page_id].payload_digest == hashlib.sha1((html or "").encode()).hexdigest()
        assert rows[page_id].record_type == "revisit" or rows[page_id].payload == (html or "").encode()
    entry = index.first()
    store, path = fs.FileSystem.from_uri(entry.bundle)
    with store.open_input_file(path) as file:
        assert (entry.frame_start, entry.frame_bytes) in read_seek_table(file)
        frame = zstandard.ZstdDecompressor().decompress(file.read_at(entry.frame_bytes, entry.frame_start))
    assert frame[entry.record_start :].startswith(b"WARC/1.1\r\n")


def test_urls_follow_the_longest_rule_then_the_list(spark):
    urls = ["http://a.example.NET/en/1", "https://example.net/de?x", "http://notexample.net", "http://www.bad.org/x/?q", "http://bad.org/y", "no url", None]
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow")]
    pages = spark.createDataFrame([(i, u, "own", "own") for i, u in enumerate(urls)], "page_id int, url string, block string, word_0 string")
    listed = spark.createDataFrame([("bad.org/x",), ("bad.org/x",), (None,)], "url string")
    judged = filter_urls(pages, rules, listed)
    assert judged.columns == [*pages.columns, "host", "path", "rule", "verdict"]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("example.net", "/de", "net/", "block"),
        2: ("notexample.net", "", None, "allow"),
        3: ("www.bad.org", "/x/", None, "block"),
        4: ("bad.org", "/y", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
    }


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)]
    x[100:400] = x[100]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(x)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect()
    x, hits = x.astype(np.float32).astype(float), 0
    for q in range(0, 3000, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert len(found) == 3000 and hits >= 0.9 * 3000


def test_isolated_vectors_and_small_groups_have_all_neighbours(spark):
    rng = np.random.default_rng(8)
    crowd = rng.normal(size=(3, 16))[rng.integers(0, 3, 4000)] + 0.05 * rng.normal(size=(4000, 16))
    groups = [np.repeat(rng.normal(size=(1, 16)), n, axis=0) + 1e-4 * rng.normal(size=(n, 16)) for n in range(1, 20)]
    x = np.concatenate([*groups, crowd])
    x = (x / np.linalg.norm(x, axis=1)[:, None]).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    asked = sum(map(len, groups))
    found = nearest_vectors(vectors.union(vectors), vectors.where(f"vec_id < {asked}")).collect()
    ranks = [sorted(r.rank for r in found if r.query_id == q) for q in range(asked)]
    assert ranks == [list(range(1, 21))] * asked
    few = nearest_vectors(vectors.where("vec_id < 15"), vectors.where("vec_id < 15")).collect()
    assert len(few) == 15 * 14
