"""Operators on texts against brute-force versions, on small made-up documents with odd rows."""

import hashlib
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import shingle_join
from keyflow.llm.language_profiles import identify_languages, learn_profiles
from keyflow.llm.license_scan import SENTENCES, scan_licenses
from keyflow.llm.repeated_passages import remove_repeated_passages
from keyflow.llm.shingle_join import PrefixTree, link_block, shingle_components
from keyflow.llm.source_mix import mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n\t", "One two", "one TWO", "a a a a a a a a", "x" * 900, "ab" * 600]
    passage = " ".join(rng.choices(words, k=120))
    for k in range(40):
        own = rng.choices(words, k=rng.choice([4, 5, 30, 200, 320]))
        texts.append(" ".join(own))
        for _ in range(k % 4):
            near = list(own)
            for _ in range(rng.randint(0, max(1, len(own) // 50))):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(" ".join(near))
        if k % 5 == 0:
            texts.append(" ".join(rng.choices(words, k=50)) + "\n" + passage + "\n" + " ".join(rng.choices(words, k=50)))
    return texts + [" ".join(rng.choices(words, k=9000))] * 2


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, [None, "a", "b"][i % 3], "own") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("sign", [1, -1])
def test_components_equal_all_pairs(spark, texts, sign):
    texts = {sign * i: t for i, t in texts.items()}
    # Neighbours, which are often similar, lie in different batches.
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartitionByRange(7, F.expr("pmod(doc_id, 7)"))
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}
    changed = True
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(least[i], least[j])
            changed |= (least[i], least[j]) != (low, low)
            least[i] = least[j] = low
    assert len(links) > 30
    assert {tuple(r) for r in shingle_components(docs).collect()} == {(i, len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("stored_sets", [None, 0, 1, 7, 20])
def test_block_links_equal_all_pairs(stored_sets):
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.choice(24, rng.integers(12, 24), replace=False)).astype(np.uint64) for _ in range(20)]
    pairs = [(i, j) for j in range(20) for i in range(j) if stored_sets is None or i < stored_sets <= j]
    links = [(i, j) for i, j in pairs if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))]

    def groups(edges):
        group = list(range(20))
        for i, j in edges:
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
        return group

    equal = [(i, j) for j in range(20) for i in range(j) if np.array_equal(sets[i], sets[j])]
    assert groups(link_block(list(range(20)), sets, 75, stored_sets)) == groups(links + equal)


@pytest.mark.parametrize("marks", [1, 24 * 7, 1 << 20])
def test_a_tree_is_searched_once_for_many_sets(monkeypatch, marks):
    monkeypatch.setattr(shingle_join, "MARKS", marks)
    rng = np.random.default_rng(6)
    sets = [np.sort(rng.choice(24, rng.integers(12, 24), replace=False)).astype(np.uint32) for _ in range(40)]
    found = [(i, j) for i, queries in PrefixTree(sets, 75).search(sets, 24) for j in queries]
    close = [(i, j) for i in range(40) for j in range(40) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))]
    assert sorted(found) == close
    if marks == 1 << 20:
        answers = [i for i, _ in PrefixTree(sets, 75).search(sets, 24)]
        assert len(answers) == len(set(answers))


def test_families_over_several_parts_keep_all_links(spark, monkeypatch):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(words[:k] + [f"own{i}"] + words[k + 1 :]) for i, k in enumerate(rng.choices(range(60), k=30))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {tuple(r) for r in shingle_components(docs).collect()}
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 4)
    monkeypatch.setattr(shingle_join, "_block_links", lambda percent: lambda batches: iter(()))
    assert {tuple(r) for r in shingle_components(docs).collect()} == expected
    assert any(component != doc for doc, _, component in expected)


def test_removed_bytes_equal_all_windows(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    windows = Counter(b[s : s + 400] for b in data.values() for s in range(len(b) - 399))
    expected = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for s in range(len(b) - 399):
            if windows[b[s : s + 400]] > 1:
                gone[s : s + 400] = b"\1" * 400
        left = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        expected[i] = (len(b), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(left).hexdigest())
    rows = remove_repeated_passages(docs).collect()
    assert rows[0].asDict().keys() >= {"doc_id", "text", "source", "size"}
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows} == expected


def test_mix_comes_near_its_targets_and_repeats(docs, texts):
    rows = mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert {r.doc_id: r.size for r in rows} == sizes
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 2 * max(r.size for r in own)
        assert all(0 <= r.copies <= 2 for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_languages_are_told_apart(spark):
    known = {"xx": "the cat and the dog went to the house with the bread ", "yy": "der hund und die katze gingen mit dem brot nach hause "}
    labelled = spark.createDataFrame([(lang, text * 5) for lang, text in known.items()], "lang string, text string")
    asked = spark.createDataFrame([(1, "The dog and the bread"), (2, "Die Katze und der Hund"), (3, None), (4, "12 !?"), (5, "")], "doc_id int, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(asked, learn_profiles(labelled)).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in found.values())


def test_licences_need_all_sentences_in_order(spark):
    mit = [SENTENCES[k] for k in ("mit-grant", "mit-condition", "mit-as-is")]
    texts = [". ".join(mit) + ".", mit[0] + ".\n\nOther words.\n" + mit[1].upper() + ";\n" + mit[2] + ".", ". ".join(mit[::-1]), "Some line\nReleased under the MIT License.", None, ""]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license, r.n_matches) for r in rows) == [(0, "MIT", 1), (1, "MIT", 1), (3, "MIT", 1)]


GNU_NOTICE = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU {1} as published by
the Free Software Foundation{2} either version {3} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {1} for more details.
"""


def licences(spark, texts):
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    return [sorted((r.license, r.n_matches) for r in rows if r.doc_id == i) for i in range(len(texts))]


def test_gnu_licences_are_told_apart(spark):
    kinds = [(";", "General Public License", ";", 2), (":", "General Public License", ",", 3), (":", "Affero General Public License", ",", 3)]
    found = licences(spark, [GNU_NOTICE.format(*kind) for kind in kinds])
    assert found == [[("GPL-2.0-or-later", 1)], [("GPL-3.0-or-later", 1)], [("AGPL-3.0-or-later", 1)]]


APACHE_NOTICE = """Copyright 2020 Some Author

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""


def test_published_notices_match_in_any_line_width(spark):
    def wrapped(text, width):
        return "\n\n".join(textwrap.fill(x, width, break_long_words=False, break_on_hyphens=False) for x in text.split("\n\n"))

    texts = [APACHE_NOTICE, " ".join(APACHE_NOTICE.split()[4:]), textwrap.indent(APACHE_NOTICE, "# ", lambda line: True)]
    texts += [wrapped(APACHE_NOTICE, width) for width in (20, 31, 40, 57, 72, 100)]
    assert licences(spark, texts) == [[("Apache-2.0", 1)]] * len(texts)
    one_line = "A Title\nLicensed under the Apache License, Version 2.0\nAnother Line"
    assert licences(spark, [one_line, one_line.replace("Apache ", "Apache\n")]) == [[("Apache-2.0", 1)]] * 2
    gnu = GNU_NOTICE.format(":", "General Public License", ",", 3)
    assert licences(spark, [wrapped(gnu, width) for width in (30, 45, 60, 90)]) == [[("GPL-3.0-or-later", 1)]] * 4


def test_common_licences_are_known(spark):
    bsd = [SENTENCES[k].replace("the copyright holder nor the names of its", "Some Group, Inc. nor its") for k in ("bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-as-is")]
    expected = {
        f"{bsd[0]}:\n\n1. {bsd[1]}.\n2. {bsd[2]}.\n3. {bsd[3]}.\n\n{bsd[4]}.": ["BSD-3-Clause"],
        f"{bsd[0]}:\n\n * {bsd[1]}.\n * {bsd[2]}.\n\n{bsd[4].replace('COPYRIGHT HOLDERS', 'AUTHOR')}.": ["BSD-2-Clause"],
        SENTENCES["isc-grant"] + ".\n\n" + SENTENCES["isc-as-is"].replace("AUTHOR", "COMPANY") + ".": ["ISC"],
        SENTENCES["mpl-2-subject"] + ". " + SENTENCES["mpl-2-copy"].replace("http:", "https:") + ".": ["MPL-2.0"],
        GNU_NOTICE.format(";", "Lesser General Public License", ";", 2.1): ["LGPL-2.1-or-later"],
        "Copyright 2020 Somebody. All rights reserved.": ["LicenseRef-all-rights-reserved"],
        "This text is available under the Creative Commons Attribution-ShareAlike 4.0 License.": ["CC-BY-SA-4.0"],
        "Released under CC0 1.0 Universal.": ["CC0-1.0"],
        "Licensed under the GPLv3+.": ["GPL-3.0-or-later"],
        "This project is licensed under the GPLv3.": ["GPL-3.0-only"],
        "/* SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR mit */": ["GPL-2.0-only", "MIT"],
        "# SPDX-License-Identifier: Zlib\nOR else": ["Zlib"],
        "This program is not licensed under the MIT License.": [],
    }
    assert [[name for name, _ in own] for own in licences(spark, list(expected))] == list(expected.values())


@pytest.mark.parametrize("operator", [shingle_components, remove_repeated_passages, mix_sources, scan_licenses])
def test_empty_table_gives_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
