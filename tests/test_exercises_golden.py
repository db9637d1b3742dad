"""Golden cases of the words, greetings and alphabet exercises on small logs built here."""

import datetime as dt

from keyflow.plans import alphabet, greetings, words
from tests.logs import ts, write_log

T0 = ts("2024-03-01 12:00:00")


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def word_rows():
    data = [("A", "Apple"), ("A", "Alligator"), ("A", "Ambulance"), ("B", "Bus"), ("B", "Baby"),
            ("a", "apple"), (None, "Orphan"), ("C", "")]
    return [("words", 0, i, at(i), k, v) for i, (k, v) in enumerate(data)]


def test_word_table_aggregates_and_changelog(spark, scratch):
    rows = word_rows() + [("words", 1, 0, at(20), "B", None), ("words", 1, 1, at(21), "C", None)]
    write_log(spark, scratch, "word_log", rows + rows[:2])
    assert {(r.key, r.value) for r in words.word_table_job(spark, scratch).collect()} == {("A", "Ambulance"), ("a", "apple")}
    aggs = {r.key: (list(r.valueList), r.runningCount) for r in words.word_aggregates_job(spark, scratch).collect()}
    assert aggs["A"] == (["Alligator", "Ambulance", "Apple"], 3)
    assert aggs["B"] == (["Baby", "Bus"], 2)
    assert aggs["C"] == ([""], 1)
    log = sorted((r.key, r.offset, r.running_count) for r in words.word_count_changelog(spark, scratch).collect())
    assert [c for k, _, c in log if k == "A"] == [1, 2, 3]
    assert [c for k, _, c in log if k == "B"] == [1, 2]
    folded = {r.key: r.folded for r in words.fold_words_joined(spark, scratch).collect()}
    assert folded["A"] == "Apple-Alligator-Ambulance" and folded["B"] == "Bus-Baby"
    changes = {(r.partition, r.offset): r.op for r in words.word_table_changes(spark, scratch).collect()}
    assert changes[(1, 0)] == "delete" and changes[(0, 0)] == "upsert" and len(changes) == 9


def test_second_apple_raises_only_the_count(spark, scratch):
    rows = word_rows()[:3] + [("words", 0, 3, at(3), "A", "Apple")]
    write_log(spark, scratch, "word_log", rows)
    row = words.word_aggregates_job(spark, scratch).collect()[0]
    assert (list(row.valueList), row.runningCount) == (["Alligator", "Ambulance", "Apple"], 4)


def test_tumbling_and_sliding_word_windows(spark, scratch):
    rows = [("words", 0, i, ts("2024-03-01 12:00:00") + dt.timedelta(seconds=i), "A", "Apple") for i in range(100)]
    write_log(spark, scratch, "word_log", rows)
    counts = sorted((r.window_start, r["count"]) for r in words.word_tumbling_count(spark, scratch).collect())
    assert [c for _, c in counts] == [30, 30, 30, 10]
    local = words.word_window_job(spark, scratch).collect()
    assert min(r.window_start_local for r in local) == dt.datetime(2024, 3, 1, 6, 0, 0)
    write_log(spark, scratch, "word_log", rows[:10])
    sliding = sorted((r.window_end, r["count"]) for r in words.word_sliding_count(spark, scratch).collect())
    assert [c for _, c in sliding] == [1, 2, 3, 4, 5, 6, 6, 6, 6, 6]


def test_windows_follow_daylight_saving_in_chicago(spark, scratch):
    rows = [("words", 0, 0, ts("2024-03-10 07:59:50"), "A", "x"), ("words", 0, 1, ts("2024-03-10 08:00:10"), "A", "y")]
    write_log(spark, scratch, "word_log", rows)
    got = sorted(r.window_start_local for r in words.word_window_job(spark, scratch).collect())
    assert got == [dt.datetime(2024, 3, 10, 1, 59, 30), dt.datetime(2024, 3, 10, 3, 0, 0)]


def alphabet_rows(desc_shift=0):
    abbr = [("A", "Apple"), ("B", "Bus"), ("C", "Cat")]
    desc = [("A", "A is the first letter in English Alphabets."), ("B", "B is the second letter."), ("E", "E is the fifth letter.")]
    rows = [("alphabet_abbreviations", 0, i, at(10 + i), k, v) for i, (k, v) in enumerate(abbr)]
    rows += [("alphabet_descriptions", 0, i, at(10 + i + desc_shift), k, v) for i, (k, v) in enumerate(desc)]
    return rows


def test_interval_joins_inner_left_full(spark, scratch):
    write_log(spark, scratch, "alphabet_log", alphabet_rows())
    inner = {r.key for r in alphabet.interval_join_inner(spark, scratch).collect()}
    left = {(r.key, r.description is None) for r in alphabet.interval_join_left(spark, scratch).collect()}
    full = {(r.key, r.abbreviation is None, r.description is None) for r in alphabet.interval_join_full(spark, scratch).collect()}
    assert inner == {"A", "B"}
    assert left == {("A", False), ("B", False), ("C", True)}
    assert full == {("A", False, False), ("B", False, False), ("C", False, True), ("E", True, False)}


def test_interval_join_bound_is_strict(spark, scratch):
    for shift, joined in ((4, True), (-4, True), (5, False), (-5, False), (6, False)):
        write_log(spark, scratch, "alphabet_log", alphabet_rows(shift))
        assert (alphabet.interval_join_inner(spark, scratch).count() > 0) == joined, shift


def test_table_and_stream_table_joins_after_updates(spark, scratch):
    rows = alphabet_rows() + [
        ("alphabet_abbreviations", 0, 3, at(30), "A", "Airplane"),
        ("alphabet_abbreviations", 0, 4, at(31), "B", "Baby."),
    ]
    write_log(spark, scratch, "alphabet_log", rows)
    table = {(r.key, r.abbreviation) for r in alphabet.table_table_join(spark, scratch).collect()}
    assert table == {("A", "Airplane"), ("B", "Baby.")}
    assert alphabet.stream_table_join_inner(spark, scratch).count() == 4
    left = {(r.key, r.abbreviation, r.description is None) for r in alphabet.stream_table_join_left(spark, scratch).collect()}
    assert ("C", "Cat", True) in left and len(left) == 5


def test_description_at_the_same_instant_applies_first_and_deletes_hide(spark, scratch):
    rows = [
        ("alphabet_descriptions", 0, 0, at(0), "A", "old"),
        ("alphabet_descriptions", 0, 1, at(5), "A", "new"),
        ("alphabet_abbreviations", 0, 0, at(5), "A", "Apple"),
        ("alphabet_descriptions", 0, 2, at(6), "A", None),
        ("alphabet_abbreviations", 0, 1, at(7), "A", "Axe"),
        ("alphabet_abbreviations", 0, 2, at(3), "A", "Ant"),
    ]
    write_log(spark, scratch, "alphabet_log", rows)
    got = {r.abbreviation: r.description for r in alphabet.stream_table_join_left(spark, scratch).collect()}
    assert got == {"Apple": "new", "Axe": None, "Ant": "old"}


def test_greetings_are_merged_and_upper_cased(spark, scratch):
    msgs = ["Hello, Good Morning!", "Hello, Good Evening!", "Hello, Good Night!",
            "¡Hola buenos dias!", "¡Hola buenas tardes!", "¡Hola, buenas noches!"]
    rows = []
    for i, m in enumerate(msgs):
        topic = "greetings" if i < 3 else "greetings_spanish"
        rows.append((topic, 0, i % 3, at(i), None, f'{{"message":"{m}","timeStamp":"2024-03-01T12:00:0{i}"}}'))
    rows.append(("greetings", 0, 3, at(9), "k", '{"message":" grüße\\t","timeStamp":null}'))
    rows.append(("greetings", 0, 4, at(9), None, '{"message":"cut'))
    rows.append(("greetings", 0, 5, at(9), None, None))
    write_log(spark, scratch, "greeting_log", rows)
    assert greetings.merge_greetings(spark, scratch).count() == 9
    out = {(r.topic, r.offset): r for r in greetings.greetings_uppercase_job(spark, scratch).collect()}
    assert len(out) == 7
    assert out[("greetings_spanish", 2)].message == "¡HOLA, BUENAS NOCHES!"
    assert out[("greetings", 0)].timeStamp == dt.datetime(2024, 3, 1, 12, 0, 0)
    assert out[("greetings", 3)].message == " GRÜSSE\t" and out[("greetings", 3)].key == "k"
