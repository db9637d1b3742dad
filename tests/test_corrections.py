"""Corrections of stored tables: replayed dead letters, backfilled days, and sliding counts revised by late records."""

import datetime as dt

import pytest

from keyflow.functions.schemas import ENVELOPE
from keyflow.operators import windows
from keyflow.plans import words
from keyflow.streaming import jobs
from tests.compare import spark_rows
from tests.logs import ts, write_log


@pytest.fixture(scope="module")
def log_dir(data_root):
    return f"{data_root}/odd"


@pytest.mark.parametrize("lateness", [None, "1 hour"])
def test_late_words_correct_stored_counts(spark, scratch, lateness):
    # Made-up words: ten of key A a second apart, three at one instant, two of key B, and one without a word.
    rows = [("words", 0, i, ts(f"2024-03-01 12:00:{i:02}"), "A", "Apple") for i in range(10)]
    rows += [("words", 1, i, ts("2024-03-01 12:00:04.500"), "A", "Ant") for i in range(3)]
    rows += [("words", 2, i, ts(f"2024-03-01 12:00:0{i * 5}"), "B", "Bus") for i in range(2)]
    rows += [("words", 2, 2, ts("2024-03-01 12:00:01"), "B", None)]
    source, table = f"{scratch}/source", f"{scratch}/table"
    # The later records come first, and one comes in both files.
    for part in (rows[5:12] + rows[14:], rows[:6] + rows[12:14]):
        spark.createDataFrame(part, ENVELOPE).coalesce(1).write.mode("append").parquet(source)
        jobs.start_word_sliding_count(spark, source, table, f"{scratch}/checkpoint", lateness=lateness).awaitTermination()
    write_log(spark, scratch, "word_log", rows)
    want = words.word_sliding_count(spark, scratch)
    assert spark_rows(jobs.sliding_counts_table(table).read(spark).select(want.columns)) == spark_rows(want)
