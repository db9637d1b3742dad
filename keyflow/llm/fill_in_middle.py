"""Rearranged texts that teach a model to fill in a missing middle.

A text is cut into prefix, middle and suffix at two places between words and
put together again with the middle last.  ``regexp_count`` gives the number of
places; one pattern per row, with a possessive counted group for the prefix and
one for the middle, then finds all three parts in a single match.  Possessive
groups run in a loop, so long texts need no deep stack, and everything stays
inside Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.storage import table

#: A word with the white space before it, or white space at the end of the text.
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80, keep_text: bool = True) -> DataFrame:
    """Rearrange ``percent`` of the texts, and of those ``suffix_first_percent`` with the suffix ahead.

    ``docs`` has ``doc_id`` and ``text``.  Returns its columns and ``n_units``
    (words with the space before them; space that ends a text is one more),
    ``form`` and ``output``.  Form ``psm`` is ``<P>prefix<S>suffix<M>middle``,
    ``spm`` is ``<S>suffix<P>prefix<M>middle``, and ``plain`` the text as it
    was.  Empty texts and those that hold one of the three marks stay plain; a
    null text is empty.  The draws depend on ``seed`` and ``doc_id`` only, so
    reruns agree, repeated rows are treated alike, and rows without an id share
    their draws.  Columns of ``docs`` with a name of a new one are replaced.
    Without ``keep_text`` the original ``text`` is left out.
    """
    text = F.coalesce("row.text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    first, second, rearranged, order = _draws(F.col("row.doc_id"), seed)
    form = F.when((text == "") | marked | (rearranged % 100 >= percent), PLAIN).when(order % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    counted = docs.select(F.struct("*").alias("row")).select("row", text.alias("whole"), form.alias("form"), F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n_units"))
    cuts = first % (F.col("n_units") + 1), second % (F.col("n_units") + 1)
    placed = counted.select("*", F.least(*cuts).alias("start"), F.greatest(*cuts).alias("stop"))
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*)", "start", F.col("stop") - F.col("start"))
    arranged = F.when(F.col("form") == PREFIX_FIRST, f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == PLAIN, F.col("whole")).otherwise(F.regexp_replace("whole", pattern, arranged))
    new = ("n_units", "form", "output")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in new and (keep_text or c.lower() != "text")]
    return placed.select(*kept, "n_units", "form", output.alias("output"))


def parts(form: Column, output: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rearranged text, read from ``output`` alone; null for a plain one."""
    found = F.when(form != PLAIN, F.split(output, "<[PSM]>"))
    psm = form == PREFIX_FIRST
    return F.when(psm, found[1]).otherwise(found[2]), found[3], F.when(psm, found[2]).otherwise(found[1])


def restored(form: Column, output: Column) -> Column:
    """The original text, from ``output`` and ``form``."""
    return F.when(form == PLAIN, output).otherwise(F.concat(*parts(form, output)))


def fill_in_middle_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each text of ``documents`` was rearranged, with digests of the result and of the text restored from it."""
    made = fill_in_middle(table(spark, sf_dir, "documents").select("doc_id", "text"), keep_text=False)
    form, output = F.col("form"), F.col("output")
    prefix, middle, _ = parts(form, output)
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.length(prefix).cast("long").alias("prefix_chars"),
        F.length(middle).cast("long").alias("middle_chars"),
        F.sha2(output.cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(form, output).cast("binary"), 256).alias("restored_sha256"),
    )
