"""Mix the sources of a corpus to target weights by systematic sampling.

Each document of a source is due the same expected number of copies.  The
running sum of these, shifted by one random offset per source, crosses some
integers at each document; it is taken once for each.  Documents run in order
of size, so that large and small ones are taken in proportion and the words
taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.running import running_total
from keyflow.llm.storage import stored, table

WORD = r"[^\x20\x09-\x0D]+"
#: Expected copies are whole multiples of one over this, so that sums are exact in any order.
UNIT = 1 << 24


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target words of each source: ``share`` of all words, split by weight, and ``most`` times its own at most.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point order,
    null last, take the weights in turn.  What a capped source can't take goes
    to the others by weight: with caps c and weights w the targets are
    least(c, level * w), and the level is found by going through the sources
    from the one that fills up first.  The windows run over one row per source.
    """
    whole = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    ahead = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(ahead), F.lit(0.0))
    level = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(ahead), F.lit(0)))
    levels = caps.withColumn("level", F.when(level <= F.col("cap") / F.col("weight"), level))
    first = F.first("level", ignorenulls=True).over(by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("target", F.least("cap", F.coalesce(first, F.lit(float("inf"))) * F.col("weight"))).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17, without: tuple[str, ...] = ()) -> DataFrame:
    """Decide how often each document goes into the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Returns its columns, but
    for those named in ``without``, and ``size`` (words), ``source_size``,
    ``target`` and ``copies``; columns of these names are replaced.  The result
    depends only on the rows and the seed.  A null or empty text has size 0; a source of such texts has target 0
    and no copies.  Repeated rows are sampled one by one.
    """
    sized = docs.drop("source_size", "target", "copies").withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    sized = stored(sized.drop(*without), "document-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    due = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * UNIT)).otherwise(0).cast("long")
    targets = targets.withColumns({"_due": due, "_offset": F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(UNIT))})
    size_class = F.floor(8 * F.log2(F.col("size") + 1)).cast("int")
    one = sized.withColumn("_one", F.lit(1).cast("long"))
    mixed = running_total(one, "source", "_one", size_class, F.struct("doc_id", "size"), ["size", "doc_id"], "_rank", targets)
    copies = F.expr(f"(_rank * _due + _offset) div {UNIT} - ((_rank - 1) * _due + _offset) div {UNIT}")
    return mixed.withColumn("copies", copies).drop("_one", "_rank", "_due", "_offset")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of 150 % takes from each document of ``documents``, with source weights 5, 2, 1 in turn."""
    mixed = mix_sources(table(spark, sf_dir, "documents").select("doc_id", "text", "source"), without=("text",))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
