"""From raw documents to packed training sequences.

Texts of low quality go, one document of each group of near duplicates stays,
passages that repeat across the rest are cut out, sources are mixed to target
weights, and the result is packed into sequences.  Each stage is written to the
shared folder and read again before the next, so a lost executor repeats no
more than its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.packing import pack_documents
from keyflow.llm.quality_rules import judge_quality, trusted_documents
from keyflow.llm.repeated_passages import remove_repeated_passages
from keyflow.llm.shingle_join import shingle_components
from keyflow.llm.source_mix import mix_sources
from keyflow.llm.storage import small_enough, stored, table

NEEDED = ("doc_id", "text", "source")
#: Repeated strings of so many bytes are cut out: less than the shortest passages of fifty words, more than a headline or a closing line.
PASSAGE_BYTES = 240


def _set_apart(docs: DataFrame) -> DataFrame:
    """Rename columns that no stage reads, so that they can't clash with those that an operator adds."""
    return docs.toDF(*(c if c in NEEDED else f"column {i}" for i, c in enumerate(docs.columns)))


def _named_as(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*(F.col(n).alias(c) for n, c in zip(_set_apart(docs).columns, docs.columns, strict=True)))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _named_as(judge_quality(_set_apart(docs), trusted_documents(spark, sf_dir)).where("kept"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each near-duplicate group; rows that repeat both id and text stay once, and rows without an id all stay."""
    if docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").isEmpty():
        copies = stored(shingle_components(docs).where("doc_id != component_id").select("doc_id"), "near-copies")
        return docs.join(small_enough(copies), "doc_id", "left_anti").select(docs.columns)
    # Different texts may share an id, so each gets a number of its own, in order of id.
    order = [F.col("doc_id"), F.xxhash64("text")]
    texts = _set_apart(docs).where("doc_id is not null").dropDuplicates(["doc_id", "text"]).repartitionByRange(*order).sortWithinPartitions(*order)
    texts = stored(texts.withColumn("number", F.monotonically_increasing_id()), "numbered-texts")
    groups = shingle_components(texts.select(F.col("number").alias("doc_id"), "text"))
    copies = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("number")), "near-copies")
    return _named_as(texts.join(small_enough(copies), "number", "left_anti"), docs).union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that also stand elsewhere; characters cut in half become U+FFFD, and ``n_chars`` is counted anew."""
    cut = remove_repeated_passages(_set_apart(docs), PASSAGE_BYTES)
    text = F.when(F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("text"))
    result = _named_as(cut.withColumn("text", text), docs)
    return result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else result


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mix_sources(_set_apart(docs)).where("copies > 0")
    return _named_as(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_to_targets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
