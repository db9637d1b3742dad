"""Filter pages by URL: host and path rules, then a list of URLs behind a blocked Bloom filter.

The filter has blocks of 256 bits; a URL sets eight of them in one block.  Its
size is capped, so it can be broadcast whatever the list's length, and only
pages whose bits are all set are shuffled to the exact join with the list.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_URL, BLOCK_BITS = 16, 256
#: 4 MB of filter at most; a longer list lets more pages through to the exact join.
MOST_BLOCKS = 1 << 17
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A verdict for all pages of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` and path without closing slashes: one form for a page's usual addresses."""
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.rtrim(url_path(url), F.lit("/")))


def _bits(key: Column) -> list[Column]:
    """Four 64-bit words with two bits each, from the hash ``key``."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(8)]
    return [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2], strict=True)]


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """A blocked Bloom filter of a string column: at most ``blocks`` rows of block number and four words."""
    hashed = keys.select(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), F.xxhash64(F.lit("bits"), key).alias("_bits"))
    words = hashed.select("block", *(w.alias(f"word_{k}") for k, w in enumerate(_bits(hashed["_bits"]))))
    return words.groupBy("block").agg(*(F.bit_or(f"word_{k}").alias(f"word_{k}") for k in range(4)))


def filter_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame) -> DataFrame:
    """Judge each page by its ``url``.

    The longest rule that fits decides; without one, a page is blocked if its
    canonical URL is in ``listed`` (one string column), else allowed.  Returns
    the columns of ``pages`` and ``host``, ``path``, ``rule`` (host and path of
    the rule, or null) and ``verdict``, which replace columns of these names.
    A null URL or one without ``://`` has an empty host and path and is
    allowed.  Repeated rows, and repeated or null list entries, are fine.
    """
    new = ("host", "path", "rule", "verdict")
    judged = pages.drop(*new).select(F.struct("*").alias("page"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + r.host) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    judged = judged.withColumns({"rule": rule, "verdict": verdict})

    listed = listed.toDF("listed_url").where("listed_url is not null").distinct()
    blocks = min(MOST_BLOCKS, listed.count() * BITS_PER_URL // BLOCK_BITS + 1)
    keyed = judged.withColumn("key", canonical_url(F.col("page.url"))).withColumns({"own_block": F.pmod(F.xxhash64("key"), F.lit(blocks)), "bits": F.xxhash64(F.lit("bits"), F.col("key"))})
    probed = keyed.join(F.broadcast(bloom_filter(listed, "listed_url", blocks)), F.col("own_block") == F.col("block"), "left")
    all_set = F.lit(True)
    for k, word in enumerate(_bits(F.col("bits"))):
        all_set = all_set & (F.col(f"word_{k}").bitwiseAND(word) == word)
    probed = probed.withColumn("possible", F.col("verdict").isNull() & F.coalesce(all_set, F.lit(False)))
    sure = probed.where("not possible").withColumn("verdict", F.coalesce("verdict", F.lit("allow"))).select("page.*", *new)
    hits = probed.where("possible").join(listed.hint("shuffle_hash"), F.col("key") == F.col("listed_url"), "left")
    return sure.union(hits.withColumn("verdict", F.when(F.col("listed_url").isNull(), "allow").otherwise("block")).select("page.*", *new))
