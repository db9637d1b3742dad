"""Topic logs as DataFrames.

A log is a set of records in the envelope shape ``topic, partition, offset,
timestamp, key, value``.  On files it is a parquet dataset; with a broker it
is Spark's Kafka source with key and value cast to text.  (topic, partition,
offset) identifies a record; a file log may hold the same record twice, so
``distinct_records`` removes such copies.  Arrival order is ``offset`` within
(topic, partition); nothing relies on row order in files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.schemas import ENVELOPE, RECORD_ID


def read_log(spark: SparkSession, path: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Read a parquet topic log, optionally only some topics (pushed to the scan)."""
    df = spark.read.schema(ENVELOPE).parquet(path)
    if topics is not None:
        df = df.filter(F.col("topic").isin(*list(topics)))
    return df


def read_log_stream(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a parquet topic log as a stream of newly arriving files."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.parquet(path)
    if topics is not None:
        df = df.filter(F.col("topic").isin(*list(topics)))
    return df


def kafka_options(
    bootstrap_servers: str,
    topics: Iterable[str],
    starting: str | Mapping[int, int] = "earliest",
) -> dict[str, str]:
    """Options for ``spark.read(Stream).format("kafka")`` that start like a consumer.

    ``starting`` is ``earliest``, ``latest`` or a mapping from partition to
    first offset for each topic.  No Kafka connector ships with this
    library's test environment, so this path is checked only as far as its
    options.
    """
    topics = list(topics)
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topics)}
    if isinstance(starting, str):
        opts["startingOffsets"] = starting
    else:
        import json

        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in starting.items()} for t in topics}
        )
    return opts


def from_kafka(df: DataFrame) -> DataFrame:
    """Envelope columns from a Kafka source DataFrame (binary key and value as text)."""
    return df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record.

    Copies of one (topic, partition, offset) are identical in every column,
    so rows derived from them are too, and a whole-row ``distinct`` (a hash
    aggregate with map-side reduction) removes them.  Rows must carry the
    record id or columns that only depend on the record.
    """
    return df.distinct()


def start_condition(starts: Mapping[int, int], default_start: int = 0) -> Column:
    """Predicate keeping offsets at or after each partition's start offset."""
    cond = None
    given = [int(p) for p in starts]
    for p, o in starts.items():
        term = (F.col("partition") == int(p)) & (F.col("offset") >= int(o))
        cond = term if cond is None else cond | term
    rest = F.col("offset") >= int(default_start)
    if given:
        rest = ~F.col("partition").isin(*given) & rest
    return rest if cond is None else cond | rest


def from_offsets(df: DataFrame, starting: str | Mapping[int, int] = "earliest") -> DataFrame:
    """Records from given start offsets per partition, as a consumer would read them.

    ``earliest`` reads everything, ``latest`` starts after each partition's
    highest offset (so a batch read returns no rows) and a mapping gives the
    first offset per partition; unlisted partitions start at 0.
    """
    if starting == "earliest":
        return df
    if starting == "latest":
        ends = df.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_start"))
        return df.join(ends, ["topic", "partition"]).filter(F.col("offset") >= F.col("_start")).drop("_start")
    return df.filter(start_condition(starting))
