"""The alphabet join exercises: abbreviations and descriptions of term codes.

Two topics share keys (term codes): ``alphabet_abbreviations`` (left) and
``alphabet_descriptions`` (right).  They are joined as two streams within a
time bound, as a stream against the table of descriptions in force, and as
two tables of latest values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import timefn
from keyflow.functions.schemas import ABBREVIATIONS_TOPIC, DESCRIPTIONS_TOPIC
from keyflow.operators import joins, tables
from keyflow.sources import logs

JOIN_BOUND_MS = 5_000
PAIR_COLUMNS = [
    "key",
    "abbreviation",
    "description",
    "abbreviation_ts",
    "description_ts",
    "abbreviation_offset",
    "description_offset",
]


def alphabet_records(spark: SparkSession, log_dir: str, topic: str, keep_deletes: bool = False) -> DataFrame:
    """One row per keyed record of ``topic`` (deletes only when asked)."""
    rows = logs.read_log(spark, f"{log_dir}/alphabet_log.parquet", [topic]).filter(F.col("key").isNotNull())
    if not keep_deletes:
        rows = rows.filter(F.col("value").isNotNull())
    return logs.distinct_records(rows)


def _side(df: DataFrame, name: str) -> DataFrame:
    return df.select(
        "key",
        F.col("value").alias(name),
        F.col("timestamp").alias(f"{name}_ts"),
        F.col("partition").alias(f"{name}_partition"),
        F.col("offset").alias(f"{name}_offset"),
        timefn.instant_to_millis("timestamp").alias(f"{name}_ms"),
    )


def interval_join(spark: SparkSession, log_dir: str, how: str = "inner", bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    """Abbreviation and description records of a key less than ``bound_ms`` apart."""
    left = _side(alphabet_records(spark, log_dir, ABBREVIATIONS_TOPIC), "abbreviation")
    right = _side(alphabet_records(spark, log_dir, DESCRIPTIONS_TOPIC), "description")
    pairs = joins.interval_join(left, right, "key", "abbreviation_ms", "description_ms", bound_ms, how)
    return pairs.select(*PAIR_COLUMNS)


def interval_join_inner(spark: SparkSession, log_dir: str) -> DataFrame:
    return interval_join(spark, log_dir, "inner")


def interval_join_left(spark: SparkSession, log_dir: str) -> DataFrame:
    return interval_join(spark, log_dir, "left")


def interval_join_full(spark: SparkSession, log_dir: str) -> DataFrame:
    return interval_join(spark, log_dir, "full")


def stream_table_join(spark: SparkSession, log_dir: str, how: str = "inner", bucket_ms: int = 60_000) -> DataFrame:
    """Each abbreviation with the description in force at its time."""
    events = _side(alphabet_records(spark, log_dir, ABBREVIATIONS_TOPIC), "abbreviation")
    descriptions = alphabet_records(spark, log_dir, DESCRIPTIONS_TOPIC, keep_deletes=True).select(
        "key", "partition", "offset", "value", F.col("value").alias("description"),
        timefn.instant_to_millis("timestamp").alias("_dms"),
    )
    joined = joins.asof_join(
        events, descriptions, "key", "abbreviation_ms", "_dms", ["description"], how=how, bucket_ms=bucket_ms
    )
    return joined.select("key", "abbreviation", "description", "abbreviation_ts", "abbreviation_offset")


def stream_table_join_inner(spark: SparkSession, log_dir: str) -> DataFrame:
    return stream_table_join(spark, log_dir, "inner")


def stream_table_join_left(spark: SparkSession, log_dir: str) -> DataFrame:
    return stream_table_join(spark, log_dir, "left")


def table_table_join(spark: SparkSession, log_dir: str) -> DataFrame:
    """Latest abbreviation and latest description of each key, for keys live in both."""
    abbr = tables.latest_by_key(alphabet_records(spark, log_dir, ABBREVIATIONS_TOPIC, True), columns=["value"])
    desc = tables.latest_by_key(alphabet_records(spark, log_dir, DESCRIPTIONS_TOPIC, True), columns=["value"])
    return joins.table_join(
        abbr.withColumnRenamed("value", "abbreviation"), desc.withColumnRenamed("value", "description")
    ).select("key", "abbreviation", "description")
