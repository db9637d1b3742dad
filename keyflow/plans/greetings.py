"""The greetings application: merge two greeting topics and upper-case each message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import codec
from keyflow.functions.schemas import GREETING_TOPICS, GREETINGS_UPPERCASE_TOPIC
from keyflow.operators import quality, transforms
from keyflow.sources import logs


def greeting_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return logs.read_log(spark, f"{log_dir}/greeting_log.parquet")


def merge_greetings(spark: SparkSession, log_dir: str, topics=GREETING_TOPICS) -> DataFrame:
    """Every distinct record of the English and Spanish greeting topics, raw."""
    return logs.distinct_records(greeting_log(spark, log_dir).filter(F.col("topic").isin(*topics)))


def uppercase_greetings(records: DataFrame) -> DataFrame:
    """Decode greetings, skip bad ones and upper-case the message; key and time unchanged."""
    decoded = quality.good(codec.decode_greetings(records))
    return decoded.select(
        "topic",
        "partition",
        "offset",
        "key",
        transforms.uppercase(F.col("greeting.message")).alias("message"),
        F.col("greeting.timeStamp").alias("timeStamp"),
    )


def greetings_uppercase_job(spark: SparkSession, log_dir: str) -> DataFrame:
    """Upper-cased greetings of both topics, one row per good record."""
    return uppercase_greetings(merge_greetings(spark, log_dir))


def write_greetings_uppercase(spark: SparkSession, log_dir: str, out_dir: str) -> None:
    """Write the upper-cased greetings as the topic ``greetings_uppercase``."""
    rows = greetings_uppercase_job(spark, log_dir)
    rows.write.mode("overwrite").parquet(f"{out_dir}/{GREETINGS_UPPERCASE_TOPIC}")
