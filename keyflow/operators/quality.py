"""Bad records: skip, set aside, budget and pre-write checks.

Decoders mark each row with an ``error`` column.  These operators turn that
mark into the policies of a log consumer: skip and count bad records, send
them to a dead-letter log with their raw key, value and position, or
tolerate a fixed number per log partition and fail on the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import cumulative, offset_block


def good(df: DataFrame, error: str = "error") -> DataFrame:
    """Rows that decoded cleanly."""
    return df.filter(F.col(error).isNull())


def bad(df: DataFrame, error: str = "error") -> DataFrame:
    """Rows that failed to decode."""
    return df.filter(F.col(error).isNotNull())


def dead_letters(decoded: DataFrame, error: str = "error") -> DataFrame:
    """Bad records with their raw envelope (key, value, topic, partition, offset, timestamp)."""
    return bad(decoded, error).select("topic", "partition", "offset", "timestamp", "key", "value")


def quality_counts(decoded: DataFrame, error: str = "error") -> DataFrame:
    """Per log partition, the number of good and bad records."""
    is_bad = F.col(error).isNotNull()
    return decoded.groupBy("partition").agg(
        F.count(F.when(~is_bad, 1)).alias("good"), F.count(F.when(is_bad, 1)).alias("bad")
    )


def error_budget(
    decoded: DataFrame, budget: int = 10, error: str = "error", block_size: int = 1 << 20
) -> DataFrame:
    """Per log partition: ``bad_count`` and ``failing_offset``.

    The first ``budget`` bad records of a partition (in offset order) are
    skipped and the next one fails; ``failing_offset`` is its offset, or
    null when the partition stays within budget.  Partitions without bad
    records appear with a count of 0.  Input holds one row per record.
    """
    is_bad = F.col(error).isNotNull()
    rows = decoded.select("partition", "offset", is_bad.alias("_bad"))
    numbered = cumulative(
        rows,
        ["partition"],
        [F.col("offset")],
        offset_block("offset", block_size),
        {"_n": ("sum", F.col("_bad").cast("bigint"), False)},
    )
    return numbered.groupBy("partition").agg(
        F.count(F.when(F.col("_bad"), 1)).cast("bigint").alias("bad_count"),
        F.min(F.when(F.col("_bad") & (F.col("_n") == budget + 1), F.col("offset"))).cast("bigint").alias("failing_offset"),
    )


def enforce_error_budget(report: DataFrame) -> DataFrame:
    """Fail when any partition exhausted its budget; otherwise add ``within_budget``.

    The check is an expression, so it runs on the executors when the
    report is computed and the error names the partition and offset.
    """
    check = F.when(
        F.col("failing_offset").isNotNull(),
        F.raise_error(
            F.concat(
                F.lit("error budget exhausted in partition "),
                F.col("partition").cast("string"),
                F.lit(" at offset "),
                F.col("failing_offset").cast("string"),
            )
        ),
    )
    return report.withColumn("within_budget", F.coalesce(check.cast("boolean"), F.lit(True)))


def mark_writable(df: DataFrame, max_bytes: int = 1000, value: str = "value") -> DataFrame:
    """Add ``value_bytes`` (UTF-8 length) and ``writable`` (null values pass)."""
    size = F.octet_length(F.col(value))
    return df.withColumn("value_bytes", size.cast("int")).withColumn(
        "writable", F.coalesce(size <= F.lit(max_bytes), F.lit(True))
    )
