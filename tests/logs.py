"""Build small topic logs for tests (made-up records in the envelope shape)."""

from __future__ import annotations

import datetime as dt

from keyflow.functions.schemas import ENVELOPE_DDL

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_log(spark, folder: str, table: str, rows) -> str:
    """Write envelope rows ``(topic, partition, offset, timestamp, key, value)`` as ``table``."""
    df = spark.createDataFrame(list(rows), ENVELOPE_DDL)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    return folder
