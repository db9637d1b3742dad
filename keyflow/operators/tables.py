"""Reading a keyed log as a table, and a table as its changelog.

A table keeps, per key, the record latest in an order (by default
timestamp, then partition, then offset); a null value deletes the key.
The latest record is picked first and deletes are dropped afterwards, so a
delete hides every earlier value.  ``max_by`` aggregates partially in each
task, so a hot key is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQ = ("timestamp", "partition", "offset")
UPSERT, DELETE = "upsert", "delete"


def latest_by_key(
    df: DataFrame,
    key: str = "key",
    columns: Sequence[str] = ("value", "partition", "offset"),
    deleted: Column | None = None,
    seq: Sequence[str] = SEQ,
) -> DataFrame:
    """One row per live key: ``columns`` of its latest record, deletes applied.

    ``deleted`` marks delete records (default: ``value`` is null).  Rows with
    a null key are ignored.
    """
    deleted = deleted if deleted is not None else F.col("value").isNull()
    payload = F.struct(*[F.col(c) for c in columns], deleted.alias("_deleted"))
    order = F.struct(*[F.col(c) for c in seq])
    latest = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(payload, order).alias("_latest"))
    )
    return latest.filter(~F.col("_latest._deleted")).select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in columns]
    )


def table_changes(df: DataFrame, value: str = "value", op: str = "op") -> DataFrame:
    """Tag each record of a table log as an ``upsert`` or a ``delete`` (null value)."""
    return df.withColumn(op, F.when(F.col(value).isNull(), F.lit(DELETE)).otherwise(F.lit(UPSERT)))
