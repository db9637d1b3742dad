"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage and survives lost executors; it lies under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


#: Bytes up to which a list of keys is broadcast; a longer one is joined by shuffling.
BROADCAST_BYTES = 32 << 20


def small_enough(keys: DataFrame) -> DataFrame:
    """``keys``, a stored table of one 64-bit column, marked for broadcast if its counted size allows it."""
    return F.broadcast(keys) if keys.count() * 8 <= BROADCAST_BYTES else keys
