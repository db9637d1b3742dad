"""A keyed table on plain parquet, upserted one batch at a time.

Each attempt at a batch writes its changed rows to a folder of its own under
``data/batch_id=N`` and only then records that folder under ``commits``, so a
failed replay leaves what readers see as it was.  Readers take the latest
recorded attempt of each batch only and, per key, the row of
the highest batch (or of a caller's order column); rows marked ``_deleted``
hide the key.  A batch written as a snapshot holds the whole table, so
readers skip everything older than the latest snapshot; ``compact`` writes
the current view as such a batch.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELETED = "_deleted"


class UpsertTable:
    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str] | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order) if order else None

    # ---- writing ---------------------------------------------------------------

    def write_batch(self, rows: DataFrame, batch_id: int, snapshot: bool = False) -> None:
        """Write ``rows`` (changed keys, with optional ``_deleted``) as batch ``batch_id``."""
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, F.lit(False))
        attempt = f"at-{time.time_ns():020d}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/data/batch_id={int(batch_id)}/attempt={attempt}")
        spark = rows.sparkSession
        mark = spark.createDataFrame(
            [(int(batch_id), attempt, bool(snapshot))], "batch_id long, attempt string, snapshot boolean"
        )
        mark.coalesce(1).write.mode("append").parquet(f"{self.path}/commits/id={int(batch_id)}")

    # ---- reading -----------------------------------------------------------------

    def _commits(self, spark: SparkSession) -> DataFrame | None:
        try:
            marks = spark.read.parquet(f"{self.path}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        latest = F.max(F.struct("attempt", "snapshot")).alias("mark")
        return marks.groupBy("batch_id").agg(latest).select("batch_id", "mark.attempt", "mark.snapshot")

    def batches(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """All rows of committed batches (below ``before`` if given), from the latest snapshot on."""
        commits = self._commits(spark)
        if commits is None:
            return None
        if before is not None:
            commits = commits.filter(F.col("batch_id") < int(before))
        start = commits.filter("snapshot").agg(F.max("batch_id")).first()[0]
        wanted = commits if start is None else commits.filter(F.col("batch_id") >= start)
        wanted = wanted.select("batch_id", "attempt")
        data = spark.read.parquet(f"{self.path}/data")
        return data.join(wanted, ["batch_id", "attempt"], "left_semi").drop("attempt")

    def read(self, spark: SparkSession, before: int | None = None, keep_deleted: bool = False) -> DataFrame | None:
        """The current table: per key the latest row of committed batches, deletes removed."""
        rows = self.batches(spark, before)
        if rows is None:
            return None
        value_cols = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        order = F.struct(*([F.col(c) for c in self.order] if self.order else []), F.col("batch_id"))
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_row")
        )
        out = latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])
        if not keep_deleted:
            out = out.filter(~F.col(DELETED)).drop(DELETED)
        return out

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Write the current view (tombstones kept) as snapshot batch ``batch_id``."""
        current = self.read(spark, keep_deleted=True)
        if current is not None:
            self.write_batch(current, batch_id, snapshot=True)
