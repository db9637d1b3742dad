"""Running totals within groups of any size, without a task that holds a whole group.

Rows of a group are dealt to buckets; totals run inside each bucket, over the
buckets of a coarse bucket, and over the coarse buckets.  No window sees more
than 256 buckets or the rows of one fine bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINE = 256


def _before(*keys: str) -> Window:
    """The rows ahead of this one in the order of the last key, within the others."""
    return Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)


def running_total(df: DataFrame, group: str, value: str, coarse: Column, spread: Column, order: list[str], name: str, about: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` (a long) over the group's rows up to and with this one.

    Rows follow each other by ``coarse`` (an int of at most 256 values), then by
    a hash bucket of ``spread``, then by ``order``; rows that tie in all of
    them are interchangeable.  A null group is a group.  ``about`` has a row for
    each group, whose other columns are added; they reach the rows with the
    totals of their bucket, so rows aren't shuffled by group.
    """
    rows = df.withColumns({"_coarse": coarse, "_fine": F.pmod(F.xxhash64(spread), F.lit(FINE)).cast("int")})
    bucket = [group, "_coarse", "_fine"]
    fine = rows.groupBy(*bucket).agg(F.sum(value).alias("_sum"))
    parts = fine.groupBy(group, "_coarse").agg(F.sum("_sum").alias("_part"))
    parts = parts.withColumn("_part", F.coalesce(F.sum("_part").over(_before(group, "_coarse")), F.lit(0)))
    fine = fine.withColumn("_sum", F.coalesce(F.sum("_sum").over(_before(*bucket)), F.lit(0)))
    starts = fine.join(parts, fine[group].eqNullSafe(parts[group]) & (fine["_coarse"] == parts["_coarse"])).select(fine[group].alias("_group"), fine["_coarse"].alias("_c"), fine["_fine"].alias("_f"), (F.col("_sum") + F.col("_part")).alias("_start"))
    if about is not None:
        about = about.withColumnRenamed(group, "_about")
        starts = starts.join(about, F.col("_group").eqNullSafe(F.col("_about"))).drop("_about")
    inside = rows.withColumn("_inside", F.sum(value).over(Window.partitionBy(*bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    joined = inside.join(starts, inside[group].eqNullSafe(starts["_group"]) & (inside["_coarse"] == starts["_c"]) & (inside["_fine"] == starts["_f"]))
    return joined.withColumn(name, F.col("_start") + F.col("_inside")).drop("_coarse", "_fine", "_inside", "_group", "_c", "_f", "_start")
