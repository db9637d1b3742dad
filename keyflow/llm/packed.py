"""Helpers for Arrow batches: packed arrays of 64-bit values, rows, and added columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pack(values: np.ndarray, count: int = 8) -> bytes:
    """The low ``count`` bytes of 64-bit values, all first bytes first, so that equal bytes compress."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :count].T).tobytes()


def unpack(data: bytes, count: int = 8) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(count, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :count] = planes.T
    return out.view("<i8").ravel()


def record_batch(names: str, rows: list[tuple]) -> pa.RecordBatch:
    """Rows as a record batch with the columns of a Spark schema string."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string(), "double": pa.float64()}
    fields = [x.split() for x in names.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
    return pa.record_batch([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def lean_batches(run: Callable) -> Callable:
    """``run``, a function for ``mapInArrow``, that gives back the memory which Arrow keeps for later batches.

    Python workers stay between tasks, and what they keep adds up in an executor.
    """

    def lean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return lean


def lean_group(run: Callable) -> Callable:
    """As ``lean_batches``, for a function of one group for ``applyInArrow``."""

    def lean(group: pa.Table) -> pa.Table:
        result = run(group)
        pa.default_memory_pool().release_unused()
        return result

    return lean


#: Bytes of text whose hashes meet in one bucket at most, which bounds a task's memory.
BUCKET_BYTES = 128 << 20


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the hashes of the column ``text``: enough for all tasks, and more as the texts grow."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def add_columns(df: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], list], without: tuple[str, ...] = ()) -> DataFrame:
    """Append columns that ``compute`` makes from each Arrow batch, and leave out those named in ``without``."""
    new = T.StructType.fromDDL(fields)
    kept = [f for f in df.schema if f.name not in without]
    names, old = [f.name for f in kept] + new.fieldNames(), [f.name for f in kept]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*(batch[n] for n in old), *map(pa.array, compute(batch))], names=names)

    return df.mapInArrow(lean_batches(add), T.StructType([*kept, *new]))
