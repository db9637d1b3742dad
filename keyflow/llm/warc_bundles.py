"""Web archives in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames, so one record can be
read by decompressing one frame.  A bundle ends with a seek table in a
skippable frame, which ordinary decompressors pass over, and an index maps
each record to its bundle, frame and place in the frame.

Tasks write bundles under fresh names and the index names those of the tasks
that succeeded, so a lost or repeated task leaves at most an unused file.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.packed import record_batch
from keyflow.llm.storage import stored, table
from keyflow.session import scratch_path

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 128 << 20
#: Compressed bytes that a task reads back.
TASK_BYTES = 8 << 20
#: Marks of the seekable format: its skippable frame and the end of its seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"


def warc_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"".join([b"WARC/1.1\r\n", *(f"{k}: {v}\r\n".encode() for k, v in head.items()), b"\r\n", block, b"\r\n\r\n"])


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields, HTTP head and payload of each record of a decompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        stop = end + 4 + int(fields["Content-Length"])
        http, _, payload = data[end + 4 : stop].partition(b"\r\n\r\n")
        yield fields, http, payload
        at = stop + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: compressed and plain size of each frame, in order."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEKABLE)


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and compressed size of each frame of an open bundle."""
    size = file.size()
    count, flags, mark = struct.unpack("<IBI", file.read_at(9, size - 9))
    if mark != SEEKABLE or flags:
        raise ValueError("not a seekable bundle without checksums")
    starts, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)):
        starts.append((start, packed))
        start += packed
    return starts


class _Bundle:
    """A bundle being written: records gather into frames, and their places into index rows."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self.store, path = fs.FileSystem.from_uri(self.path)
        self.store.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.packer = self.store.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=3)
        self.size, self.frames, self.index, self.held, self.held_bytes = 0, [], [], [], 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.held.append((page_id, record))
        self.held_bytes += len(record)
        if self.held_bytes >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.held:
            frame, at = self.packer.compress(b"".join(r for _, r in self.held)), 0
            self.out.write(frame)
            for page_id, record in self.held:
                self.index.append((page_id, self.path, self.size, len(frame), at, len(record)))
                at += len(record)
            self.frames.append((len(frame), at))
            self.size, self.held, self.held_bytes = self.size + len(frame), [], 0

    def close(self) -> pa.RecordBatch:
        self.end_frame()
        self.out.write(seek_table(self.frames))
        self.out.close()
        return record_batch(INDEX, self.index)


def write_bundles(pages: DataFrame, folder: str, least: int = 1000, date: str = "2024-03-01T00:00:00Z") -> DataFrame:
    """Write a WARC record for each page into bundles in ``folder`` and return the stored index.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Of pages with the same payload of ``least`` bytes or more, the one with the
    largest id is a response and the others revisit it.  A null html is an
    empty payload; rows without an id, and rows that repeat the largest id, are
    responses.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.length(payload).cast("long").alias("size"), F.sha1(payload).alias("digest"))
    copies = pages.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1")
    marked = pages.join(copies.select("digest", "last"), "digest", "left").withColumn("refers_to", F.when(F.col("page_id") != F.col("last"), F.col("last")))
    rows = marked.select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "size", "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for page_id, url, data, size, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bundle = bundle or _Bundle(folder)
                bundle.add(page_id, warc_record(page_id, url, data or b"", size, digest, refers_to, date))
                if bundle.size >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return stored(rows.mapInArrow(write, INDEX), "warc-index")


def read_bundles(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read all records of the bundles that ``index`` names, frame by frame.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex),
    ``record_type``, ``refers_to`` and, unless ``payloads`` is false,
    ``payload``.  Size and digest of a response are taken from its payload,
    those of a revisit from its header, as they describe the payload it leaves out.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * payloads

    def page(urn: str) -> int | None:
        number = urn.removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, local = fs.FileSystem.from_uri(path)
                with store.open_input_file(local) as file:
                    frame, rows = zstandard.ZstdDecompressor().decompress(file.read_at(size, start)), []
                for fields, http, payload in parse_records(frame):
                    if fields["WARC-Type"] == "response":
                        row = (page(fields["WARC-Record-ID"]), len(payload), hashlib.sha1(payload).hexdigest(), "response", None)
                    else:
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        row = (page(fields["WARC-Record-ID"]), length, fields["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit", page(fields["WARC-Refers-To"]))
                    rows.append((*row, payload) if payloads else row)
                yield record_batch(schema, rows)

    frames = index.select("bundle", "frame_start", "frame_bytes").distinct()
    # Index rows are tiny, so tasks are dealt by the bytes that they name.
    size = frames.agg(F.sum("frame_bytes")).first()[0] or 0
    return frames.repartition(size // TASK_BYTES + 1, "bundle", "frame_start").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole ``pages`` table as WARC bundles in the shared folder, and read them back."""
    return read_bundles(write_bundles(table(spark, sf_dir, "pages"), scratch_path(spark, "warc-bundles")), payloads=False)
