"""Web archives as seekable Zstandard bundles.

A bundle is a series of WARC records in Zstandard frames of their own, closed
by a seek table: a skippable frame that lists the compressed and the plain
size of every frame (the public "seekable format" of the Zstandard project).
Any Zstandard tool reads a bundle from front to back.  The index, a Parquet
table beside the bundles, maps each record to its frame and to its place
there, so one record costs one frame.

A payload that several pages share is stored once: the page with the smallest
id gets a response record and the others revisit records that refer to it.
"""

from __future__ import annotations

import base64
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

from roastery.session import checkpoint_dir, shuffle_partitions

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id bigint, bundle string, frame bigint, offset bigint, length bigint"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record; ``refers_to`` makes it a revisit without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _page_id(urn: str) -> int | None:
    number = urn[len("<urn:page:") : -1]
    return None if number == "None" else int(number)


def parse(data: bytes) -> dict:
    """Page id, type, payload size and digest, reference and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    refers_to = fields.get("WARC-Refers-To")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": _page_id(refers_to) if refers_to else None,
        "url": fields["WARC-Target-URI"],
        "payload": payload if kind == "response" else None,
    }


class BundleWriter:
    """Writes records to one bundle and remembers where each one went."""

    def __init__(self, folder: str, frame_bytes: int) -> None:
        self.name = f"part-{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        self.out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frame_bytes, self.frames, self.open, self.size, self.written = frame_bytes, [], [], 0, 0

    def add(self, data: bytes) -> tuple[str, int, int, int]:
        place = (self.name, len(self.frames), self.size, len(data))
        self.open.append(data)
        self.size += len(data)
        if self.size >= self.frame_bytes:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor().compress(b"".join(self.open))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.written += len(packed)
        self.open, self.size = [], 0

    def close(self) -> None:
        if self.open:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Opens a bundle by its seek table and unpacks single frames."""

    def __init__(self, folder: str, name: str) -> None:
        system, path = fs.FileSystem.from_uri(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        end = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"no seek table in {name}")
        self.frames, at = [], 0
        for packed, plain in struct.iter_unpack("<II", self.file.read_at(8 * n, end - 9 - 8 * n)):
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)


def with_first_page(pages: DataFrame) -> DataFrame:
    """``pages`` with ``first_id``, the smallest ``page_id`` with the same ``content``; NULL where no other row has it."""
    checkpoint_dir(pages.sparkSession)
    shared = (
        pages.groupBy(F.col("content").alias("same"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("same", "first_id")
        # Once written, this side is dealt anew for the join, which can then split a payload that most pages have.
        .checkpoint()
    )
    return pages.join(shared, F.col("content") == F.col("same"), "left")


def write_bundles(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 30
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as bundles under ``folder`` and return their index.

    ``folder`` is a new folder, as a URI that Spark and every executor can open.
    A NULL ``html`` is an empty payload, and empty payloads are equal like any
    others.  Rows that repeat an id are written each; those of the smallest id
    are all responses.  A page with a NULL id keeps it; it refers to the page with
    the smallest id, and none refers to it.  A task that runs again writes new bundles; the index
    names only those of the run that counted.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", body.alias("html"), F.sha2(body, 256).alias("content"))
    revisits = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            places = []
            for page in batch.to_pylist():
                if writer and writer.written >= bundle_bytes:
                    writer.close()
                    writer = None
                writer = writer or BundleWriter(folder, frame_bytes)
                places.append((page["page_id"], *writer.add(record(page["page_id"], page["url"], page["html"], page["refers_to"], date))))
            if places:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*places, strict=True)], ["page_id", "bundle", "frame", "offset", "length"]
                )
        if writer:
            writer.close()

    index = with_first_page(pages).select("page_id", "url", "html", revisits.alias("refers_to")).mapInArrow(run, INDEX)
    index.write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the bundles under ``folder``."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, all or a selection, one row each.

    Columns are those of :func:`parse`; ``payload`` is NULL for revisits, while
    size and digest are always those of the full payload.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, at, plain = None, (None, None), b""
        for batch in batches:
            rows = []
            for place in batch.to_pylist():
                if place["bundle"] != at[0]:
                    reader = BundleReader(folder, place["bundle"])
                if (place["bundle"], place["frame"]) != at:
                    at = (place["bundle"], place["frame"])
                    plain = reader.frame(place["frame"])
                rows.append(parse(plain[place["offset"] : place["offset"] + place["length"]]))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        {
            "page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
            "refers_to": pa.int64(), "url": pa.string(), "payload": pa.binary(),
        }
    )
    ddl = (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, payload binary"
    )
    # The index is small beside the records, so its size must not decide how many tasks unpack them.
    tasks = shuffle_partitions(index.sparkSession)
    return index.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(run, ddl)
