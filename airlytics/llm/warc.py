"""Web archives in seekable Zstandard bundles.

Each page becomes one WARC 1.1 record. Records are grouped into frames that decompress on
their own; a seek table after the last frame lists their sizes (the public Zstandard seekable
format, which plain Zstandard readers skip over). The index maps each record to its file, frame
and offset within the frame, so one record costs one frame to read.

Equal payloads are stored once: one record is the response, the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import math
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics import storage
from airlytics.llm.texts import chunks, table

FRAME_BYTES = 1_000_000
TASK_BYTES = 32_000_000
LEVEL = 3
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
RECORD_URI = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, file string, frame int, offset long, length long"
RECORD = ("page_id long, record_type string, refers_to long, payload_digest string, "
          "payload_bytes long, payload binary")


class BundleWriter:
    """Writes records into independent frames and closes with the seek table."""

    def __init__(self, sink: io.IOBase, frame_bytes: int = FRAME_BYTES):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.pending, self.size = [], 0
        self.frames: list[tuple[int, int]] = []
        self.compressor = zstandard.ZstdCompressor(level=LEVEL)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset in it."""
        if self.size and self.size + len(record) > self.frame_bytes:
            self._flush()
        place = len(self.frames), self.size
        self.pending.append(record)
        self.size += len(record)
        return place

    def _flush(self) -> None:
        data = self.compressor.compress(b"".join(self.pending))
        self.sink.write(data)
        self.frames.append((len(data), self.size))
        self.pending, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self._flush()
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(entries) + len(footer)))
        self.sink.write(entries + footer)


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        end = source.size()
        source.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("no seek table at the end of the bundle")
        source.seek(end - 9 - 8 * count)
        sizes = struct.unpack(f"<{2 * count}I", source.read(8 * count))
        self.frames, start = [], 0
        for packed, plain in zip(sizes[::2], sizes[1::2]):
            self.frames.append((start, packed, plain))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, plain = self.frames[number]
        self.source.seek(start)
        return zstandard.ZstdDecompressor().decompress(self.source.read(packed), plain)


def _header(first: str, fields: dict) -> bytes:
    lines = [first, *[f"{k}: {v}" for k, v in fields.items() if v is not None]]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None) -> bytes:
    """One record; a revisit carries the HTTP header of the response, but not its payload."""
    revisit = refers_to is not None
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                       "Content-Length": len(payload)})
    block = http if revisit else http + payload
    target = "".join(url.split()) if url else None
    return _header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_URI}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": target or None,
        "WARC-Refers-To": f"<{RECORD_URI}{refers_to}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}) + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record written by `warc_record`, checked against its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        value = fields.get(name, "")[1 + len(RECORD_URI):-1]
        return int(value) if value else None

    return {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": digest,
            "payload_bytes": int(sizes["Content-Length"]),
            "payload": payload if response else None}


def _located(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:")
                                    else f"file://{path}")


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add `sha1` (hex) of each payload and `refers_to`: the largest page_id with the same
    payload, or NULL for that page itself. Groups are reduced before they are shuffled."""
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"),
                         F.sha1(html.cast("binary")).alias("sha1"))
    kept = known.groupBy("sha1").agg(F.max("page_id").alias("kept"))
    return known.join(kept, "sha1").select(
        "page_id", "url", "html", "sha1",
        F.when(F.col("kept") != F.coalesce("page_id", F.col("kept") - 1), F.col("kept"))
        .alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write every page (`page_id`, `url`, `html`) to bundles in `folder`; returns the index.

    `folder` is a URI or path that all workers reach (any file system Arrow knows). Each
    partition writes one new file of its own name, so a repeated or lost task never touches a
    file that another one wrote; files that the index doesn't name are leftovers of such tasks.
    A NULL html is an empty payload. A page without page_id revisits a page that has one. Rows
    that repeat a page_id get a record each. An empty table writes nothing.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _located(folder)
        path, writer, sink = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst", None, None
        for batch in chunks(batches, "html"):
            rows = []
            for page in batch.to_pylist():
                if writer is None:
                    system.create_dir(root, recursive=True)
                    sink = system.open_output_stream(_located(path)[1], compression=None)
                    writer = BundleWriter(sink, frame_bytes)
                digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
                record = warc_record(page["page_id"], page["url"], page["html"].encode(), digest,
                                     page["refers_to"])
                rows.append((page["page_id"], path, *writer.add(record), len(record)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                    ["page_id", "file", "frame", "offset", "length"])
        if writer is not None:
            writer.close()
            sink.close()

    index = with_revisits(pages).mapInArrow(write, INDEX)
    return storage.cut_lineage(index)


def read_records(index: DataFrame) -> DataFrame:
    """The archived records that rows of an index point to, all of them or any selection.

    Rows of one frame are read together, so each frame is fetched and decompressed once. The
    `payload` of a revisit is NULL; its size and digest are those of the page it refers to.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, frame, bundle, data = None, None, None, b""
        for batch in batches:
            rows, size = [], 0
            for at in batch.to_pylist():
                if at["file"] != file:
                    system, path = _located(at["file"])
                    file, frame, bundle = at["file"], None, BundleReader(system.open_input_file(path))
                if at["frame"] != frame:
                    frame, data = at["frame"], bundle.frame(at["frame"])
                rows.append(parse_record(data[at["offset"]:at["offset"] + at["length"]]))
                size += at["length"]
                if size > 4 * FRAME_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                       ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    # Index rows are small, so their own size says nothing about the work that they stand for.
    total = index.agg(F.sum("length")).first()[0] or 0
    placed = index.repartition(math.ceil(total / TASK_BYTES) or 1, "file", "frame")
    placed = placed.sortWithinPartitions("file", "frame", "offset")
    return placed.mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page under the shared folder, then read all records back from the files."""
    folder = f"{storage.shared_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    index = write_archives(table(spark, base, "pages"), folder)
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                      "refers_to")
