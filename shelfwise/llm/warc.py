"""Web archives of WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own; a table of frame
sizes ends each bundle, in the format's own skippable frame, so other tools
read the file as usual.  An index maps each record to its frame and its place
in it, and one record costs the reading of one frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import session
from shelfwise.llm.store import written
from shelfwise.llm.words import texts

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 256 << 20
#: Bytes of records that a task reads back.
TASK_BYTES = 16 << 20
#: Magic numbers of a skippable frame and of the seek table at its end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, path string, frame int, start int, length int"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    return (fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")) if path.startswith(("file:", "/")) else (
        fs.FileSystem.from_uri(path))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, first: bool, date: str) -> bytes:
    """One WARC record; a revisit names the record that holds the payload instead of repeating it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http + payload if first else http
    fields = {
        "WARC-Type": "response" if first else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if not first:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


class Bundle:
    """A bundle being written."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = opened(self.path)
        self.out, self.press = system.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=3)
        self.frames, self.pending, self.fill, self.size = [], [], 0, 0

    def add(self, data: bytes) -> tuple[int, int, int]:
        place = (len(self.frames), self.fill, len(data))
        self.pending.append(data)
        self.fill += len(data)
        if self.fill >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.pending:
            frame = self.press.compress(b"".join(self.pending))
            self.out.write(frame)
            self.frames.append((len(frame), self.fill))
            self.size += len(frame)
            self.pending, self.fill = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    def __init__(self, path: str):
        system, path = opened(path)
        self.file = system.open_input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} doesn't end in a seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for pressed, _ in struct.iter_unpack("<II", table):
            self.frames.append((at, pressed))
            at += pressed

    def frame(self, number: int) -> bytes:
        at, pressed = self.frames[number]
        return zstandard.ZstdDecompressor().decompressobj().decompress(self.file.read_at(pressed, at))


def write_archive(pages: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to bundles in ``folder``; return the index of their records.

    Of pages with equal payloads the smallest id is a response and the others
    revisits of it; a null payload is an empty one.  A page without id is a
    response unless a page with an id has its payload.  ``folder`` must be
    reachable from all executors; files of failed tasks stay unindexed.
    """
    date = (captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("payload", F.sha1("html"))
    shared = written(
        pages.groupBy("payload").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
        .select("payload", "first"), "warc_payloads")
    revisits = written(
        pages.select("page_id", "payload").join(shared, "payload").where("first IS NOT NULL AND NOT page_id <=> first")
        .select("page_id", F.col("payload").alias("known_payload"), "first").distinct(), "warc_revisits")
    rows = pages.join(  # one plan at every size: revisits grow with the pages
        revisits.hint("merge"), pages.page_id.eqNullSafe(revisits.page_id) & (F.col("payload") == F.col("known_payload")), "left")

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for page, url, html, first in zip(
                batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts(batch.column(2)), batch.column(3).to_pylist(), strict=True
            ):
                bundle = bundle or Bundle(folder)
                rows.append((page, bundle.path, *bundle.add(record(page, url, html, first, first is None, date))))
                if bundle.size >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["page_id", "path", "frame", "start", "length"])
        if bundle:
            bundle.close()

    system, path = opened(folder)
    system.create_dir(path, recursive=True)
    return written(rows.select(pages.page_id, "url", "html", "first").mapInArrow(bundled, INDEX), "warc_index")


def read_archive(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, as found in their bundles.

    Columns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and ``payload`` (null for revisits).
    A response whose payload doesn't match its digest fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = bundle = number = frame = None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    path, bundle, number = row["path"], BundleReader(row["path"]), None
                if row["frame"] != number:
                    number, frame = row["frame"], bundle.frame(row["frame"])
                rows.append(parsed(frame[row["start"] : row["start"] + row["length"]]))
            yield pa.RecordBatch.from_pylist(rows, schema=RECORD)

    # Index rows are tiny, so tasks are counted out by the bytes that they will read.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    in_order = index.repartition(tasks, "path", "frame").sortWithinPartitions("path", "frame", "start")
    return in_order.mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload string")


RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.string()),
])


def parsed(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (digest(payload) != stated or len(payload) != size):
        raise ValueError(f"{fields['WARC-Record-ID']} doesn't match its digest")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "payload_digest": stated, "payload_bytes": size,
        "payload": payload.decode() if response else None,
    }


def archive_folder(spark) -> str:
    """A new folder for an archive in the cluster's shared folder."""
    return session.new_run_dir(spark, "warc")
