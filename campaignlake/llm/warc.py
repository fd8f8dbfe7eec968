"""Web archives in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each with some WARC
records, and ends with a seek table in a skippable frame: the compressed and
plain size of every frame. An index maps each record to its bundle, its frame
and its place in the frame, so that one record costs one frame to read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.storage import stored
from campaignlake.sources.io import workspace

SKIPPABLE_MAGIC, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
#: Plain bytes after which a frame, and frames after which a bundle, is closed.
FRAME_BYTES, BUNDLE_FRAMES = 1 << 20, 256
#: Frames that one task reads back.
FRAMES_IN_A_TASK = 16
#: Payloads of fewer bytes are never replaced by a reference.
LEAST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, bundle string, frame long, offset long, length long"


def _record_id(page_id: str | None) -> str:
    return f"<urn:page:{page_id}>"


def warc_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record. A revisit has the HTTP headers, which tell the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    target = "".join(c if c > " " else "%%%02X" % ord(c) for c in url or "")
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": record_id, "WARC-Date": date,
        "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Profile": refers_to and PROFILE,
        "WARC-Refers-To": refers_to, "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record in ``data``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if version != "WARC/1.1":
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        at = start + int(headers["Content-Length"])
        yield headers, data[start:at]
        at += 4


class BundleWriter:
    """Writes records to one bundle, frame by frame; holds one frame in memory."""

    def __init__(self, folder: str):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.files.create_dir(root)
        # A name of its own for each attempt: a task that runs again leaves others' files alone.
        self.path = f"{root}/{uuid.uuid4().hex}.warc.zst"
        self.file = self.files.open_output_stream(self.path, compression=None)
        self.records: list[bytes] = []
        self.plain, self.frames = 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append ``record``; returns its frame and offset there."""
        if self.records and self.plain + len(record) > FRAME_BYTES:
            self.flush()
        place = len(self.frames), self.plain
        self.records.append(record)
        self.plain += len(record)
        return place

    def flush(self) -> None:
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.records))
        self.file.write(frame)
        self.frames.append((len(frame), self.plain))
        self.records, self.plain = [], 0

    def close(self) -> None:
        if self.records:
            self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + 9) + table + struct.pack("<IBI", len(self.frames), 0, SEEK_MAGIC))
        self.file.close()


class Bundle:
    """A bundle opened for reading by frame."""

    def __init__(self, folder: str, name: str):
        files, root = fs.FileSystem.from_uri(folder)
        self.file = files.open_input_file(f"{root}/{name}")
        size = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEK_MAGIC:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(8 * frames, size - 9 - 8 * frames)
        self.frames, at = [], 0
        for compressed, plain in struct.iter_unpack("<II", table):
            self.frames.append((at, compressed, plain))
            at += compressed

    def frame(self, number: int) -> bytes:
        at, compressed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(compressed, at), max_output_size=plain)

    def record(self, frame: int, offset: int, length: int) -> tuple[dict[str, str], bytes]:
        """The one record at a place from the index."""
        return next(parse_records(self.frame(frame)[offset : offset + length]))


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` to bundles in ``folder``; returns their index.

    The payload is ``html`` in UTF-8; null is empty. Of records with equal
    payloads of at least 100 bytes, those with the smallest ``page_id`` are
    responses, and the others revisit it. Null ids come last and repeated ids
    get a record each. ``folder`` is a URI or path that all executors can
    write to. The index has ``record_id, bundle, frame, offset, length``.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = F.octet_length("payload") >= LEAST_REVISIT
    copies = stored(
        rows.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"),
        "repeated_payloads",
    )
    rows = rows.join(copies, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("first"),
    )
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            index = []
            for page_id, url, payload, digest, first in batch.itertuples(index=False):
                if bundle and len(bundle.frames) >= BUNDLE_FRAMES:
                    bundle.close()
                    bundle = None
                bundle = bundle or BundleWriter(folder)
                name = _record_id(page_id)
                record = warc_record(name, url, payload, digest, first and _record_id(first), date)
                index.append((name, bundle.path.rpartition("/")[2], *bundle.add(record), len(record)))
            yield pd.DataFrame(index, columns=["record_id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return stored(rows.mapInPandas(write, INDEX), "archive_index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the bundles named in ``index``, read frame by frame.

    Returns ``page_id`` (text), ``payload_bytes, payload_digest, record_type,
    refers_to`` and ``payload``, which is null for revisits. A response whose
    payload differs from its digest or length raises an error.
    """

    def page(name: str | None) -> str | None:
        return name and (None if name == _record_id(None) else name[len("<urn:page:") : -1])

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, frame in batch.itertuples(index=False):
                rows = []
                for headers, block in parse_records(Bundle(folder, name).frame(frame)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    revisit = headers["WARC-Type"] == "revisit"
                    if not revisit and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"{headers['WARC-Record-ID']} in {name} is damaged")
                    rows.append((page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], page(headers.get("WARC-Refers-To")), None if revisit else payload))
                yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    frames = index.select("bundle", "frame").distinct()
    # The index is small, so without a number Spark would read all archives in one task.
    frames = frames.repartition(1 + frames.count() // FRAMES_IN_A_TASK)
    return frames.mapInPandas(read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")
