"""WARC archives in Zstandard form: a leading dictionary, then a frame per record.

Each archive starts with a skippable frame that holds the compression
dictionary of the frames after it.  Every record is one frame of its own, so a
reader needs the memory of one record and can start at any frame.

Pages with equal payloads of at least ``MIN_REVISIT_BYTES`` are stored once, as
the ``response`` with the smallest id; the others are ``revisit`` records that
refer to it and repeat only its digest and length.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.llm.stored import join_totals, stored
from collocate.session import fresh_dir

MIN_REVISIT_BYTES = 100
DICTIONARY_BYTES = 32 * 1024
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD_SCHEMA = ("record_id string, target_uri string, record_type string, refers_to string, "
                 "payload_bytes long, payload_digest string, payload binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a local path or a URI."""
    if re.match(r"file:/(?!/)", path):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def dictionary_frame(dictionary: bytes) -> bytes:
    """The skippable frame that carries a dictionary at the head of an archive."""
    packed = zstandard.ZstdCompressor().compress(dictionary)
    return struct.pack("<II", _DICTIONARY_MAGIC, len(packed)) + packed


def record_bytes(record_id: str, uri: str, payload: bytes, digest: str, date: str,
                 refers_to: str | None = None) -> bytes:
    """One record: a response with its payload, or a revisit when ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Validate one record and return its fields (see ``RECORD_SCHEMA``).

    Raises ``ValueError`` for a wrong version line, a missing header, a block
    whose length differs from its header, or a payload that differs from its
    declared length or digest.
    """
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if missing := [k for k in _REQUIRED if k not in headers]:
        raise ValueError(f"record lacks {', '.join(missing)}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: block of {len(rest) - 4} bytes, declared {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    declared = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    size = int(declared[1]) if declared else len(payload)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    revisit = headers["warc-type"] == "revisit"
    if not revisit:
        actual = hashlib.sha256(payload).hexdigest()
        if size != len(payload) or digest not in ("", actual):
            raise ValueError(f"{headers['warc-record-id']}: payload differs from its length or digest")
        digest = actual
    strip = lambda name: headers[name].strip("<>") if name in headers else None
    return {"record_id": strip("warc-record-id"), "target_uri": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"], "refers_to": strip("warc-refers-to"),
            "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload}


def read_frames(stream: BinaryIO, chunk: int = 1 << 18) -> Iterator[bytes]:
    """The content of every frame after the leading dictionary frame, if any."""
    data, dictionary = stream.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == _DICTIONARY_MAGIC:
        dictionary = stream.read(struct.unpack("<I", data[4:])[0])
        if dictionary[:4] == _FRAME_MAGIC:
            dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
        dictionary, data = zstandard.ZstdCompressionDict(dictionary), b""
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while data or (data := stream.read(chunk)):
        frame, parts = decoder.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := stream.read(chunk)):
                raise ValueError("archive ends inside a frame")
        data = frame.unused_data
        if record := b"".join(parts):
            yield record


def _archive_writer(folder: str, date: str, records_sampled: int = 400):
    """Write each partition as one archive and report its path.

    A retried task writes a file of its own; only files whose task succeeded
    are reported, so leftovers of lost executors are never read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for row in zip(*map(batch.column, ("record_id", "url", "html", "digest", "refers_to")),
                               strict=True):
                    record_id, url, html, digest, refers_to = (x.as_py() for x in row)
                    yield record_bytes(record_id, url or "", (html or "").encode(), digest, date, refers_to)

        source = records()
        sample = [r for _, r in zip(range(records_sampled), source)]
        if not sample:
            return
        head, dictionary = b"", None
        if len(sample) >= 20:
            dictionary = zstandard.train_dictionary(
                DICTIONARY_BYTES, [r[:8192] for r in sample], k=256, d=8)
            head = dictionary_frame(dictionary.as_bytes())
        packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        path, count = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
        system, inner = _open(path)
        with system.open_output_stream(inner) as out:
            out.write(head)
            for part in (sample, source):
                for record in part:
                    out.write(packer.compress(record))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
    return write


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives in a shared folder.

    Returns one row per archive: ``path, records``.  A null ``html`` is an empty
    payload.  Rows that repeat a page id and payload are all responses, as is
    a page without an id if no page with one has its payload.
    """
    folder = folder or fresh_dir(pages.sparkSession, "archives")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    shared = (pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("response_id"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    rows = (join_totals(pages, shared, "digest", "left")
            .select(urn("page_id").alias("record_id"), "url", "html", "digest",
                    F.when(~F.col("response_id").eqNullSafe(F.col("page_id"))
                           & F.col("response_id").isNotNull(), urn("response_id")).alias("refers_to")))
    _open(folder)[0].create_dir(_open(folder)[1], recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.mapInArrow(_archive_writer(folder, date), "path string, records long"), "archive-list")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives listed in the column ``path``, validated.

    A damaged archive stops the job with the record's id.  Records stream one
    frame at a time; ``with_payload=False`` checks payloads without returning
    them.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("target_uri", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, inner = _open(path)
                rows, held = [], 0
                with system.open_input_stream(inner) as stream:
                    for frame in read_frames(stream):
                        rows.append(parse_record(frame))
                        if not with_payload:
                            rows[-1]["payload"] = None
                        held += len(frame) if with_payload else 200
                        if held > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, 1)
    return (archives.select("path").repartition(max(tasks, archives.count()))
            .mapInArrow(read, RECORD_SCHEMA))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages as archives, read them back and describe every record:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    page = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")
    return read_archives(write_archives(pages), with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
