"""Zstandard-compressed WARC archives of web pages.

A ``.warc.zst`` file starts with a skippable frame that holds the compression
dictionary, followed by one frame per WARC record.  Pages with equal payloads
are stored once: the one with the largest id is a ``response`` record and the
others are ``revisit`` records that refer to it.  Both carry the HTTP header,
so a revisit still states its payload's length.

The reader takes archives of other tools too, with records of any type.  It decodes
one frame at a time and checks every record: version, needed headers, block length
and closing line breaks, and the payload's length and SHA-1 digest where they are
stated.  A dictionary may itself be compressed.  Skippable frames between records
are passed over, as the format asks.
"""

from __future__ import annotations

import hashlib
import re
import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlens.llm.binary_files import read_whole_files, write_parts
from patentlens.llm.common import full_text, saved, slices

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50
# An empty skippable frame, which may stand between any two frames.
SEPARATOR = struct.pack("<2I", SKIPPABLE_MAGIC, 0).decode("ascii")
# The dictionary is fitted to at most this many pages of at most this many characters.
DICTIONARY_PAGES = 400
DICTIONARY_PAGE_CHARS = 50_000
DICTIONARY_BYTES = 1 << 16
READ_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = re.compile(rb"<urn:x-page:(-?\d+)>")
HEADERS_NEEDED = (b"warc-type", b"warc-record-id", b"warc-date", b"content-length")


def payload_digest(sha1: bytes) -> str:
    """A SHA-1 digest the way WARC headers write it, without the algorithm's name."""
    return b32encode(sha1).decode("ascii")


def train_dictionary(pages: DataFrame, html_col: str = "html", id_col: str = "page_id") -> bytes:
    """A compression dictionary from a bounded sample; empty if there is no text."""
    order = F.xxhash64(id_col, html_col)
    short = pages.where(F.length(full_text(html_col)).between(1, DICTIONARY_PAGE_CHARS))
    chosen = short.select(order.alias("o")).orderBy("o").limit(DICTIONARY_PAGES).agg(F.max("o")).first()[0]
    samples = [row[0].encode() for row in short.where(order <= chosen).select(html_col).limit(2 * DICTIONARY_PAGES).collect()] if chosen is not None else []
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to learn from: use it as it is
        return b"".join(samples)[-DICTIONARY_BYTES:]


def record(page_id: int | None, url: str | None, html: bytes, sha1: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record; a revisit when ``refers_to`` is given."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    block = http if refers_to is not None else http + html
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    lines.append(f"WARC-Record-ID: <urn:x-page:{page_id}>")
    lines += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(sha1)}"]
    if url:
        lines.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _headers(lines: list[bytes]) -> dict[bytes, bytes]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in lines)}


def parse_record(data: bytes) -> dict:
    """The checked content of one record; ValueError says what is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    headers = _headers(lines)
    if not found or not version.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    if missing := [h.decode() for h in HEADERS_NEEDED if h not in headers]:
        raise ValueError(f"missing headers: {', '.join(missing)}")
    length = int(headers[b"content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"the block should have {length} bytes, then two line breaks")
    kind, block = headers[b"warc-type"].decode(), rest[:length]
    payload, stated = block, None
    if headers.get(b"content-type", b"").lower().startswith(b"application/http"):
        http, found, payload = block.partition(b"\r\n\r\n")
        if not found:
            raise ValueError("no end of the HTTP header")
        fields = _headers(http.split(b"\r\n")[1:])
        stated = int(fields[b"content-length"]) if b"content-length" in fields and b"transfer-encoding" not in fields else None
    algorithm, _, digest = headers.get(b"warc-payload-digest", b"").decode().rpartition(":")
    if kind != "revisit":
        made = payload_digest(hashlib.sha1(payload).digest())
        if stated not in (None, len(payload)) or (algorithm.lower() == "sha1" and digest.upper() != made):
            raise ValueError("the payload does not match its length or digest")
        stated, digest = len(payload), made
    page_id, refers_to = (int(m[1]) if m else None for m in (ID.fullmatch(headers.get(h, b"")) for h in (b"warc-record-id", b"warc-refers-to")))
    if kind == "revisit" and not headers.keys() & {b"warc-refers-to", b"warc-refers-to-target-uri", b"warc-payload-digest"}:
        raise ValueError("a revisit that refers to no record")
    url = headers.get(b"warc-target-uri")
    return {
        "page_id": page_id, "url": url and url.decode("utf-8", "replace"), "record_type": kind, "payload": None if kind == "revisit" else payload,
        "payload_bytes": stated, "payload_digest": digest or None, "refers_to": refers_to, "record_id": headers[b"warc-record-id"].decode(),
    }


def _dictionary(frame: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary of an archive's first frame, which may be compressed."""
    if frame[:4] == zstandard.FRAME_HEADER:
        frame = zstandard.ZstdDecompressor().decompressobj().decompress(frame)
    return zstandard.ZstdCompressionDict(frame)


def archive_records(content: bytes) -> Iterator[bytes]:
    """Each record of an archive, decompressed one frame at a time."""
    data, at = memoryview(content), 0
    reader = zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<2I", data, at) if at + 8 <= len(data) else (0, 0)
        if magic & 0xFFFFFFF0 == SKIPPABLE_MAGIC:
            if at == 0 and magic == DICTIONARY_MAGIC:
                reader = zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(data[8 : 8 + size])))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(data[at : at + READ_BYTES]))
            at += min(READ_BYTES, len(data) - at)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, html_col: str = "html", url_col: str = "url", id_col: str = "page_id"
) -> None:
    """Write one record per row as ``part-*.warc.zst`` files.

    A NULL page counts as empty.  Payloads shorter than ``min_revisit_bytes``
    are always stored.  Repeated rows become repeated records.  A page without
    an id is a response unless an equal page has one.
    """
    html = F.encode(full_text(html_col), "UTF-8")
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    pages = pages.withColumn("sha1", F.unhex(F.sha1("html")))
    digests = saved(pages.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", "sha1"))
    stored = digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"))
    revisits = digests.join(stored, "sha1").where("refers_to IS NOT NULL AND NOT (page_id <=> refers_to)").distinct()
    same = pages["page_id"].eqNullSafe(revisits["page_id"]) & (pages["sha1"] == revisits["sha1"])
    linked = pages.join(revisits, same, "left").select(pages["page_id"], "url", "html", pages["sha1"], "refers_to")
    dictionary = train_dictionary(pages.select("page_id", F.col("html").cast("string").alias("html")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=6, dict_data=shared, write_checksum=True)
        if shared:
            first = struct.pack("<2I", DICTIONARY_MAGIC, len(dictionary)) + dictionary
            yield pa.record_batch([pa.array([first], pa.binary())], ["part"])
        for batch in slices(batches):
            frames = [writer.compress(record(*row.values(), date)) for row in batch.to_pylist()]
            yield pa.record_batch([pa.array(frames, pa.binary())], ["part"])

    write_parts(linked.mapInArrow(pack, "part binary"), folder, SEPARATOR, ".warc.zst")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``page_id, url, record_type, payload, payload_bytes, payload_digest, refers_to, record_id``.

    ``payload`` is NULL for revisits; length and digest are always those of the
    full payload, as far as a revisit states them.  ``page_id`` and ``refers_to`` are
    NULL in archives of other tools.  A damaged record is an error that names its file.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("record_id", pa.string()),
    ])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            path, rows = batch.column(0)[0].as_py(), []
            try:
                for data in archive_records(batch.column(1)[0].as_py()):
                    rows.append(parse_record(data))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    out = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long, record_id string"
    return read_whole_files(spark, folder, "*.warc.zst").mapInArrow(unpack, out)
