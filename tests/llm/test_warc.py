import os
import struct
from base64 import b32encode
from hashlib import sha1

import pytest
import zstandard

from patentlens.llm import warc
from tests.llm.corpus import ODD_TEXTS, prose


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string, payload string")


def archived(spark, rows, folder, **options):
    warc.write_archives(pages(spark, [(*r, "x", "y") for r in rows]), folder, **options)
    return {r.page_id: r for r in warc.read_archives(spark, folder).collect()}


def test_pages_round_trip_and_copies_are_revisits(spark, scratch):
    texts = [*ODD_TEXTS, *(prose(i % 40, 80) + "\r\n\r\n" for i in range(60))]
    rows = [(i, f"http://example.org/ä b/{i}?q=1" if i % 3 else None, t) for i, t in enumerate(texts)]
    got = archived(spark, rows, os.path.join(scratch, "w"))
    largest = {(t or ""): i for i, t in enumerate(texts)}
    for i, text in enumerate(texts):
        data, keeper = (text or "").encode(), largest[text or ""]
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), b32encode(sha1(data).digest()).decode())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if keeper == i else ("revisit", keeper))
        assert got[i].payload is None if keeper != i else bytes(got[i].payload) == data
    assert got[1].url == "http://example.org/%C3%A4%20b/1?q=1" and got[0].url is None


def test_small_payloads_are_stored_each_time(spark, scratch):
    got = archived(spark, [(1, None, "ab"), (2, None, "ab"), (3, None, "long"), (4, None, "long")], os.path.join(scratch, "w"), min_revisit_bytes=3)
    assert {i: r.record_type for i, r in got.items()} == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_no_pages(spark, scratch):
    assert archived(spark, [], os.path.join(scratch, "w")) == {}


@pytest.mark.parametrize("old,new", [(b"WARC/1.1", b"HTTP/1.1"), (b"WARC-Date", b"WARC-Dote"), (b"hello", b"hullo"), (b"\r\n\r\n", b"\r\n"), (b"hello", b"hello!")])
def test_damaged_records_are_errors(old, new):
    good = warc.record(1, "http://example.org", b"hello", sha1(b"hello").digest(), None, "2020-01-01T00:00:00Z")
    assert warc.parse_record(good)["payload"] == b"hello"
    with pytest.raises(ValueError):
        warc.parse_record(good.replace(old, new))


def other_record(kind, block, *headers):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", "WARC-Date: 2020-01-01T00:00:00Z", *headers, f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_tools(spark, scratch):
    http = "Content-Type: application/http; msgtype=response"
    digest = "WARC-Payload-Digest: sha1:" + b32encode(sha1(b"<p>hi</p>").digest()).decode()
    records = [
        other_record("warcinfo", b"software: crawler\r\n", "Content-Type: application/warc-fields"),
        other_record("request", b"GET / HTTP/1.1\r\nHost: example.org\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        other_record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n<p>hi</p>", http, digest, "WARC-Target-URI: http://example.org/"),
        other_record("revisit", b"", "WARC-Refers-To-Target-URI: http://example.org/", digest),
        other_record("metadata", b""),
    ]
    dictionary = prose(1, 400).encode()
    writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    packed = zstandard.ZstdCompressor().compress(dictionary)
    os.mkdir(f"{scratch}/w")
    with open(f"{scratch}/w/other.warc.zst", "wb") as f:
        f.write(struct.pack("<2I", warc.DICTIONARY_MAGIC, len(packed)) + packed + b"".join(map(writer.compress, records)))
    got = {r.record_type: r for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert {k: r.payload if r.payload is None else bytes(r.payload) for k, r in got.items()} == {
        "warcinfo": b"software: crawler\r\n", "request": b"", "response": b"<p>hi</p>", "revisit": None, "metadata": b"",
    }
    assert got["response"].url == "http://example.org/" and got["revisit"].payload_digest == got["response"].payload_digest
    assert got["warcinfo"].record_id == "<urn:uuid:warcinfo>" and got["warcinfo"].page_id is None
