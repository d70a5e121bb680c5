from __future__ import annotations

import base64
import hashlib
import io
from pathlib import Path

import zstandard
from pyspark.sql import functions as F

from roastery.llm import warc

PAGES = [
    (1, "http://a.example/x y\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example", None), (4, "http://c.example", ""),
    (5, "http://d.example", "\r\n\r\nWARC/1.1\r\n\r\n"), (6, "http://e.example", "x" * 200_000), (0, "http://f.example", "x" * 200_000),
    (6, "http://e.example", "x" * 200_000), (7, "http://g.example", "last"),
]


def test_pages_come_back_from_the_archives(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").withColumn("payload", F.lit("clash"))
    folder = f"file://{tmp_path}/archive"
    index = warc.write_bundles(pages, folder, frame_bytes=1000)
    found = sorted(warc.read_records(index, folder).collect(), key=lambda r: r["page_id"])
    first = {}
    for page_id, _, html in sorted(PAGES, key=lambda p: p[0]):
        first.setdefault(html or "", page_id)
    assert len(found) == len(PAGES)
    for r, (page_id, _, html) in zip(found, sorted(PAGES, key=lambda p: p[0]), strict=True):
        body = (html or "").encode()
        assert (r["page_id"], r["payload_bytes"]) == (page_id, len(body))
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        again = first[html or ""] != page_id
        assert r["record_type"] == ("revisit" if again else "response")
        assert r["refers_to"] == (first[html or ""] if again else None)
        assert r["payload"] == (None if again else body)

    # One record can be read alone, and any Zstandard reader sees plain WARC.
    one = warc.read_records(index.where("page_id = 7"), folder).collect()
    assert [r["payload"] for r in one] == [b"last"]
    plain = b""
    for bundle in Path(tmp_path, "archive").glob("*.warc.zst"):
        with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(bundle.read_bytes()), read_across_frames=True) as stream:
            plain += stream.read()
    assert plain.count(b"WARC-Type: ") == len(PAGES)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    folder = f"file://{tmp_path}/none"
    assert warc.read_records(warc.write_bundles(pages, folder), folder).count() == 0


def test_pages_without_an_id(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "same"), (5, "u", "same"), (None, "u", "own")], "page_id bigint, url string, html string")
    folder = f"file://{tmp_path}/nameless"
    found = warc.read_records(warc.write_bundles(pages, folder), folder)
    expected = {(None, "revisit", 5), (5, "response", None), (None, "response", None)}
    assert {tuple(r) for r in found.select("page_id", "record_type", "refers_to").collect()} == expected
