"""Page archives: exact round trips, and WARC files that a plain reader understands.  All pages are made up."""

from __future__ import annotations

import glob
import hashlib

import pytest
from pyspark.errors import PySparkException

from tillroll.llm.page_archive import archive_pages, export_warc, read_archive

SCHEMA = "page_id long, url string, html string, payload string, digest int"
LONG = "<p>Größe: ü</p>\r\n\r\nWARC/1.1\r\n" * 9
PAGES = [
    (5, "http://a.example/\r\nX: y", LONG, None, 1),
    (3, "http://b.example/", LONG, "clash", 2),
    (9, None, LONG, None, 3),
    (None, "http://c.example/", LONG, None, 4),
    (1, "http://d.example/", "short", None, 5),
    (2, "http://e.example/", "short", None, 6),
    (4, "http://f.example/", None, None, 7),
    (6, "http://g.example/", "", None, 8),
    (7, "http://h.example/", "x" * 99, None, 9),
    (8, "http://i.example/", "x" * 99, None, 10),
    (10, "http://j.example/", "y" * 100, None, 11),
    (10, "http://j.example/", "y" * 100, None, 11),
    (11, "http://k.example/", "z" * 300_000, None, 12),
]


@pytest.fixture()
def archive(spark, scratch_dir):
    archive_pages(spark.createDataFrame(PAGES, SCHEMA).repartition(5), f"{scratch_dir}/archive")
    return f"{scratch_dir}/archive"


def test_every_record_comes_back(spark, archive):
    found = read_archive(spark, archive).collect()
    as_bytes = lambda html: (html or "").encode()
    assert sorted((r.page_id or 0, bytes(r.payload)) for r in found) == sorted((p[0] or 0, as_bytes(p[2])) for p in PAGES)
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(r.payload), hashlib.sha256(r.payload).hexdigest())
    kinds = {(r.page_id, r.record_type, r.refers_to) for r in found if len(r.payload) >= 100}
    assert kinds == {
        (3, "response", None), (5, "revisit", 3), (9, "revisit", 3), (None, "revisit", 3),
        (10, "response", None), (10, "revisit", 10), (11, "response", None),
    }
    assert all((r.record_type, r.refers_to) == ("response", None) for r in found if len(r.payload) < 100)
    assert spark.read.parquet(f"{archive}/payloads").count() == len({as_bytes(p[2]) for p in PAGES})


def test_exported_files_are_warc(spark, archive, scratch_dir):
    export_warc(spark, archive, f"{scratch_dir}/warc")
    data = b"".join(open(f, "rb").read() for f in glob.glob(f"{scratch_dir}/warc/part-*"))
    records = {}
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        first, *fields = header.decode().split("\r\n")
        fields = dict(f.split(": ", 1) for f in fields)
        size = int(fields["Content-Length"])
        assert first == "WARC/1.1" and data[size : size + 4] == b"\r\n\r\n"
        records[fields["WARC-Record-ID"]] = fields, data[:size].split(b"\r\n\r\n", 1)[1]
        data = data[size + 4 :]
    assert len(records) == len(PAGES)
    for fields, payload in records.values():
        if fields["WARC-Type"] == "revisit":
            assert payload == b""
            payload = records[fields["WARC-Refers-To"]][1]
        assert fields["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(payload).hexdigest()
    assert {f.get("WARC-Target-URI") for f, _ in records.values()} >= {"http://a.example/%0D%0AX: y", None}


def test_damaged_payload_is_noticed(spark, archive, scratch_dir):
    spoiled = f"{scratch_dir}/spoiled"
    spark.read.parquet(f"{archive}/records").write.parquet(f"{spoiled}/records")
    spark.read.parquet(f"{archive}/payloads").selectExpr("digest", "concat(payload, X'00') AS payload").write.parquet(f"{spoiled}/payloads")
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, spoiled).select("payload_digest").collect()


def test_no_pages(spark, scratch_dir):
    archive_pages(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/empty")
    assert read_archive(spark, f"{scratch_dir}/empty").count() == 0
