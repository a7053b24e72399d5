"""Archives written and read back; the pages are made up for the test."""

import gzip
import hashlib
import io
import os

from marketlens.llm.archives import read_archives, records_in_range, warc_record, write_archives

PAGES = "page_id long, url string, html string"


def test_round_trip_in_small_ranges(spark, tmp_path):
    same = "<p>same</p>" * 20
    html = [None, "", "short", "short", same, same, "é𝄞" * 5000, same, "x" * 99, "x" * 99, *(os.urandom(300).hex() for _ in range(60))]
    pages = spark.createDataFrame([(i, None if i % 7 == 0 else f"http://a.b/{i}?q=é \r\n", h) for i, h in enumerate(html)], PAGES)
    archives = write_archives(pages.repartition(3), str(tmp_path))
    rows = read_archives(archives, str(tmp_path), range_bytes=500).collect()
    assert sorted(r.record_id for r in rows) == list(range(len(html)))
    for r in rows:
        payload = (html[r.record_id] or "").encode()
        revisit = {5: 4, 7: 4}.get(r.record_id)
        assert r.payload_bytes == len(payload) and r.payload_digest == hashlib.sha256(payload).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", revisit) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)


def test_ranges_skip_false_magic_and_foreign_members():
    record = warc_record(1, "http://a.b/", b"\x1f\x8b\x08 not a member" * 3, "0", None, "2024-01-01T00:00:00Z")
    data = b"\x1f\x8b\x08junk" + gzip.compress(b"no archive record") + record + record
    for width in (1, 7, 64, 10_000):
        found = [r for at in range(0, len(data), width) for r in records_in_range(io.BytesIO(data), at, min(at + width, len(data)))]
        assert len(found) == 2


def test_columns_with_names_used_inside(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.b/", "x" * 200), (2, None, "x" * 200)], PAGES)
    pages = pages.selectExpr("*", "'x' AS id", "'x' AS refers_to", "'x' AS text_sha256", "'x' AS keep_id")
    rows = read_archives(write_archives(pages, str(tmp_path)), str(tmp_path)).collect()
    assert {(r.record_id, r.refers_to) for r in rows} == {(1, None), (2, 1)}


def test_empty_table(spark, tmp_path):
    archives = write_archives(spark.createDataFrame([], PAGES), str(tmp_path))
    assert read_archives(archives, str(tmp_path)).count() == 0
