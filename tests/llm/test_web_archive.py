"""Archives read back exactly what was written, and skip what is not asked for."""

import base64
import gzip
import hashlib
import os

from pulselake.llm import web_archive
from pulselake.llm.web_archive import read_archive, write_archive

# Made-up pages for the test, some of which imitate the archive format itself.
PAGES = [(3, "https://a.example/x y", "<p>same</p>", "z"), (1, "https://a.example/", "<p>same</p>", "z"),
         (2, None, None, "z"), (5, "u\r\nWARC-Type: warcinfo", "", "z"), (7, "v", "é\r\n\r\nWARC/1.1\r\n", "z"),
         (8, "w", "long " * 50_000, None), (None, "n", "<p>same</p>", None), (1, "again", "<p>same</p>", "z")]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, payload string")
    write_archive(pages, scratch)
    found = read_archive(spark, scratch).collect()
    text = {r[0]: (r[2] or "").encode() for r in PAGES}
    first = {"3": "1", "5": "2", None: "1"}
    assert len(found) == len(PAGES)
    for row in found:
        payload = text[row.record_id and int(row.record_id)]
        assert row.refers_to == first.get(row.record_id)
        assert row.record_type == ("revisit" if row.record_id in first else "response")
        assert row.payload == (None if row.refers_to else payload)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_header_conditions_reach_the_reader(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, payload string")
    write_archive(pages, scratch)
    for name in os.listdir(scratch):
        if name.endswith(".warc"):
            with open(f"{scratch}/{name}", "r+b") as file:
                data = file.read().replace(b"long long", b"lung long")
                file.seek(0)
                file.write(data)
    found = read_archive(spark, scratch)
    assert found.where("record_type = 'revisit'").count() == 3
    assert [r.payload for r in found.where("record_id in ('7', '99')").collect()] == [PAGES[4][2].encode()]
    assert {r.payload for r in read_archive(spark, scratch, payload=False).collect()} == {None}


def test_compressed_archives(tmp_path):
    page = {"record_id": "4", "url": "u", "payload": b"<p>x</p>", "refers_to": None}
    data = web_archive.record(page, "2024-01-01T00:00:00Z")
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(data) + gzip.compress(data))
    reader = web_archive.ArchiveReader(str(tmp_path), True)
    rows = [row for part in reader.partitions() for row in reader.read(part)]
    assert [(r[0], r[-1]) for r in rows] == [("4", b"<p>x</p>")] * 2


def test_empty_table(spark, scratch):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert read_archive(spark, scratch).count() == 0
