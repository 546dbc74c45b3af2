"""Web archives written and read back."""

import base64
import datetime as dt
import hashlib

from holdfast.llm import web_archive
from holdfast.llm.scratch import Scratch

ROWS = [(1, "https://a.example/\r\nX: y", "short"), (2, None, "short"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n" * 9000),
        (6, "u", "z" * 8192), (None, "u", "alone"), (7, "u", "again"), (7, "u", "again")]


def read(spark, smallest=0, segment=5000):
    path = Scratch(spark, "test").path()
    df = spark.createDataFrame([(*r, "k") for r in ROWS], "page_id long, url string, html string, first string").repartition(3)
    web_archive.write_archive(df, path, smallest, segment)
    return path, web_archive.read_archive(spark, path).collect()


def test_pages_come_back_whole(spark):
    _, rows = read(spark)
    assert len(rows) == len(ROWS) and all(r.complete for r in rows)
    for page, _, html in ROWS:
        raw = (html or "").encode()
        r = next(r for r in rows if r.page_id == page)
        assert r.payload_bytes == len(raw) and r.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert r.record_type == ("revisit" if page in (2, 4) else "response") and r.refers_to == {2: 1, 4: 3}.get(page)
        assert r.payload == (None if page in (2, 4) else raw)


def test_small_payloads_are_never_revisits(spark):
    assert {r.page_id for r in read(spark, smallest=5)[1] if r.record_type == "revisit"} == {2}


def test_a_missing_segment_is_noticed(spark):
    records = list(web_archive.records_of(9, "u", b"x" * 9000, None, None, "2026-01-02T03:04:05Z", 4000))
    assert len(records) == 3
    path = Scratch(spark, "test").path()
    kept = spark.createDataFrame([(records[0].decode(),), (records[2].decode(),)], "value string")
    kept.coalesce(1).write.option("lineSep", "\r\n\r\n").text(path)
    (row,) = web_archive.read_archive(spark, path).collect()
    assert not row.complete and row.payload is None and row.page_id == 9


def test_records_are_dated_and_revisits_name_their_original(spark):
    path = Scratch(spark, "test").path()
    date = dt.datetime(2026, 1, 2, 4, 4, 5, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    pages = spark.createDataFrame([(1, "http://a/", "same"), (2, "http://b/", "same"), (3, "http://c/", "y" * 9000)],
                                  "page_id long, url string, html string")
    web_archive.write_archive(pages, path, segment_bytes=4000, date=date)
    files = spark.read.format("binaryFile").load(path).collect()
    headers = [h for f in files for h, _ in web_archive.parse_records(web_archive._unzipped(f.content))]
    assert len(headers) == 5 and {h["warc-date"] for h in headers} == {"2026-01-02T03:04:05Z"}
    (revisit,) = (h for h in headers if h["warc-type"] == "revisit")
    assert (revisit["warc-refers-to-target-uri"], revisit["warc-refers-to-date"]) == ("http://a/", "2026-01-02T03:04:05Z")
