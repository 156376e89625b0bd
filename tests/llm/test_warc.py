"""Pages written as web archives and read back."""

import hashlib

from citysnap.llm.warc import read_archives, write_archives


def test_round_trip(spark):
    copy = "<p>é " * 400
    rows = [(i, f"http://site/{i}", f"<html>{i} " + "<b>text</b> " * i) for i in range(1, 120)]
    rows += [(500, "http://a b\r\nx", copy), (700, None, copy), (600, "u", copy), (701, "u", "short"), (702, "u", "short"), (703, "u", None), (704, "u", ""), (705, "u", "a\r\n\r\nb")]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, payload string").repartition(3)
    archives = write_archives(spark, pages)
    found = {r.page_id: r for r in read_archives(archives).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = page_id in (500, 600)
        assert (r.record_type, r.refers_to) == (("revisit", 700) if revisit else ("response", None))
        assert r.payload == (None if revisit else data)


def test_no_pages(spark):
    assert read_archives(write_archives(spark, spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_repeated_and_missing_ids(spark):
    pages = spark.createDataFrame([(1, "u", "x" * 2000), (1, "u", "x" * 2000), (None, None, None)], "page_id long, url string, html string")
    assert sorted((r.page_id or 0, r.record_type) for r in read_archives(write_archives(spark, pages)).collect()) == [(0, "response"), (1, "response"), (1, "response")]
