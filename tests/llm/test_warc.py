import base64
import hashlib

from realty_lake.llm.warc import archive_pages


def test_round_trip_with_repeats_and_odd_rows(spark):
    html = ["<p>made-up page é</p>", "", None, "x" * 3_000_000, "<p>made-up page é</p>", "other\r\n\r\nWARC/1.1", "", "<p>made-up page é</p>"]
    urls = ["http://a.example/1", None, "http://a.example/\r\nWARC-Type: no", *[f"http://b.example/é {i}" for i in range(5)]]
    rows = [(10 - i, u, h, "extra") for i, (u, h) in enumerate(zip(urls, html))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    payload = {r[0]: (r[2] or "").encode() for r in rows}
    for min_bytes in (0, 5):
        got = {r.page_id: r for r in archive_pages(pages, min_bytes).collect()}
        assert set(got) == set(payload)
        for page_id, body in payload.items():
            first = min(p for p, b in payload.items() if b == body)
            revisit = len(body) >= min_bytes and first != page_id
            r = got[page_id]
            assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
            assert (r.record_type, r.refers_to) == (("revisit", first) if revisit else ("response", None))


def test_empty_table(spark):
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
