import gzip
import io

import pytest

from bioscope.llm import warc

PAGES = "page_id long, url string, html string, payload string"


def test_pages_survive_the_round_trip(spark, tmp_path):
    big = "<p>größe\r\n\r\n0\r\n\r\nWARC/1.1\r\n" * 5_000
    htmls = ["<b>a</b>", "", None, big, "<b>a</b>", "x", big, "<b>a</b>"]
    pages = spark.createDataFrame([(i, f"http://made.up/{i}\r\nX: y", h, "clash") for i, h in enumerate(htmls)], PAGES)
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    records = warc.read_records(spark, path)
    assert records.where("type = 'continuation'").count() > 3
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.fault) for r in warc.read_pages(records).collect()}
    for i, html in enumerate(htmls):
        payload = (html or "").encode()
        first = min(j for j, h in enumerate(htmls) if (h or "") == (html or ""))
        kind = ("response", None) if first == i else ("revisit", first)
        assert got[i] == (len(payload), warc.digest(payload), *kind, None)
    payloads = {r.page_id: bytes(r.payload) for r in warc.reassembled(records).collect()}
    assert payloads[3] == big.encode()


def test_lost_segments_are_faults_not_lost_rows(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "abc" * 40_000, ""), (2, "u", "fine", "")], PAGES)
    warc.write_archives(pages, str(tmp_path / "a"))
    records = warc.read_records(spark, str(tmp_path / "a"))
    faults = {r.page_id: r.fault for r in warc.reassembled(records.where("segment is null or segment <> 2")).collect()}
    assert faults == {1: "segments are missing or repeated", 2: None}
    shortened = {r.page_id: r.fault for r in warc.reassembled(records.where("segment is null or total is null")).collect()}
    assert shortened == {1: "total length differs", 2: None}


def test_chunked_framing():
    assert warc.unchunked(warc.chunked(b"x" * 20_000)) == b"x" * 20_000 and warc.unchunked(b"2;ext=1\r\nab\r\n0\r\n\r\n") == b"ab"
    for broken in (b"5\r\nab", b"zz\r\n", b"2\r\nabXX0\r\n\r\n"):
        with pytest.raises(ValueError):
            warc.unchunked(broken)
    record = warc.page_records(7, None, "hi", revisit=False)[0] + b"\r\n\r\n"
    parsed = list(warc.parse(gzip.open(io.BytesIO(gzip.compress(record * 2)))))
    assert [r["page_id"] for r in parsed] == [7, 7] and warc.payload_of([1], [parsed[0]["block"]], None) == (b"hi", None)
