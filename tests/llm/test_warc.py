"""Archives as an exact round trip of made-up pages."""

import base64
import gzip
import hashlib

from wattlake.llm.warc import assemble_captures, page_captures, parse_warc, read_warc, write_warc

PAGES = [(1, "http://a/", "<p>é</p>", 0), (2, "http://a/\r\nWARC-Type: x", "<p>é</p>", 0), (3, None, None, 0),
         (4, "u", "", 0), (5, "u", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", 0),
         (6, "u", "\r\n\r\n\n" * 50, 0), (7, "u", "x" * 300_000, 0), (None, "u", "<p>é</p>", 0), (None, "u", "alone", 0)]
SCHEMA = "page_id long, url string, html string, payload int"


def test_every_page_comes_back(spark, tmp_path):
    spark.createDataFrame(PAGES, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    got = page_captures(spark, str(tmp_path)).collect()
    assert len(got) == len(PAGES)
    first = {}
    for page, _, html, _ in PAGES:
        first[html or ""] = max(page or -1, first.get(html or "", -1))
    expected = set()
    for page, _, html, _ in PAGES:
        data = (html or "").encode()
        other = first[html or ""] if first[html or ""] not in (-1, page) else None
        expected.add((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                      "revisit" if other else "response", other))
    assert {tuple(r) for r in got} == expected


def test_payloads_and_nesting(spark, tmp_path):
    write_warc(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path / "w"), least_bytes=9)
    rows = assemble_captures(read_warc(spark, str(tmp_path / "w"))).collect()
    short = [r for r in rows if r.type == "revisit"]
    assert len(short) == 2 and all(len(r.requests) == len(r.metadata) == 1 for r in rows)
    assert {bytes(r.payload).decode() for r in rows if r.type == "response"} == {p[2] or "" for p in PAGES}


def test_archives_gzipped_by_record():
    record = lambda n: f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {n}\r\n\r\n{'y' * n}\r\n\r\n".encode()
    archive = b"".join(gzip.compress(record(n)) for n in (0, 5, 70_000))
    assert [len(r["payload"]) for r in parse_warc(archive)] == [0, 5, 70_000]
    assert [len(r["payload"]) for r in parse_warc(record(4) + record(2))] == [4, 2]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert page_captures(spark, str(tmp_path)).count() == 0
