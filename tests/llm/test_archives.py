"""WARC archives of small made-up pages."""

import gzip
import hashlib

import pytest

from tesoro.llm import archives

PAGES = [
    (5, "http://example.com/a?b#c", "x" * 100),
    (3, "http://example.com/", "x" * 100),
    (9, "no scheme", "x" * 100),
    (1, None, None),
    (2, "http://example.com/\r\nInjected: yes", ""),
    (4, "http://example.com/é", "short"),
    (6, "http://example.com/", "short"),
    (7, "http://example.net", "\r\n\r\nWARC/1.1\r\nContent-Length: 99999\r\n\r\nquoted" * 9 + "\r\n\r\n\r\n\r\n"),
    (8, "http://example.net", "ñ" * 49),
    (10, "http://example.net", "ñ" * 49),
    (11, "http://example.net", "ñ" * 50),
    (12, "http://example.net", "ñ" * 50),
    (13, "http://example.net", "\r\n" * 200_000),
]


def expected(pages):
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", page_id)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        of = first[html or ""] if len(payload) >= 100 else page_id
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response" if of == page_id else "revisit", None if of == page_id else of


def test_pages_come_back_from_the_archives(spark, tmp_path):
    schema = "page_id long, url string, html string, payload string, type int"
    spark.createDataFrame([(*p, "clash", 1) for p in PAGES], schema).repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    rows = archives.archived_pages(spark, str(tmp_path)).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected(PAGES))
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert archives.archived_pages(spark, f"{tmp_path}/none").count() == 0


def test_repeated_pages_stay_one_row_each(spark, tmp_path):
    pages = [(1, "http://example.com/", "x" * 200)] * 3 + [(2, None, "x" * 200)] * 2
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = archives.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in rows) == [(1, "response", None)] * 3 + [(2, "revisit", 1)] * 2


def _warc(kind, name, *fields, block="", content="text/plain"):
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *fields, f"Content-Type: {content}", f"Content-Length: {len(block)}"]
    return ("WARC/1.0\r\n" + "\r\n".join(head) + f"\r\n\r\n{block}\r\n\r\n").encode()


def test_captures_of_other_writers(spark, tmp_path):
    """Links in either direction, several metadata records, and every record compressed by itself."""
    records = [
        _warc("warcinfo", "info", block="software: made up"),
        _warc("request", "q1", block="GET / HTTP/1.1\r\nHost: a\r\nCookie: b\r\n c\r\n\r\n", content="application/http"),
        _warc("response", "r1", "WARC-Concurrent-To: <q1>", block="HTTP/1.1 200 OK\r\nX: 1\r\n\r\nbody\r\n\r\nmore", content="application/http"),
        _warc("metadata", "m1", "WARC-Concurrent-To: <r1>", block="via: b", content="application/warc-fields"),
        _warc("metadata", "m2", "WARC-Concurrent-To: <r1>", "WARC-Concurrent-To: <q1>"),
        _warc("resource", "r2", block="alone"),
        _warc("request", "q2", "WARC-Concurrent-To: <gone>"),
    ]
    with open(tmp_path / "made-up.warc.gz", "wb") as file:
        file.writelines(map(gzip.compress, records))
    captures = {r.main.record_id: r for r in archives.assemble_captures(archives.read_archives(spark, str(tmp_path))).collect()}
    assert set(captures) == {"<r1>", "<r2>"}
    first = captures["<r1>"]
    assert bytes(first.main.payload) == b"body\r\n\r\nmore" and [tuple(f) for f in first.main.fields] == [("x", "1")]
    assert [r.record_id for r in first.requests] == ["<q1>"] and [r.record_id for r in first.metadata] == ["<m1>", "<m2>"]
    assert [tuple(f) for f in first.requests[0].fields] == [("host", "a"), ("cookie", "b c")]
    assert captures["<r2>"].requests == captures["<r2>"].metadata == []


def test_a_broken_archive_raises(spark, tmp_path):
    with gzip.open(tmp_path / "cut.warc.gz", "wb") as file:
        file.write(_warc("resource", "r", block="whole text")[:-10])
    with pytest.raises(Exception, match="ends within a record"):
        archives.read_archives(spark, str(tmp_path)).count()
