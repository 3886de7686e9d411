"""Conversion of made-up ARC archives: versions, lengths, types, times, digests and repeated payloads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from playstats.llm import web_archives

ABOUT = {1: b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n",
         2: b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}
BETWEEN = {1: "", 2: " 200 - - 0 made-up.arc"}


def _arc(version, records):
    about = ABOUT[version]
    out = f"filedesc://made-up.arc 0 19990101000000 text/plain{BETWEEN[version]} {len(about)}\n".encode() + about
    for url, date, kind, block in records:
        out += f"\n{url} 10.0.0.1 {date} {kind}{BETWEEN[version]} {len(block)}\n".encode() + block
    return out + b"\n"


def _http(payload, gap=b"\r\n\r\n"):
    return b"HTTP/1.0 200 OK\r\nServer: x" + gap + payload


def _digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture()
def folders(tmp_path):
    os.mkdir(tmp_path / "arc")
    return tmp_path / "arc", str(tmp_path / "warc")


def test_conversion(spark, folders):
    arc, warc = folders
    tricky = b"a\r\n\r\nWARC/1.1\r\n\r\nhttp://x 1 20000101000000 text/html 5\n\xff\x00"
    (arc / "one.arc").write_bytes(_arc(1, [
        ("http://a/", "20000102030405", "text/html", _http(b"same")), ("http://a/old page", "200001020304", "text/html", _http(tricky)),
        ("dns:a", "20000102030405", "text/dns", b"a. 1 IN A 10.0.0.1"), ("http://a/empty", "20000102030405", "text/html", _http(b""))]))
    (arc / "two.arc.gz").write_bytes(gzip.compress(_arc(2, [
        ("http://b/", "20010102030405", "text/html", _http(b"same", b"\n\n")), ("http://b/none", "20010102030405", "text/html", _http(b""))])))
    (arc / "none.arc").write_bytes(b"")
    (arc / "cut.arc").write_bytes(b"no header\n" + _arc(1, [("http://c/", "1999", "text/html", _http(b"long" * 9))])[:-20])
    web_archives.convert_arc(spark, str(arc), warc)
    rows = {r.url: r for r in web_archives.read_warc(spark, warc).collect()}
    payloads = {"http://a/": b"same", "http://a/old page": tricky, "dns:a": b"a. 1 IN A 10.0.0.1", "http://a/empty": b"",
                "http://b/": b"same", "http://b/none": b"", "http://c/": (b"long" * 9)[:-19]}
    assert {u: (r.payload_bytes, r.payload_digest) for u, r in rows.items()} == {u: (len(p), _digest(p)) for u, p in payloads.items()}
    assert {u: bytes(r.payload) for u, r in rows.items() if r.record_type != "revisit"} == {
        u: p for u, p in payloads.items() if u not in ("http://a/", "http://a/empty")}
    assert {u: r.refers_to_url for u, r in rows.items() if r.refers_to} == {"http://a/": "http://b/", "http://a/empty": "http://b/none"}
    assert rows["http://a/"].refers_to == rows["http://b/"].record_id
    assert rows["dns:a"].record_type == "resource" and rows["http://c/"].date == "1999-01-01T00:00:00Z"
    assert rows["http://a/old page"].date == "2000-01-02T03:04:00Z"
    assert len({r.record_id for r in rows.values()}) == len(rows)


def test_small_payloads_and_order_of_choice(spark, folders, monkeypatch):
    monkeypatch.setattr(web_archives, "HOT_SHARE", 3)  # some payloads are hot, others aren't
    arc, warc = folders
    payloads = [b"x", b"long payload", b"common"] * 3 + [b"common"] * 20
    (arc / "a.arc").write_bytes(_arc(2, [(f"http://a/{i}", "20000102030405", "text/html", _http(p)) for i, p in enumerate(payloads)]))
    web_archives.convert_arc(spark, str(arc), warc, newest=-F.regexp_extract("url", "([0-9]+)$", 1).cast("int"), least_bytes=2)
    rows = {int(r.url.rsplit("/")[-1]): r for r in web_archives.read_warc(spark, warc).collect()}
    kept = {b"long payload": 1, b"common": 2}
    assert {i: r.refers_to_url for i, r in rows.items()} == {
        i: f"http://a/{kept[p]}" if p in kept and kept[p] != i else None for i, p in enumerate(payloads)}


def test_written_record(spark, folders):
    arc, warc = folders
    (arc / "a.arc").write_bytes(_arc(1, [("http://a/", "20000102030405", "text/html", _http(b"body"))]))
    web_archives.convert_arc(spark, str(arc), warc)
    content = b"".join(gzip.open(os.path.join(warc, f)).read() for f in os.listdir(warc) if f.endswith(".gz") and f[0] != ".")
    info, record = web_archives.warc_records(content)
    assert info[0]["warc-type"] == "warcinfo" and b"made-up.arc" in info[1]
    assert record[1] == _http(b"body") and record[0]["content-type"] == "application/http; msgtype=response"
    assert record[0]["warc-block-digest"] == "sha1:" + _digest(record[1]) and record[0]["warc-date"] == "2000-01-02T03:04:05Z"
    assert content.endswith(b"body\r\n\r\n")
