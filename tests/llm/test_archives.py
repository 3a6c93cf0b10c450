"""ARC files written byte by byte, converted and read back. Pages and addresses are made up."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from wordsnap.llm.archives import convert_arc, read_arc, read_warc

BIG = b"<html>" + b"same \xff\x00 bytes\r\n\r\nWARC/1.0\r\n" * 60
PAYLOADS = [BIG, b"small", b"small", b"", b"ends with line feeds\n\n", BIG, "é\n".encode() * 9, BIG + b"x", b"a b 1 c 5\nhttp://x 1 2 3 4\n", b"y" * 300_000]


def arc_file(version: int, payloads: list[bytes], gap: bytes = b"\n") -> bytes:
    about = b"%d 0 someone\nURL IP-address Archive-date Content-type Archive-length\n" % version
    middle = b" 200 - - 0 f" if version == 2 else b""
    out = b"filedesc://f.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(about) + about + gap
    for i, payload in enumerate(payloads):
        block = b"HTTP/1.1 200 OK\r\nServer: n%d\r\n\r\n" % i + payload
        out += b"http://host/%d 10.0.0.1 2001020304050%d text/html" % (i, i % 10) + middle + b" %d\n" % len(block) + block + gap
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_exact_round_trip(spark, tmp_path, version):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.arc.gz").write_bytes(gzip.compress(arc_file(version, PAYLOADS[:4])) + gzip.compress(b""))
    (tmp_path / "in" / "two.arc.gz").write_bytes(gzip.compress(arc_file(version, PAYLOADS[4:], b"" if version == 1 else b"\n\n")))
    read = read_arc(spark, str(tmp_path / "in")).where("url not like 'filedesc%'").collect()
    assert sorted(bytes(r.payload) for r in read) == sorted(PAYLOADS) and all(r.complete for r in read)
    convert_arc(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    records = read_warc(spark, str(tmp_path / "out")).collect()
    assert sum(r.record_type == "warcinfo" for r in records) == 2
    pages = [r for r in records if r.record_type != "warcinfo"]
    by_id = {r.record_id: r for r in pages}
    assert len(by_id) == len(PAYLOADS)
    whole = [bytes(by_id[r.refers_to_id or r.record_id].payload) for r in pages]
    assert sorted(whole) == sorted(PAYLOADS)
    assert all(r.digest == hashlib.sha1(p).hexdigest() for r, p in zip(pages, whole))
    revisits = [r for r in pages if r.record_type == "revisit"]
    assert len(revisits) == 1 and not revisits[0].payload and revisits[0].date < by_id[revisits[0].refers_to_id].date
    assert {r.date[:10] for r in pages} == {"2001-02-03"}


def test_truncated_archive(spark, tmp_path):
    (tmp_path / "cut.arc.gz").write_bytes(gzip.compress(b"no header\n" + arc_file(1, [b"whole", b"cut off" * 50])[:-100]))
    read = {r.number: r for r in read_arc(spark, str(tmp_path)).collect()}
    assert [read[i].complete for i in range(3)] == [True, True, False] and bytes(read[1].payload) == b"whole"


def test_blanks_in_header_lines(spark, tmp_path):
    for version, middle in ((1, b""), (2, b" 200 - - 0 f")):
        heads = [b"http://host/a b c 10.0.0.1 20010203040506 text/html", b"http://host/d ::1 20010203040506 text/html; charset=utf-8",
                 b"http://host/1.2.3.4 e 10.0.0.1 20010203040506 ", b"dns:host 10.0.0.1 20010203040506 text/dns"]
        own = arc_file(version, []) + b"".join(head + middle + b" 4\nbody\n" for head in heads)
        (tmp_path / f"{version}.arc.gz").write_bytes(gzip.compress(own + b"a line of more than ten words that ends with the number 5\n"))
    read = read_arc(spark, str(tmp_path)).where("url not like 'filedesc%'").collect()
    urls = [("http://host/a b c", "text/html"), ("http://host/d", "text/html; charset=utf-8"), ("http://host/1.2.3.4 e", ""), ("dns:host", "text/dns")]
    assert sorted((r.url, r.mime) for r in read) == sorted(urls * 2) and all(bytes(r.payload) == b"body" for r in read)


def test_cut_records(spark, tmp_path):
    head = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <%d>\r\nWARC-Date: 2001-02-03T04:05:06Z\r\n"
    whole = head % 1 + b"Content-Length: 4\r\n\r\nbody\r\n\r\n"
    for i, end in enumerate((head % 2, head % 2 + b"Content-Length: 9\r\n\r\nbody", b"WARC/1.0\r\n", head % 2 + b"WARC-Truncated: length\r\nContent-Length: 4\r\n\r\nbody")):
        (tmp_path / f"{i}.warc.gz").write_bytes(gzip.compress(whole + end))
    read = read_warc(spark, str(tmp_path)).collect()
    assert sorted((r.record_id or "", r.complete, bytes(r.payload)) for r in read) == sorted(
        [("<1>", True, b"body")] * 4 + [("<2>", False, b""), ("<2>", False, b"body"), ("", False, b""), ("<2>", False, b"body")])


def test_archives_that_spark_would_split_are_refused(spark, tmp_path):
    (tmp_path / "plain.arc").write_bytes(arc_file(1, [b"x"]))
    with pytest.raises(Exception, match="only gzip archives"):
        read_arc(spark, str(tmp_path)).count()


def test_archive_without_records(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "none.arc.gz").write_bytes(gzip.compress(b""))
    convert_arc(spark, str(tmp_path / "in"), str(tmp_path / "out"), F.lit(1))
    assert read_warc(spark, str(tmp_path / "out")).count() == 0
