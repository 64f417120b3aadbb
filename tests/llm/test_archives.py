from __future__ import annotations

import base64
import hashlib

import pytest

from tabulon.llm import warc
from tabulon.llm.archives import read_archives, write_archives


def test_frames_with_and_without_dictionary():
    records = [f"<p>record {i} of many with much in common</p>".encode() * (1 + i % 3) for i in range(400)]
    dictionary = warc.train_dictionary(records, 2000)
    assert dictionary and warc.train_dictionary(records[:1], 2000) is None
    for known in (dictionary, None):
        compress = warc.compressor(known).compress
        archive = warc.dictionary_frame(known) if known else b""
        archive += b"".join(compress(r) + warc.EMPTY_FRAME.encode() for r in [*records, b"", b"x" * 300_000])
        assert list(warc.read_frames(archive)) == [*records, b"", b"x" * 300_000]
        with pytest.raises(ValueError):
            list(warc.read_frames(archive[:-20]))


def test_damaged_records_are_refused():
    record = warc.Record("urn:page:1", "http://a.b/ c\r\nX: y", "1970-01-01T00:00:00Z", 3, warc.payload_digest(b"abc"), b"abc")
    data = warc.to_bytes(record)
    assert warc.from_bytes(data).payload == b"abc"
    # Damage made up for the test.
    for damaged in (data[:-1], data + b"x", data.replace(b"abc\r\n", b"abd\r\n"), data.replace(b"WARC/1.1", b"WARC"),
                    data.replace(b"WARC-Date", b"Date"), data.replace(b"response\r\nWARC-R", b"revisit\r\nWARC-R")):
        with pytest.raises(ValueError):
            warc.from_bytes(damaged)


def test_round_trip(spark, tmp_path):
    texts = ["same", None, "", "é\r\n\r\n<b>", "same", "long " * 100_000, "same", "", "P*M\x18\x00\x00\x00\x00"]
    texts += [f"<html>page {i}</html>" for i in range(300)]
    rows = [(i, None if i % 5 == 0 else f"http://x.y/{i} é", t, "clash") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    write_archives(pages, f"{tmp_path}/a")
    got = {r["record_id"]: r for r in read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        r, payload = got[f"urn:page:{i}"], text.encode()
        first = next(k for k, t in enumerate(texts) if (t or "") == text)
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == i else ("revisit", f"urn:page:{first}"))
        assert (bytes(r["payload"]) if first == i else r["payload"]) == (payload if first == i else None)


def test_small_payloads_and_empty_tables(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/b", revisit_from_bytes=3)
    assert sorted(r["record_id"][-1] for r in read_archives(spark, f"{tmp_path}/b").where("record_type = 'revisit'").collect()) == ["4"]
    write_archives(pages.limit(0), f"{tmp_path}/c")
    assert read_archives(spark, f"{tmp_path}/c").count() == 0
