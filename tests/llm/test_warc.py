"""Web archives: a round trip, the format itself, and damaged files."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
from base64 import b32encode
from glob import glob

import pytest

from airwaves.llm import warc
from airwaves.llm.queries import archive_pages


def test_pages_come_back_with_revisits(spark, tmp_path):
    big = "".join(random.Random(1).choices("abcdefgh<>é", k=17_000_000))  # its gzip member does not end with a zero byte
    html = ["same", None, "same", "", "é\r\n\r\nx\0y", "same", big]
    rows = [(i, "http://a.example/\r\nInjected: yes", h, "x") for i, h in enumerate(html)]
    spark.createDataFrame(rows, "page_id long, url string, html string, hash string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: r for r in archive_pages(spark, str(tmp_path)).collect()}
    assert len(got) == len(html) and all(r["digests_hold"] for r in got.values())
    keeper = {0: 5, 2: 5, 1: 3}
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert got[i]["payload_bytes"] == len(data)
        assert got[i]["payload_digest"] == b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i]["refers_to"] == keeper.get(i)
        assert got[i]["record_type"] == ("revisit" if i in keeper else "response")


def test_archives_are_gzip_members_that_end_with_their_blocks(spark, tmp_path):
    pages = spark.createDataFrame([(f"urn:p:{i}", "u", b"p%d" % i, None) for i in range(9)], "id string, uri string, payload binary, refers_to string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/w", records_per_file=4)
    files = sorted(glob(f"{tmp_path}/w/part-*"))
    assert len(files) == 3
    for file in files:
        with open(file, "rb") as f:
            data = f.read()
        plain = gzip.decompress(data)
        assert plain.startswith(b"WARC/1.1\r\n") and plain.endswith(b"\r\n\r\n")
        offsets = [r["offset"] for r in warc.read_records(data)]
        assert [next(warc.read_records(data[o:]))["offset"] for o in offsets] == [0] * len(offsets)
    assert {r["payload"].decode() for r in warc.read_archives(spark, f"{tmp_path}/w").collect()} == {f"p{i}" for i in range(9)}


def test_damage_is_noticed():
    record = warc.record_bytes("urn:a", "u", os.urandom(200_000))
    assert [r["digests_hold"] for r in warc.read_records(record + record)] == [True, True]
    with pytest.raises(ValueError, match="shorter|cut off"):
        list(warc.read_records(record[: len(record) // 2]))
    plain = gzip.decompress(warc.record_bytes("urn:a", "u", b"payload"))
    changed = gzip.compress(plain.replace(b"\r\n\r\npayload", b"\r\n\r\npaYload"))  # deliberately corrupted
    assert not next(warc.read_records(changed))["digests_hold"]


def test_odd_rows(spark, tmp_path):
    schema = "page_id long, url string, html string"
    rows = [(None, None, None), (1, None, "a"), (1, None, "a"), (0, "u", "a")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/a/pages.parquet")
    got = sorted(((r["page_id"], r["record_type"], r["refers_to"]) for r in archive_pages(spark, f"{tmp_path}/a").collect()), key=str)
    assert got == [(0, "revisit", 1), (1, "response", None), (1, "response", None), (None, "response", None)]
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/b/pages.parquet")
    assert archive_pages(spark, f"{tmp_path}/b").count() == 0
