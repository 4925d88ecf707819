"""Fetching until answered, with made-up responses in place of the network."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airwaves import queries
from airwaves.session import work_dir
from airwaves.sources import retries
from airwaves.sources.pages import FETCHED
from airwaves.sources.retries import fetch_with_retries


def expected(spark, d, most=5):
    """The attempts that each listed URL takes, page by page."""
    rows = {}
    for p in sorted(spark.read.parquet(f"{d}/fetched_pages.parquet").collect(), key=lambda p: (p.fetched_at, p.page_id)):
        rows.setdefault(p.url, []).append((p.page_id, p.status))
    want = []
    for url in {r.url for r in queries.build_station_urls(spark, d).collect()}:
        for n in range(1, most + 1):
            page_id, status = (rows.get(url, []) + [(None, None)] * most)[n - 1]
            answered = status is not None and status != 429 and not 500 <= status <= 599
            if answered or n == most:
                want.append((url, n, answered, page_id, status))
                break
    return want


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_url_is_fetched_until_answered(spark, folder, request):
    d = request.getfixturevalue(folder)
    got = [tuple(r) for r in queries.fetch_with_retries(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(expected(spark, d), key=repr)


def test_a_stopped_run_goes_on_and_waits_grow(spark, monkeypatch):
    answers = {"http://a/": [200], "http://b/": [503, None, 404], "http://c/": [500] * 9}
    asked, waits = [], []
    monkeypatch.setattr(retries, "time", SimpleNamespace(sleep=waits.append))

    def fetch(requests, after):
        rows = [(r.url, r.attempt, r.station) for r in requests.collect()]
        if len(asked) == 3:
            asked.append(None)
            raise ConnectionError("stopped")
        asked.extend((url, n) for url, n, _ in rows)
        pages = [(after + i, s, url, None, answers[url][n - 1], None, None) for i, (url, n, s) in enumerate(rows, 1)]
        return spark.createDataFrame(pages, FETCHED)

    urls = spark.createDataFrame([("k", u) for u in answers] * 2, "station string, url string")
    path = work_dir(spark, "test-retries")
    with pytest.raises(ConnectionError):
        fetch_with_retries(urls, path, fetch, most=4, wait=10)
    got = fetch_with_retries(urls, path, fetch, most=4, wait=10).drop("page_id")
    assert sorted(map(tuple, got.collect())) == [("http://a/", 1, True, 200), ("http://b/", 3, True, 404), ("http://c/", 4, False, 500)]
    asked.remove(None)
    assert len(asked) == len(set(asked)) == 1 + 3 + 4
    assert waits == [10, 10, 20, 40]
    assert fetch_with_retries(urls, path, fetch, most=4).where(F.col("attempts") > 0).count() == 3 and len(asked) == 8
