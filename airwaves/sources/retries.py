"""Fetching pages until they are answered, with growing waits and a stored record of every attempt."""

from __future__ import annotations

import logging
import time
import uuid
from typing import Callable

from pyspark.sql import Column, DataFrame, functions as F, types as T

from airwaves.sources.commits import CommitLog
from airwaves.sources.pages import FETCHED, fetch_pages

logger = logging.getLogger(__name__)

ATTEMPTS = T.StructType([*FETCHED.fields, T.StructField("attempt", T.IntegerType())])

# Requests (station, url, attempt) and the highest page id so far -> one page row per request.
Fetch = Callable[[DataFrame, int], DataFrame]


def get_pages(requests: DataFrame, after: int) -> DataFrame:
    """One HTTP GET per request, one at a time to a host; pages are numbered after ``after``."""
    return fetch_pages(requests, after=after)


def is_answer(status: Column) -> Column:
    """Whether a status settles the matter. No response, 429 and server errors may pass; 404 will not."""
    return F.coalesce((status != 429) & ~status.between(500, 599), F.lit(False))


def fetch_with_retries(
    urls: DataFrame, path: str, fetch: Fetch = get_pages, most: int = 5, wait: float = 60.0, commits: int = 1
) -> DataFrame:
    """Fetch each distinct ``url`` (with its ``station``) until it is answered, at most ``most`` times.

    All URLs get their first attempt, then after ``wait`` seconds those without an answer their second, and so on, each
    wait twice as long as the one before. Attempts are stored under ``path`` in ``commits`` parts a round. A run started
    again with the same ``path`` goes on after them; only the part that was under way is fetched again.

    Returns per URL the number of ``attempts``, whether the last was ``answered``, and its ``page_id`` and ``status``.
    """
    log = CommitLog(urls.sparkSession, f"{path.rstrip('/')}/_commits")
    wanted = urls.groupBy("url").agg(F.min("station").alias("station"))
    for attempt in range(1, most + 1):
        waited = attempt == 1
        for part in range(commits):
            due = _report(wanted, read_attempts(log)).where((F.col("attempts") == attempt - 1) & ~F.col("answered"))
            mine = due.where(F.pmod(F.xxhash64("url"), F.lit(commits)) == part)
            requests = mine.join(wanted, "url").select("station", "url", F.lit(attempt).alias("attempt"))
            if requests.isEmpty():
                continue
            if not waited:
                time.sleep(wait * 2 ** (attempt - 2))
                waited = True
            _store(fetch(requests, _highest(log)).withColumn("attempt", F.lit(attempt)), path, log)
    return _report(wanted, read_attempts(log))


def read_attempts(log: CommitLog) -> DataFrame:
    """Every stored attempt with its page or error."""
    paths = [row["path"] for row in log.rows()]
    return log.spark.read.schema(ATTEMPTS).parquet(*paths) if paths else log.spark.createDataFrame([], ATTEMPTS)


def _report(wanted: DataFrame, attempts: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("page_id", "status"), "attempt").alias("_last")
    made = attempts.groupBy("url").agg(F.max("attempt").alias("attempts"), last)
    return wanted.join(made, "url", "left").select(
        "url",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        is_answer(F.col("_last.status")).alias("answered"),
        "_last.page_id",
        "_last.status",
    )


def _highest(log: CommitLog) -> int:
    return read_attempts(log).agg(F.max("page_id")).first()[0] or 0


def _store(pages: DataFrame, path: str, log: CommitLog) -> None:
    """Write the pages of one part, then commit them; without the commit they do not count."""
    folder = f"{path.rstrip('/')}/attempts/{uuid.uuid4().hex}"
    pages.select(ATTEMPTS.names).write.parquet(folder)
    log.commit({"kind": "attempts", "path": folder})
    logger.info("Stored attempts in %s", folder)
