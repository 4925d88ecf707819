"""Fetching station pages, or reading saved ones, into a pages table.

Fetching has side effects (a re-run fetches again at another time), so pages are
written once and every later step reads the stored copy; a lazy plan that
fetched would fetch again on every action or task retry.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from airwaves.operators.ids import assign_ids
from airwaves.session import ship_package, store

FETCHED = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

Transport = Callable[[str], tuple]  # url -> (status or None, body or None, error or None)


def http_get(url: str, timeout: float = 30.0) -> tuple:
    """GET ``url`` (http, https or file). Returns (status, body, error); never raises."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as res:
            body = res.read().decode("utf-8", errors="replace")
            status = getattr(res, "status", None) or 200
            return int(status), body, None
    except urllib.error.HTTPError as e:
        try:
            body = e.read().decode("utf-8", errors="replace")
        except Exception:
            body = None
        return int(e.code), body, None
    except Exception as e:
        return None, None, f"{type(e).__name__}: {e}"


def fetch_pages(
    urls: DataFrame, fetch: Transport | None = None, parallelism: int | None = None, after: int = 0
) -> DataFrame:
    """One GET per distinct row of ``urls`` (``station``, ``url``), spread over ``parallelism`` tasks.

    All URLs of a host go to one task, so a host gets one request at a time.
    Records status, body and transport error per fetch and carries on after a
    failure. Pages are numbered from ``after`` + 1 by URL before anything is fetched,
    so the result needs no second pass. It is lazy: write it (see
    :func:`store_pages`) before use.
    """
    ship_package(urls.sparkSession)
    transport = fetch or http_get
    n = parallelism or urls.sparkSession.sparkContext.defaultParallelism
    numbered = assign_ids(urls.select("station", "url").distinct(), ["url", "station"], start=after, id_col="page_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for page_id, station, url in pdf.itertuples(index=False):
                at = dt.datetime.now(dt.timezone.utc)
                status, body, error = transport(url)
                rows.append((page_id, station, url, at, status, body, error))
            frame = pd.DataFrame(rows, columns=FETCHED.names)
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    host = F.coalesce(F.try_parse_url("url", F.lit("HOST")), "url")
    return numbered.select("page_id", "station", "url").repartition(n, host).mapInPandas(run, FETCHED)


def store_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write fetched pages once to ``path`` and read them back."""
    pages.select(*FETCHED.names).write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def read_saved_pages(spark: SparkSession, path: str, station: str = "test") -> DataFrame:
    """A folder of saved HTML pages, one page per file, in place of the network.

    ``url`` is the file's path and ``fetched_at`` its modification time, so a replay
    gives the same scan times. Status is 200; an empty file gives no row. Every file is
    opened once: the pages are stored together before they are numbered.
    """
    files = spark.read.text(path, wholetext=True)
    # Spark plans a task for some thirty small files; fewer tasks, each with many files, write fewer and larger parts.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    raw = files.coalesce(tasks).select(
        F.lit(station).alias("station"),
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).cast("int").alias("status"),
        F.col("value").alias("html"),
        F.lit(None).cast("string").alias("error"),
    )
    return assign_ids(store(raw, "saved"), ["fetched_at", "url"], id_col="page_id").select(*FETCHED.names)
