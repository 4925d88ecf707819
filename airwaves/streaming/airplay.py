"""Structured Streaming over the play log and the fetched pages.

The log arrives as a stream of ``(seq, appended_at, record)`` rows in seq order;
a repeated row of a seq may arrive again. Every stateful step keeps its state
bounded by an event-time allowance (the watermark) and drops it once the
allowance has passed:

* :func:`first_airings` - each airing once, at its first good record;
* :func:`new_song_alerts` - each content id without a song row once;
* :func:`hourly_airplay` - airings and scans per station and hour of play time;
* :func:`ingest_lag_windows` - records and late records per ten minutes of append time;
* :func:`load_log_stream` - every micro-batch merged into the warehouse as one new version;
* :func:`collect_page_stream` - every micro-batch of pages appended to the log in one commit.

The per-key logic of the first two is a small pandas function run by
``applyInPandasWithState``; windows and de-duplication of repeated rows are
Spark's own streaming operators.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airwaves.functions.convert import scan_zone_offset_minutes
from airwaves.operators.staging import good_rows, type_staging
from airwaves.schemas import LOG_TABLE
from airwaves.session import ship_package
from airwaves.sources.playlog import decode_records

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """A folder of log files (seq, appended_at, record) as a stream, oldest files first."""
    return (
        spark.readStream.schema(LOG_TABLE)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def as_instant(ntz) -> "F.Column":
    """A wall-clock ``TIMESTAMP_NTZ`` as the ``TIMESTAMP`` instant with the same UTC reading,
    for watermarks and windows (independent of the session time zone)."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ntz)
    return F.timestamp_micros(micros)


def good_stream(log_stream: DataFrame, year: int = 2017) -> DataFrame:
    """Good typed rows of a log stream, with ``event`` = play time as an instant."""
    typed = type_staging(decode_records(log_stream, keep=("appended_at",)), year)
    return good_rows(typed).withColumn("event", as_instant(F.col("play_ts")))


# -- each airing once --------------------------------------------------------------------

_FIRST_OUT = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("contentid", T.IntegerType()),
        T.StructField("playtime", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
        T.StructField("tracktitle", T.StringType()),
        T.StructField("trackartist", T.StringType()),
    ]
)
_SEEN = T.StructType([T.StructField("seen", T.BooleanType())])
# Airings already emitted: the stations among them, and one 64-bit number for each airing.
_DAY_KEYS = T.StructType([T.StructField("stations", T.ArrayType(T.StringType())), T.StructField("airings", T.BinaryType())])
_DAY_MS = 86_400_000
_DAY_SHARES = 32


def _airing_numbers(stations: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
    """One number for each airing of a day: the place of its station in ``stations``, its content id and its minute."""
    minute = rows["play_ts"].to_numpy().astype("datetime64[m]").astype("int64") % 1440
    contentid = rows["contentid"].to_numpy().astype("int64") + (1 << 31)
    return (stations << 43) | (contentid << 11) | minute


def _first_of_day(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """State per play date and share of its airings: those already emitted."""
    if state.hasTimedOut:
        state.remove()
        return
    names, seen = state.get if state.exists else ([], b"")
    seen = np.frombuffer(seen, "int64")
    rows = pd.concat(list(batches)).sort_values("seq")
    # Stations keep their places, as those of the state come first.
    places, names = pd.factorize(np.concatenate([np.array(names, object), rows["station"].to_numpy(object)]))
    found, at = np.unique(_airing_numbers(places[-len(rows):], rows), return_index=True)
    fresh = ~np.isin(found, seen)
    if fresh.any():
        first = rows.iloc[at[fresh]]
        yield first[["station", "contentid", "play_ts", "seq", "tracktitle", "trackartist"]].rename(columns={"play_ts": "playtime"})
    state.update((names.tolist(), np.concatenate([seen, found[fresh]]).tobytes()))
    day_end = (key[0] - dt.date(1970, 1, 1)).days * _DAY_MS + _DAY_MS
    state.setTimeoutTimestamp(max(day_end, state.getCurrentWatermarkMs() + 1))


def first_airings(log_stream: DataFrame, lateness: str = "8 days", year: int = 2017) -> DataFrame:
    """Each airing (station, content id, play time) once, at its first good record.

    The stream arrives in seq order, so the first micro-batch that holds an airing
    holds its smallest seq. State is kept per play date, in shares that airings of all stations fall into
    evenly: the airings already emitted, dropped once the watermark passes the day's end;
    each call handles a whole share with numpy. Append mode: every row is
    final when emitted.
    """
    ship_package(log_stream.sparkSession)
    good = good_stream(log_stream, year).withWatermark("event", lateness)
    share = F.pmod(F.hash("station", "contentid"), F.lit(_DAY_SHARES))
    rows = good.select(
        F.to_date("play_ts").alias("_day"), share.alias("_share"),
        "station", "contentid", "play_ts", "seq", "tracktitle", "trackartist", "event",
    )
    return rows.groupBy("_day", "_share").applyInPandasWithState(
        _first_of_day, _FIRST_OUT, _DAY_KEYS, "append", GroupStateTimeout.EventTimeTimeout
    )


# -- new song alerts ---------------------------------------------------------------------

_ALERT_OUT = T.StructType(
    [
        T.StructField("contentid", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("tracktitle", T.StringType()),
        T.StructField("trackartist", T.StringType()),
    ]
)


def _alert_once(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        return
    # Only the earliest record so far is held, however many a popular new song has.
    first = min((pdf.loc[pdf["seq"].idxmin()] for pdf in batches if len(pdf)), key=lambda r: r["seq"])
    state.update((True,))
    yield pd.DataFrame(
        [[first["contentid"], first["seq"], first["station"], first["tracktitle"], first["trackartist"]]],
        columns=_ALERT_OUT.names,
    )


def new_song_alerts(log_stream: DataFrame, song: DataFrame, year: int = 2017) -> DataFrame:
    """One alert per content id with no song row, at its first good record (smallest seq).

    A stream-static anti-join against the song table, then one flag of state per
    alerted id, so later records of the id raise nothing.
    """
    ship_package(log_stream.sparkSession)
    known = song.select("contentid").where(F.col("contentid").isNotNull()).distinct()
    fresh = good_stream(log_stream, year).join(known, "contentid", "left_anti")
    rows = fresh.select("contentid", "seq", "station", "tracktitle", "trackartist")
    return rows.groupBy("contentid").applyInPandasWithState(
        _alert_once, _ALERT_OUT, _SEEN, "append", GroupStateTimeout.NoTimeout
    )


# -- hourly airplay -------------------------------------------------------------------------

def hourly_airplay(log_stream: DataFrame, closings: DataFrame | None = None, lateness: str = "8 days", year: int = 2017) -> DataFrame:
    """Per station and one-hour window of play time: distinct airings and distinct scans.

    Append mode: a window comes out once, when the watermark (largest play time minus ``lateness``) has
    passed its end, and its state goes then. Until then it keeps its airings and scans as sets, so repeated records
    and rescans change nothing. The last windows of a finite stream never get there; a row in ``closings``
    (see :func:`read_closings`) closes them.
    """
    rows = good_stream(log_stream, year).select("event", "station", "contentid", "play_ts", "scan_ts")
    if closings is not None:
        rows = rows.unionByName(closings.select("event"), allowMissingColumns=True)
    counted = (
        rows.withWatermark("event", lateness)
        .groupBy("station", F.window("event", "1 hour").alias("w"))
        .agg(F.collect_set(F.struct("contentid", "play_ts")).alias("airings"), F.collect_set("scan_ts").alias("scans"))
    )
    # Closing rows have no scan. A condition on the station would remove them before they move the watermark.
    return counted.where(F.size("scans") > 0).select(
        "station",
        F.timestamp_add("SECOND", F.unix_seconds("w.start"), F.expr(_EPOCH_NTZ)).alias("window_start"),
        F.size("airings").cast("long").alias("airings"),
        F.size("scans").cast("long").alias("scans"),
    )


_CLOSING = T.StructType([T.StructField("event", T.TimestampType())])


def read_closings(spark: SparkSession, path: str) -> DataFrame:
    """The folder ``path`` as a stream of closing rows; it is made if :func:`close_windows` has not been there yet."""
    spark.createDataFrame([], _CLOSING).write.mode("append").parquet(path)
    return spark.readStream.schema(_CLOSING).parquet(path)


def close_windows(spark: SparkSession, path: str) -> None:
    """Announce the end of a stream: once its query has read this row, no window stays open, and later rows are too late."""
    spark.sql("SELECT TIMESTAMP'9999-12-01 00:00:00Z' AS event").write.mode("append").parquet(path)


# -- ingest lag --------------------------------------------------------------------------

def ingest_lag_windows(log_stream: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Per ten-minute window of append time (UTC epoch aligned): records (distinct seq,
    corrupt included), records whose lag is known, late records (over an hour) and the
    largest lag in seconds.

    Repeated rows of a seq share its append time, so they are dropped within the
    watermark; the windowed aggregate then keeps state only for open windows.
    Update mode.
    """
    from airwaves.functions.convert import parse_scan_time

    decoded = decode_records(log_stream, keep=("appended_at",))
    once = decoded.withWatermark("appended_at", lateness).dropDuplicatesWithinWatermark(["seq"])
    wall = parse_scan_time("scantime")
    offset = scan_zone_offset_minutes("scantime")
    scan_epoch = F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), wall) - offset * 60
    lag = F.when(~F.col("corrupt"), F.unix_seconds("appended_at") - scan_epoch)
    with_lag = once.withColumn("lag_s", lag.cast("long"))
    return (
        with_lag.groupBy(F.window("appended_at", "10 minutes").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("lag_s").alias("parsed"),
            F.sum(F.when(F.col("lag_s") > 3600, 1).otherwise(0)).cast("long").alias("late"),
            F.max("lag_s").alias("max_lag_s"),
        )
        .select(F.col("w.start").alias("window_start"), "records", "parsed", "late", "max_lag_s")
    )


# -- sinks -----------------------------------------------------------------------------------

def write_changes(stream: DataFrame, output: str, checkpoint: str, mode: str = "append"):
    """Run ``stream`` over everything available now, appending each micro-batch's rows,
    tagged with the batch id, to the Parquet folder ``output``. Returns the finished query.

    Re-running a batch after a failure rewrites only that batch's folder, so
    the folder holds every batch exactly once.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_rows(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The last emitted row per key from a folder written by :func:`write_changes`."""
    changes = spark.read.parquet(output)
    cols = [c for c in changes.columns if c not in ("_batch", "batch")]
    rest = [c for c in cols if c not in keys]
    best = changes.groupBy(*keys).agg(F.max(F.struct(F.col("batch").alias("_b"), *rest)).alias("_x"))
    return best.select(*keys, *[F.col(f"_x.{c}").alias(c) for c in rest]).select(*cols)


def load_log_stream(log_stream: DataFrame, store, checkpoint: str, year: int = 2017):
    """Merge every micro-batch of new log records into ``store`` as one new version.

    Each batch runs the whole load (quarantine, artists, songs, plays, backfill,
    de-duplication). A batch already published (its id is in the store's commit
    log) is skipped on replay. The log arrives in ``seq`` order, so a row at or below the
    highest ``seq`` loaded is a repeated one and is passed over: plays and their ids
    are those of one load of the whole log.
    """
    from airwaves.plans.load import refresh_warehouse

    def sink(batch: DataFrame, batch_id: int) -> None:
        if store.commits.latest(kind="warehouse", batch=batch_id) is not None:
            return
        fresh = batch.where(F.col("seq") > store.seq_high())
        refresh_warehouse(fresh, store, year=year, on_error="quarantine", batch=batch_id)

    query = (
        log_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def collect_page_stream(page_stream: DataFrame, log, checkpoint: str, zone: str = "America/Chicago"):
    """Append the tracks of every micro-batch of fetched pages to ``log`` in one commit.

    The commit names the stream (by its checkpoint) and the batch, so a replayed batch appends
    nothing twice; seq numbers continue after the log's highest in (fetched_at, page_id, pos) order.
    """
    from airwaves.plans.collect import append_pages

    def sink(batch: DataFrame, batch_id: int) -> None:
        if log.commits.latest(kind="append", run=checkpoint, batch=batch_id) is None:
            append_pages(batch, log, zone, run=checkpoint, batch=batch_id)

    query = (
        page_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
