"""The load job: play log to staging to a new version of the artist, song and play tables.

Parquet has no UPDATE, DELETE or MERGE, and a table cannot be overwritten while
it is being read. So every load writes complete new artist, song and play tables
into a fresh folder beside the previous version and then appends one commit row
naming them; readers always take the newest committed version. A load that
stops before its commit leaves the previous version readable and unchanged, and
a restart simply loads again into another fresh folder. Loads may run at the same time: one that
finds a newer version when it commits merges its staged rows again, into that one.

The play table is laid out by scan day: a version lists one or more folders per day, and what
concerns some days only reads the folders of these days.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from airwaves import schemas
from airwaves.operators import warehouse as wh
from airwaves.operators.ids import tasks_for
from airwaves.operators.staging import good_rows, type_staging
from airwaves.session import checkpoint
from airwaves.sources.commits import CommitLog, Overtaken
from airwaves.sources.playlog import decode_log

logger = logging.getLogger(__name__)

NO_DAY = "none"  # the day of plays without a scan time


def scan_day(scantime: str) -> Column:
    """The day under which a play is stored, as text."""
    return F.coalesce(F.to_date(scantime).cast("string"), F.lit(NO_DAY))


def day_of(folder: str) -> str | None:
    """The scan day of a play folder's rows, or None where it may hold any day."""
    name = folder.rstrip("/").rpartition("/")[2]
    return name.removeprefix("scan_day=") if name.startswith("scan_day=") else None


class LoadRejected(RuntimeError):
    """Raised in fail mode when the staged log holds rows a load cannot convert."""


@dataclass
class LoadReport:
    staged: int
    rejected: int
    artists_added: int
    songs_added: int
    plays_added: int
    artist_ids_filled: int
    duplicates_removed: int
    play_rows: int
    version: int | None = None
    staging_rows_cleared: int = 0

    def counts(self) -> tuple[int, ...]:
        return (
            self.staged, self.rejected, self.artists_added, self.songs_added,
            self.plays_added, self.artist_ids_filled, self.duplicates_removed, self.play_rows,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([self.counts()], schemas.LOAD_COUNTS)


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


class WarehouseStore:
    """Versioned warehouse under ``root``: staging, quarantine and the three tables.

    ``base`` holds the tables to start from (``artist``, ``song``, ``play``) while no
    version has been committed yet, e.g. tables produced by earlier loads elsewhere;
    without it a store starts empty. Loads that run at the same time take an object each.
    """

    def __init__(
        self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None, new: bool = False
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.commits = CommitLog(spark, f"{self.root}/_commits", new=new)
        self.made: set[str] = set()  # folders that this object has written
        self.staged_high = 0  # the highest seq that it has staged

    # -- reading -----------------------------------------------------------
    def versions(self) -> list[dict]:
        """The commit rows of the versions that upkeep has kept, newest first.

        A version may be committed again when its files are merged; its last row counts.
        """
        rows = sorted(self.commits.rows(), key=lambda r: r["number"])
        oldest = max((r["version"] for r in rows if r["kind"] == "upkeep"), default=0)
        found = {r["version"]: r for r in rows if r["kind"] == "warehouse" and r["version"] >= oldest}
        return [found[v] for v in sorted(found, reverse=True)]

    def newest(self) -> dict | None:
        return next(iter(self.versions()), None)

    def newest_commit(self) -> int:
        """The number of the last commit of tables, 0 before the first."""
        return max((r["number"] for r in self.commits.rows() if r["kind"] == "warehouse"), default=0)

    def version(self) -> int | None:
        newest = self.newest()
        return None if newest is None else int(newest["version"])

    def listed_folders(self, row: dict) -> list[str]:
        """The folders of a version's play table, from the list beside its tables."""
        return [r["value"] for r in self.spark.read.text(row["play"]).collect()]

    def _read_plays(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schemas.PLAY).parquet(*folders) if folders else _empty(self.spark, schemas.PLAY)

    def plays_of_days(self, days: set[str]) -> DataFrame:
        """The newest plays, without folders that hold none of these scan days."""
        folders = self.play_folders()
        if folders is None:
            return self.tables()["play"].where(scan_day("scantime").isin(sorted(days)))
        return self._read_plays([f for f in folders if day_of(f) is None or day_of(f) in days])

    def play_rows(self) -> int:
        """How many plays the newest version has; loads record it, so that the next one need not count."""
        newest = self.newest()
        recorded = None if newest is None else newest.get("play_rows")
        return self.tables()["play"].count() if recorded is None else int(recorded)

    def tables_of(self, row: dict) -> dict[str, DataFrame]:
        """The artist, song and play tables of one version."""
        return {
            "artist": self.spark.read.parquet(row["artist"]),
            "song": self.spark.read.parquet(row["song"]),
            "play": self._read_plays(self.listed_folders(row)),
        }

    def tables(self) -> dict[str, DataFrame]:
        """The newest committed artist, song and play tables."""
        newest = self.newest()
        if newest is not None:
            return self.tables_of(newest)
        if self.base is not None:
            return {
                "artist": self.base["artist"].select(F.col("id").cast("long"), "name"),
                "song": self.base["song"].select(
                    "title", F.col("contentid").cast("int"), F.col("artistid").cast("long")
                ),
                "play": self.base["play"].select(
                    F.col("id").cast("long"),
                    F.col("scantime").cast("timestamp_ntz"),
                    "station",
                    F.col("contentid").cast("int"),
                    F.col("playtime").cast("timestamp_ntz"),
                ),
            }
        return {
            "artist": _empty(self.spark, schemas.ARTIST),
            "song": _empty(self.spark, schemas.SONG),
            "play": _empty(self.spark, schemas.PLAY),
        }

    def staging(self) -> DataFrame | None:
        latest = self.commits.latest(kind="staging")
        return None if latest is None else self.spark.read.parquet(latest["path"])

    def quarantine(self) -> DataFrame | None:
        latest = self.newest()
        if latest is None or not latest.get("quarantine"):
            return None
        return self.spark.read.parquet(latest["quarantine"])

    # -- writing -----------------------------------------------------------
    def replace_staging(self, decoded: DataFrame) -> tuple[int, int, str]:
        """Make ``decoded`` the staging table; returns (rows cleared, rows loaded, path).

        The commit row keeps the highest ``seq`` staged, which tells a stream where to go on.
        """
        previous = self.staging()
        cleared = 0 if previous is None else previous.count()
        path = f"{self.root}/staging/{uuid.uuid4().hex}"
        obs = Observation("staging")
        self.made.add(path)
        decoded.observe(obs, F.count(F.lit(1)).alias("rows"), F.max("seq").alias("high")).write.parquet(path)
        self.staged_high = max(self.staged_high, obs.get["high"] or 0)
        self.commits.commit({"kind": "staging", "path": path, "seq_high": obs.get["high"]})
        return cleared, int(obs.get["rows"]), path

    def new_version_folder(self) -> str:
        folder = f"{self.root}/tables/{uuid.uuid4().hex}"
        self.made.add(folder)
        return folder

    def write_plays(
        self, plays: DataFrame, folder: str, repeated: bool = False, rows: int | None = None, after: int | None = None
    ) -> tuple[list[str], int]:
        """Write plays below ``folder``, by scan day; returns the folders of the days, and the number of plays.

        With ``repeated`` plays may occur more than once, and the one with the lowest id is kept. ``rows`` is their
        number, where it is known. Plays kept with an id up to ``after`` are stored already, and not written again.
        """
        path = f"{folder}/play"
        if repeated:
            # A range of the key, which begins with the scan time, holds all copies of a play and only few days.
            ranges = plays.repartitionByRange(tasks_for(plays.count() if rows is None else rows), *wh.PLAY_KEY)
            once = wh.dedupe_plays(ranges)
            by_day = (once if after is None else once.where(F.col("id") > after)).withColumn("scan_day", scan_day("scantime"))
        else:
            # Rebalancing brings a day's rows together and splits days that are too large for one task.
            by_day = plays.withColumn("scan_day", scan_day("scantime")).hint("rebalance", "scan_day")
        obs = Observation("play")
        by_day.observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy("scan_day").parquet(path)
        return [f for f in sorted(subfolders(self.spark, path)) if day_of(f)], int(obs.get["rows"])

    def play_folders(self) -> list[str] | None:
        """The folders of the newest published play table, or None before the first publish.

        A published play table holds each (scan time, station, content id, play
        time) once, so later loads can add new plays beside these folders.
        """
        newest = self.newest()
        return None if newest is None else self.listed_folders(newest)

    def seq_high(self) -> int:
        """The highest ``seq`` that a published version has loaded, 0 before the first."""
        return max((r["seq_high"] or 0 for r in self.versions()), default=0)

    def play_id_high(self) -> int:
        """Highest play id ever assigned (ids removed as duplicates are not reused)."""
        latest = self.newest()
        return wh.max_id(self.tables()["play"]) if latest is None else int(latest["play_id_high"])

    def publish(
        self,
        folder: str,
        play_folders: list[str],
        play_id_high: int,
        quarantine: str | None = None,
        batch: int | None = None,
        after: int | None = None,
        play_rows: int | None = None,
    ) -> int:
        """Commit the artists and songs under ``folder`` and the plays in ``play_folders`` as the newest version; returns its number.

        Raises ``Overtaken`` if there is a version that the tables were not built on: one committed after
        number ``after``, by default after the newest that this object has seen.

        ``play_folders`` may name folders of the previous version. The
        list is a file of its own, so commit rows stay small however many loads there were.
        """
        version = (self.version() or 0) + 1
        self.commits.commit(
            {
                "kind": "warehouse",
                "version": version,
                "artist": f"{folder}/artist",
                "song": f"{folder}/song",
                "play": self.write_folder_list(folder, play_folders),
                "quarantine": quarantine or "",
                "play_id_high": int(play_id_high),
                "play_rows": play_rows,
                "batch": batch,
                "seq_high": max(self.seq_high(), self.staged_high),
            },
            after=self.newest_commit() if after is None else after,
        )
        return version

    def write_folder_list(self, folder: str, play_folders: list[str]) -> str:
        path = f"{folder}/play_folders"
        self.spark.createDataFrame([(f,) for f in play_folders], "value string").coalesce(1).write.text(path)
        return path


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """The folders directly below ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f"{folder}/{found.getPath().getName()}" for found in files.listStatus(path) if found.isDirectory()]


def publish_tables(store: WarehouseStore, tables: dict[str, DataFrame]) -> int:
    """Write ``tables`` (``artist``, ``song``, ``play``) as the newest version; returns its number.

    Repeated plays are removed, as every published version has each play once.
    """
    folder = store.new_version_folder()
    tables["artist"].write.parquet(f"{folder}/artist")
    tables["song"].write.parquet(f"{folder}/song")
    folders, rows = store.write_plays(tables["play"], folder, repeated=True)
    return store.publish(folder, folders, max(store.play_id_high(), wh.max_id(tables["play"])), play_rows=rows)


def publish_songs(store: WarehouseStore, song: DataFrame) -> int:
    """Write ``song`` as the song table of a new version, which shares the play files of the newest; returns its number."""
    newest, after, folder = store.newest(), store.newest_commit(), store.new_version_folder()
    store.tables()["artist"].write.parquet(f"{folder}/artist")
    song.write.parquet(f"{folder}/song")
    return store.publish(
        folder, store.play_folders(), store.play_id_high(), newest["quarantine"], after=after, play_rows=store.play_rows()
    )


def stage_play_log(
    log: DataFrame, store: WarehouseStore, year: int | Column = 2017
) -> tuple[int, int, DataFrame]:
    """Replace staging with the whole decoded log, one row per seq, corrupt records flagged.

    Staging keeps the seven texts unchanged and, beside them, the typed values,
    the rejection reason and, for rejected rows, the raw record - computed once
    here so that every load step reads typed columns instead of parsing again. Returns (rows cleared, rows
    loaded, staging as written); :func:`staging_text` gives the text view.
    """
    typed = type_staging(decode_log(log, keep=("record",)), year)
    # The raw text is only needed for rows the load rejects (the quarantine table).
    typed = typed.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))
    cleared, loaded, path = store.replace_staging(typed)
    return cleared, loaded, store.spark.read.parquet(path)


def staging_text(staging: DataFrame) -> DataFrame:
    """The text view of staging: seq, the seven texts as decoded, and the corrupt flag."""
    return staging.select(
        "seq", "scantime", "station", "playdate", "playtime", "tracktitle", "trackartist",
        F.col("contentid_text").alias("contentid"), "corrupt",
    )


def refresh_warehouse(
    log: DataFrame,
    store: WarehouseStore,
    year: int | Column = 2017,
    on_error: str = "quarantine",
    batch: int | None = None,
) -> LoadReport:
    """Stage the whole log and merge it into the store's newest tables as one new version.

    Steps, each seeing the previous ones: new artists, new songs, typed plays,
    artist backfill, then de-duplication of old plus new plays (lowest id per
    scan time, station, content id and play time). When the old play table was
    published by an earlier load (so already unique per key), only the new
    plays are written, after a comparison with the old plays of their scan days, and the new version reuses the old play files. ``on_error='fail'`` raises
    :class:`LoadRejected` before anything is published when a staged row cannot
    be converted; ``'quarantine'`` writes such rows to a rejects table and loads
    the rest. New play ids continue after the highest id ever assigned, like a
    database sequence. ``year`` dates the plays, also by an expression over the decoded columns and ``scan_ts``. ``batch`` tags the published version (stream micro-batches).
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    cleared, staged, typed = stage_play_log(log, store, year)
    rejects = typed.where(F.col("reason").isNotNull()).select("seq", "record", "reason")
    if on_error == "fail":
        if rejects.limit(1).count() > 0:
            raise LoadRejected("the staged log holds rows that cannot be converted")
        rejected, quarantine_path = 0, None
    else:
        quarantine_path = f"{store.new_version_folder()}/quarantine"
        obs = Observation("quarantine")
        rejects.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(quarantine_path)
        rejected = int(obs.get["rows"])
    while True:
        try:
            report = _merge(good_rows(typed), store, quarantine_path, batch)
            return replace(report, staged=staged, rejected=rejected, staging_rows_cleared=cleared)
        except Overtaken as newer:
            logger.info("Merging again: %s", newer)


def write_names(good: DataFrame, current: dict[str, DataFrame], folder: str) -> tuple[DataFrame, DataFrame, int]:
    """Write the artist and song tables that good rows lead to; the artists and songs added, and the artist ids filled."""
    artists = wh.new_artists(good, current["artist"])
    artist_all = current["artist"].unionByName(artists.select("id", "name"))
    songs = checkpoint(wh.new_songs(good, current["song"]))
    song_all = current["song"].unionByName(songs.select("title", "contentid", "artistid"))
    songs_final = wh.backfill_song_artists(song_all, good, artist_all)
    artist_all.write.parquet(f"{folder}/artist")
    obs = Observation("song")
    songs_final.observe(obs, F.sum(F.col("filled").cast("long")).alias("filled")).drop("filled").write.parquet(f"{folder}/song")
    return artists, songs, int(obs.get["filled"] or 0)


def _merge(good: DataFrame, store: WarehouseStore, quarantine_path: str | None, batch: int | None) -> LoadReport:
    """Merge good staged rows into the newest tables and publish them; the counts of these steps."""
    after = store.newest_commit()
    current = store.tables()
    play_start = store.play_id_high()
    folder = store.new_version_folder()

    artists, songs, filled = write_names(good, current, folder)
    plays, plays_added = wh.typed_plays(good, start=play_start).drop("seq"), good.count()
    old_plays, previous = store.play_rows(), store.play_folders()
    if previous is None:
        # Tables from elsewhere may repeat a key: de-duplicate old and new together.
        near, near_rows = current["play"], old_plays
    else:
        # A published play table is unique per key and its ids are all below the new
        # ones, so the result is the old table plus the new plays whose key it lacks,
        # one per key (lowest id). The key has the scan time, so only old plays of the
        # same days can be equal.
        days = {r["day"] for r in good.select(scan_day("scan_ts").alias("day")).distinct().collect()}
        near = store.plays_of_days(days)
        near_rows = near.count()
    written, rows = store.write_plays(
        near.unionByName(plays), folder, repeated=True, rows=near_rows + plays_added, after=None if previous is None else play_start
    )
    play_rows = rows if previous is None else old_plays + rows
    version = store.publish(
        folder, [*(previous or []), *written], play_start + plays_added, quarantine_path, batch, after, play_rows
    )
    return LoadReport(
        staged=0,
        rejected=0,
        artists_added=artists.count(),
        songs_added=songs.count(),
        plays_added=plays_added,
        artist_ids_filled=filled,
        duplicates_removed=old_plays + plays_added - play_rows,
        play_rows=play_rows,
        version=version,
    )
