"""A small commit log that several writers share: one JSON file per commit, numbered.

Writers put data in a fresh folder first and then add one commit row naming it.
A row's file is written under another name and then put in place whole, which succeeds only if
nobody has taken its number. So of two writers that build on the same state one comes first, and
the other learns of it. That takes a file system where a file can be put in place without replacing
another, such as HDFS or a shared folder; object stores that only copy are not enough.
No commit file is ever rewritten.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, types as T

# Every field a commit row may carry; a fixed schema spares a schema-inference pass.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("committed_at", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("play", T.StringType()),
        T.StructField("quarantine", T.StringType()),
        T.StructField("play_id_high", T.LongType()),
        T.StructField("play_rows", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("seq_high", T.LongType()),
        # The last page, in order of fetch time and id, whose records are in the log.
        T.StructField("page_time", T.LongType()),
        T.StructField("page_id", T.LongType()),
    ]
)


class Overtaken(RuntimeError):
    """Another writer has committed since the state that a commit was built on."""


class CommitLog:
    def __init__(self, spark: SparkSession, path: str, new: bool = False):
        """``new=True`` declares that ``path`` was just made up for this run and holds no
        commits yet, so the first read is skipped."""
        self.spark = spark
        self.path = path.rstrip("/")
        self._rows: list[dict] | None = [] if new else None

    def _files(self, name: str = ""):
        """The Hadoop file system of the log, and the path of ``name`` in it."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def entries(self) -> DataFrame | None:
        """All commit rows, or None before the first commit."""
        files, path = self._files()
        return self.spark.read.schema(COMMIT_SCHEMA).json(self.path) if files.exists(path) else None

    def rows(self) -> list[dict]:
        """The commit rows, read once and then kept, with what this object commits; see :meth:`refresh`.

        A commit log holds one small row per load or append, so it is read whole.
        """
        if self._rows is None:
            e = self.entries()
            self._rows = [] if e is None else [r.asDict() for r in e.collect()]
        return self._rows

    def refresh(self) -> None:
        """Read the rows again when they are next asked for, as other writers may have committed."""
        self._rows = None

    def next_number(self) -> int:
        numbers = [r["number"] for r in self.rows() if r.get("number") is not None]
        return max(numbers, default=0) + 1

    def commit(self, values: dict, after: int | None = None) -> int:
        """Add one commit row with ``values`` plus its number and time; returns the number.

        With ``after`` it raises :class:`Overtaken` if there is a row of the same kind with a higher number than that.
        Numbers have no gaps, so a free number proves that all rows before it are known.
        """
        while True:
            if after is not None and any(r["kind"] == values["kind"] and r["number"] > after for r in self.rows()):
                raise Overtaken(f"another {values['kind']} commit came after number {after}")
            row = {f.name: None for f in COMMIT_SCHEMA.fields} | values
            row |= {"number": self.next_number(), "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
            if self._put(row):
                self.rows().append(row)
                return row["number"]
            self.refresh()

    def _put(self, row: dict) -> bool:
        """Put the file of ``row`` in place; False if its number is taken."""
        files, written = self._files(f"_writing/{uuid.uuid4().hex}")
        out = files.create(written)
        out.write(bytearray(json.dumps(row).encode()))
        out.close()
        _, place = self._files(f"{row['number']:012d}.json")
        if files.getUri().getScheme() != "file":
            return not files.exists(place) and files.rename(written, place)
        # A rename would replace the file of another writer here; a link never does.
        try:
            os.link(written.toUri().getPath(), place.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            files.delete(written, False)

    def latest(self, **match) -> dict | None:
        """The highest-numbered commit row whose fields equal ``match``."""
        found = [r for r in self.rows() if all(r.get(k) == v for k, v in match.items())]
        return max(found, key=lambda r: r["number"]) if found else None
