"""The play log: an append-only table of JSON records, one per track per page scan.

Log rows are ``(seq, appended_at, record)``; ``record`` is a JSON object with the
string keys of :data:`airwaves.schemas.LOG_KEYS`. Rows sharing a ``seq`` are copies
of one record (a repeated write), and count once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F, types as T

from airwaves.schemas import LOG_KEYS, LOG_TABLE
from airwaves.session import store
from airwaves.sources.commits import CommitLog

#: From this many repeated numbers on, all rows are compared, as the list is too long to send to every task.
MANY_COPIES = 1_000_000

_OPENS = r"^\s*\{"
# Standard JSON only: the parser would otherwise take single quotes and numbers such as NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_broken"}
_FIELDS = T.StructType([T.StructField(k, T.StringType()) for k, _c in (*LOG_KEYS, ("_broken", ""))])


def _more_than_one(rec: Column) -> Column:
    """True when something follows the first JSON object of ``rec``.

    Mostly the first '}' is also the last character, and nothing can follow. Only
    otherwise is the text parsed again, as the one element of an array.
    """
    ends_first = F.instr(rec, "}") == F.char_length(F.rtrim(rec))
    elements = F.json_array_length(F.concat(F.lit("["), rec, F.lit("]")))
    return ~ends_first & (F.coalesce(elements, F.lit(0)) != 1)


def _is_broken(rec: Column, parsed: Column) -> Column:
    """True unless ``rec``, which gave ``parsed``, is one JSON object and nothing else."""
    return parsed.isNull() | parsed["_broken"].isNotNull() | ~rec.rlike(_OPENS) | _more_than_one(rec)


def is_corrupt(record: Column | str) -> Column:
    """True when the text is not a single JSON object (NULL, torn, an array, trailing text...)."""
    rec = F.col(record) if isinstance(record, str) else record
    return _is_broken(rec, F.from_json(rec, _FIELDS, _STRICT))


def missing_key(record: Column | str) -> Column:
    """True for a JSON object that lacks at least one of the seven keys (case-sensitive)."""
    rec = F.col(record) if isinstance(record, str) else record
    keys = F.json_object_keys(rec)
    wanted = F.array(*[F.lit(k) for k, _c in LOG_KEYS])
    return F.size(F.array_intersect(keys, wanted)) < len(LOG_KEYS)


def repeated_numbers(log: DataFrame) -> DataFrame:
    """The ``seq`` that more than one row has, each once.

    Rows are counted per block of 16 numbers first, beside a mask of the numbers seen. Only in a block with more
    rows than numbers does any repeat, so no task holds every single number of its part of the log.
    """
    seq = F.col("seq").cast("long")
    block, bit = F.shiftright(seq, 4), F.expr("shiftleft(1, CAST(seq & 15 AS INT))")
    numbers = F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(1))  # rows without a number are copies of one another
    blocks = log.groupBy(block.alias("block")).agg((F.count(F.lit(1)) > numbers).alias("repeats")).where("repeats")
    near = log.select("seq").join(store(blocks.select("block"), "blocks"), block.eqNullSafe(F.col("block")), "left_semi")
    return near.groupBy("seq").count().where("count > 1").select("seq")


def decode_log(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every distinct ``seq`` of the log into ``seq``, the seven text fields, ``corrupt``.

    Keys are matched case-sensitively; a missing key or JSON null gives ''. A
    corrupt record (not a single object in standard JSON) gives '' in every field, so it can
    never borrow values from another record. ``keep`` names extra log columns to
    carry along (``appended_at``, ``record``).

    Rows with equal ``seq`` are copies of one record. Few are, so the numbers that occur more than once are
    looked up first (``log`` should be a stored table); only their rows are compared, and all others stay in place.
    """
    repeated = store(repeated_numbers(log).withColumnRenamed("seq", "copied"), "copied")
    if repeated.count() > MANY_COPIES:
        return decode_records(log, keep).distinct()
    same = F.col("seq").eqNullSafe(F.col("copied"))
    single, copies = (log.join(F.broadcast(repeated), same, how) for how in ("left_anti", "left_semi"))
    return decode_records(single, keep).unionByName(decode_records(copies, keep).distinct())


def decode_records(recs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode log rows as they are, one output row per input row (no reduction by ``seq``).

    For work that repeated rows do not change, and for streams, where a bounded-state step removes them.
    """
    rec, parsed = F.col("record"), F.col("_parsed")
    flagged = recs.withColumn("_parsed", F.from_json(rec, _FIELDS, _STRICT)).withColumn("corrupt", _is_broken(rec, parsed))
    texts = [F.when(F.col("corrupt"), "").otherwise(F.coalesce(parsed[k], F.lit(""))).alias(c) for k, c in LOG_KEYS]
    return flagged.select("seq", *texts, "corrupt", *keep)


def encode_record(df: DataFrame) -> Column:
    """The seven text columns of ``df`` as the collector's JSON record text.

    Keys in the collector's order; '<', '>' and '&' are written as \\u003c, \\u003e
    and \\u0026, as the collector's JSON encoder does.
    """
    obj = F.to_json(F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(k) for k, c in LOG_KEYS]))
    obj = F.replace(obj, F.lit("<"), F.lit("\\u003c"))
    obj = F.replace(obj, F.lit(">"), F.lit("\\u003e"))
    return F.replace(obj, F.lit("&"), F.lit("\\u0026"))


class PlayLog:
    """An append-only play log stored as Parquet batches under ``path``.

    Every append writes one batch folder, then records it in the commit log; a
    batch becomes visible only once committed, so a failed append leaves nothing
    behind that readers can see. ``seed`` is an existing log table (the same
    columns) that this log continues.

    Batches also keep the ``page_id`` their records came from, and the commit row
    names the run and the last page it has appended, where a restarted run goes on.
    """

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None, new: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.seed = seed
        self.commits = CommitLog(spark, f"{self.path}/_commits", new=new)
        self._max_seq: int | None = None

    def appended(self, run: str | None = None) -> DataFrame:
        """Committed batches written through this log, or those of one run: seq, appended_at, record, page_id."""
        paths = [r["path"] for r in self.commits.rows() if r["kind"] == "append" and r["path"] and run in (None, r["run"])]
        if not paths:
            schema = T.StructType(list(LOG_TABLE.fields) + [T.StructField("page_id", T.LongType())])
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)

    def read(self) -> DataFrame:
        """The whole log: the seed table plus every committed batch."""
        own = self.appended().select("seq", "appended_at", "record")
        if self.seed is None:
            return own
        return self.seed.select("seq", "appended_at", "record").unionByName(own)

    def max_seq(self) -> int:
        """Highest seq in the log (scanned once, then kept up to date by :meth:`append`)."""
        if self._max_seq is None:
            row = self.read().agg(F.max("seq").alias("m")).first()
            self._max_seq = int(row["m"]) if row and row["m"] is not None else 0
        return self._max_seq

    def append(self, records: DataFrame, **marks) -> str:
        """Append ``records`` (seq, record, page_id) as one batch, stamped with the commit time.

        ``marks`` are further fields of the commit row, such as the ``run`` that appends.
        """
        batch = self._write(records)
        self.commits.commit({"kind": "append", "path": batch, **marks})
        return batch

    def append_parts(self, records: DataFrame, parts: dict[int, dict]) -> None:
        """Append ``records`` (seq, record, page_id, part) with one commit for each of ``parts``, in their order.

        All parts are written together, each into a folder of its own, and become visible one by one.
        ``parts`` gives the further fields of each part's commit row; a part without records has a row without a path.
        """
        batch = self._write(records, "part")
        written = self.spark.read.schema("seq long, part long").parquet(batch).select("part").distinct()
        filled = {r["part"] for r in written.collect()}
        for part, marks in parts.items():
            self.commits.commit({"kind": "append", "path": f"{batch}/part={part}" if part in filled else None, **marks})

    def _write(self, records: DataFrame, *parts: str) -> str:
        """Write ``records``, stamped with the time, into a fresh folder, below it by ``parts``; returns the folder."""
        batch = f"{self.path}/batches/{uuid.uuid4().hex}"
        obs = Observation("append")
        stamped = records.select(
            F.col("seq").cast("long"),
            F.current_timestamp().alias("appended_at"),
            F.col("record"),
            F.col("page_id").cast("long"),
            *parts,
        ).observe(obs, F.max("seq").alias("m"))
        if parts:
            stamped = stamped.repartition(*parts)
        stamped.write.partitionBy(*parts).parquet(batch)
        top = obs.get.get("m")
        if self._max_seq is not None and top is not None:
            self._max_seq = max(self._max_seq, int(top))
        return batch


def read_play_log(spark: SparkSession, path: str) -> DataFrame:
    """A stored log table (``seq``, ``appended_at``, ``record``) at ``path``, decoded:
    one row per seq with the seven text fields and the corrupt flag."""
    return decode_log(spark.read.parquet(path).select("seq", "appended_at", "record"))
