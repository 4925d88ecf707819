"""How alike stations are by what they air, multiplied in blocks of stations instead of pairing the stations of every song."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from airwaves.operators.ids import assign_ids
from airwaves.session import ship_package, store

CELLS = 8_000_000  # numbers that a task holds in one matrix (64 MB)
PARTS = 32  # tasks that share the features of one block of stations


def _multiply(batches: Iterator[pa.RecordBatch], stations: int, width: int) -> Iterator[pa.RecordBatch]:
    """Sum the products of each block's ``width`` stations with all stations; rows come sorted by block."""
    block, total = None, None

    def found() -> pa.RecordBatch:
        one, other = np.nonzero(total)
        columns = [one + block * width + 1, other + 1, total[one, other]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["one", "other", "_s"])

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for now in np.unique(blocks):
            if now != block:
                if block is not None:
                    yield found()
                block, total = now, np.zeros((min(width, stations - now * width), stations))
            rows = batch.filter(pa.array(blocks == now))
            for start in range(0, rows.num_rows, width):
                ids, weights = (rows.column(c).slice(start, width) for c in ("ids", "weights"))
                matrix = np.zeros((len(ids), stations))
                matrix[ids.value_parent_indices().to_numpy(), ids.flatten().to_numpy() - 1] = weights.flatten().to_numpy()
                total += matrix[:, now * width : (now + 1) * width].T @ matrix
    if block is not None:
        yield found()


def station_likeness(counts: DataFrame, cells: int = CELLS) -> DataFrame:
    """Cosine similarity ``_s`` of each ``station`` to each ``_other`` that shares a feature with it, itself included.

    ``counts`` has each station's features (``_f``) once, and how often it airs them (``_n``). A feature's row lists
    the stations that air it, so it is no longer than the station list. A task multiplies many features at once and
    passes on sums only; its matrices have at most ``cells`` numbers, or one row of all stations.
    """
    ship_package(counts.sparkSession)
    counts = counts.where("station IS NOT NULL AND _f IS NOT NULL")
    norms = counts.groupBy("station").agg(F.sqrt(F.sum(F.pow("_n", F.lit(2)))).alias("_norm"))
    index = store(assign_ids(norms, ["station"]), "stations")
    stations = index.count()
    width = max(1, min(stations, cells // max(1, stations)))
    weights = counts.join(index, "station").select("_f", F.struct("id", (F.col("_n") / F.col("_norm")).alias("w")).alias("_at"))
    features = weights.groupBy("_f").agg(F.collect_list("_at").alias("_at"))
    blocks = F.array_distinct(F.transform("_at.id", lambda i: F.floor((i - 1) / width)))
    dealt = features.select(
        F.explode(blocks).alias("block"), F.col("_at.id").alias("ids"), F.col("_at.w").alias("weights"),
        F.pmod(F.xxhash64("_f"), F.lit(PARTS)).alias("part"),
    )
    sums = dealt.repartition("block", "part").sortWithinPartitions("block").mapInArrow(
        lambda batches: _multiply(batches, stations, width), "one long, other long, _s double"
    )
    names = index.select("id", "station")
    return (
        sums.groupBy("one", "other").agg(F.sum("_s").alias("_s"))
        .join(names.withColumnRenamed("id", "one"), "one")
        .join(names.select(F.col("id").alias("other"), F.col("station").alias("_other")), "other")
        .select("station", "_other", "_s")
    )
