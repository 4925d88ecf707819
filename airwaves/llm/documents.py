"""Running a Python function over every document text, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from airwaves.session import ship_package


def map_texts(
    docs: DataFrame,
    results: list[StructField],
    work: Callable[[list], list[pa.Array]],
    as_bytes: bool = False,
) -> DataFrame:
    """``doc_id`` and the columns in ``results``, one row per row of ``docs``.

    ``work`` gets the texts of one batch (null texts as empty ones; UTF-8 bytes
    with ``as_bytes``) and returns one Arrow array per result column. Only
    ``doc_id`` and ``text`` are read, so other columns may have any name.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (text.cast("binary") if as_bytes else text).alias("text"))
    schema = StructType([docs.schema["doc_id"], *results])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *work(batch.column(1).to_pylist())], names)

    return rows.mapInArrow(run, schema)
