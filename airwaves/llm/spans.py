"""Spans found in texts: their type, and how they are written as one line of text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

#: Start and end are code points, the end exclusive.
SPAN = StructType(
    [
        StructField("kind", StringType()),
        StructField("start", IntegerType()),
        StructField("end", IntegerType()),
        StructField("score", DoubleType()),
    ]
)
SPANS = ArrayType(SPAN)
ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)


def to_arrow(found: list[list[tuple[str, int, int, float]]]) -> pa.Array:
    """One list of (kind, start, end, score) per text as an Arrow array."""
    return pa.array([[dict(zip(SPAN.names, s)) for s in spans] for spans in found], ARROW_SPANS)


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, (kind,))).cast("long")


def as_text(spans: Column) -> Column:
    """``kind:start:end``, comma-joined in the order of the array; empty without spans."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )
