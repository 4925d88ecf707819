"""Dense, ordered ids without moving all rows to one partition.

A global ``row_number()`` with no partitioning puts every row in one task. Here
rows are range-partitioned on the ordering key (Spark samples the key to balance
the ranges), sorted within each partition and numbered locally; the per-partition
row counts (one row per partition, so their size is bounded by the partition
count) give each partition its offset. The numbered rows are checkpointed first,
so the counts and the local numbers come from the same materialised layout
even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from airwaves.session import checkpoint

#: Rows of one range or group of keys that a task sorts or compares at once; more rows make more tasks, not larger ones.
TASK_ROWS = 250_000
_LOCAL_BITS = 33  # monotonically_increasing_id: partition index above bit 33, row number below


def tasks_for(rows: int) -> int:
    """How many partitions ``rows`` rows need, so that none outgrows the memory of a task."""
    return max(1, -(-rows // TASK_ROWS))


def _in_ranges(df: DataFrame, order_by: list[str | Column], partitions: int | None) -> DataFrame:
    """``df`` stored in ranges of ``order_by``, with the range (``_part``) and the place in it (``_place``, from 0)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    stored = checkpoint(ordered.withColumn("_rowpos", F.monotonically_increasing_id()))
    place = F.col("_rowpos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return stored.withColumns({"_part": F.shiftright("_rowpos", _LOCAL_BITS), "_place": place}).drop("_rowpos")


def _before_range(ranged: DataFrame, value: Column) -> DataFrame:
    """Per range, the sum of ``value`` over all earlier ranges: one row per partition, so small enough to broadcast."""
    sums = ranged.groupBy("_part").agg(F.sum(value).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(sums.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))


def assign_ids(
    df: DataFrame,
    order_by: list[str | Column],
    start: int = 0,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1, 2, 3, ... in ``order_by`` order.

    Ids are unique and dense whatever the partitioning. With ties in ``order_by``
    the order among tied rows is arbitrary but fixed once assigned. Spark evaluates
    ``df`` twice, first to sample the ranges: store it first if it is costly or
    has side effects. ``partitions`` is the number of ranges; where ``df`` grows with the log, take it from :func:`tasks_for`.
    """
    ranged = _in_ranges(df, order_by, partitions)
    numbered = ranged.join(_before_range(ranged, F.lit(1)), "_part").withColumn(
        id_col, (F.lit(int(start)) + F.col("_off") + F.col("_place") + F.lit(1)).cast("long")
    )
    return numbered.drop("_part", "_place", "_off")


def running_totals(df: DataFrame, order_by: list[str | Column], value: str, total_col: str = "before") -> DataFrame:
    """Add ``total_col``: the sum of ``value`` over all rows that come earlier in ``order_by`` order."""
    ranged = _in_ranges(df, order_by, None)
    earlier = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(value).over(earlier), F.lit(0))
    return (
        ranged.withColumn("_within", within)
        .join(_before_range(ranged, F.col(value)), "_part")
        .withColumn(total_col, (F.col("_off") + F.col("_within")).cast("long"))
        .drop("_part", "_place", "_off", "_within")
    )
