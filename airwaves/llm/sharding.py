"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: there is no
ring table to keep, and with one more shard the only rows that move are those
that the new shard takes (Lamping and Veach, "A Fast, Minimal Memory, Consistent
Hash Algorithm"). Shards hold near equal row counts, whatever the keys are.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F

from airwaves.session import checkpoint

#: The generator of the published algorithm: state * MULTIPLIER + 1, modulo 2**64.
MULTIPLIER = 2862933555777941757


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``; null keys share one shard.

    The key is hashed first, so keys of any type work. The generator runs on
    decimals, since its products go beyond 64 bits.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    whole = F.lit(Decimal(2**64))
    unsigned = F.pmod(F.xxhash64(key).cast("decimal(20,0)"), whole)

    def step(at: Column, _: Column) -> Column:
        state = F.pmod(at["state"] * F.lit(Decimal(MULTIPLIER)) + F.lit(Decimal(1)), whole).cast("decimal(20,0)")
        draw = F.floor(state / F.lit(Decimal(2**33))).cast("double") + F.lit(1.0)
        jump = F.floor((at["next"] + F.lit(1)).cast("double") * F.lit(float(2**31)) / draw).cast("long")
        moved = F.struct(state.alias("state"), at["next"].alias("shard"), jump.alias("next"))
        return F.when(at["next"] < F.lit(shards), moved).otherwise(at)

    # Every jump lands on a higher shard, so as many steps as there are shards always suffice.
    start = F.struct(
        unsigned.cast("decimal(20,0)").alias("state"), F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next")
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda at: at["shard"].cast("int"))


def with_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``rows`` with an int column ``shard`` (one of that name is replaced); no shuffle."""
    return rows.withColumn("shard", jump_shard(F.col(key), shards))


def number_in_shard(rows: DataFrame, key: str = "doc_id", groups: int = 1024) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each ``shard``, without gaps.

    ``rows`` should be narrow (leave long texts out): they are written to the
    checkpoint folder and then shuffled once. A shard may hold any number of rows,
    so each is numbered in ``groups`` parts by key hash, and each part starts where
    the parts before it end. Equal rows get slots of their own.
    """
    named = rows.select(F.struct("*").alias("row"), "shard", F.col(key).alias("key"))
    part = F.pmod(F.xxhash64("key", "row"), F.lit(groups))
    parted = checkpoint(named.select("row", "shard", "key", part.alias("part")))
    sizes = parted.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key"))
    return (
        parted.withColumn("within", within)
        .join(starts, ["shard", "part"])
        .select(*[F.col("row")[c].alias(c) for c in rows.columns if c != "slot"], (F.col("start") + F.col("within") - 1).alias("slot"))
    )
