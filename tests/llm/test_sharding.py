"""Jump consistent hashing against a direct loop, and gapless slots."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from airwaves.llm.sharding import jump_shard, number_in_shard, with_shards
from rows import documents


def jump(state, shards):
    shard, following = -1, 0
    while following < shards:
        shard = following
        state = (state * 2862933555777941757 + 1) % 2**64
        following = int((shard + 1) * (float(1 << 31) / float((state >> 33) + 1)))
    return shard


def test_shards_equal_the_direct_loop_and_only_new_shards_take_rows(spark):
    rows = spark.range(3000).select("id", F.xxhash64("id").alias("hash"), *[jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 2, 16, 17, 100)]).collect()
    for r in rows:
        for n in (1, 2, 16, 17, 100):
            assert r[f"s{n}"] == jump(r["hash"] % 2**64, n)
        assert r["s17"] in (r["s16"], 16)
    sizes = Counter(r["s16"] for r in rows)
    assert len(sizes) == 16 and max(sizes.values()) < 1.4 * min(sizes.values())


def test_slots_are_gapless_with_nulls_repeats_and_clashing_names(spark):
    docs = documents(spark, ["a", None, "", "b"] * 30, extra="slot part key row shard")
    docs = docs.unionByName(docs.limit(50)).unionByName(docs.limit(9).withColumn("doc_id", F.lit(None).cast("long")))
    got = number_in_shard(with_shards(docs, 4), groups=8)
    slots = {}
    for r in got.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sum(map(len, slots.values())) == 179
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(got.columns) == set(docs.columns)
    assert number_in_shard(with_shards(docs.limit(0), 4)).count() == 0
