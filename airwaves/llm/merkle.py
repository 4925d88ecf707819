"""A dataset manifest of Merkle trees: a digest for all rows, and a proof for each.

Rows are the leaves of one tree per group, in the order of a key. Every run of
``FAN`` nodes is hashed into one node above, until a single one, the group's
subroot, is left. Subroots form a last tree, whose top is the root of the dataset. A
row's proof is what else was hashed on its way to the root, so its holder can check
the row without any other.

Proofs are gathered by pointer jumping. Each node starts with the segment of siblings
next to it and a pointer to its parent. A self-join on the pointers appends to a node's
segments those of the node it points to, and takes over that one's pointer, so the
distance doubles with each join. Leaves come last: as their parents know their whole way by then,
one join is enough for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from airwaves.operators.ids import assign_ids
from airwaves.session import store

#: Nodes hashed into one.
FAN = 8
#: A node's number is that of its first leaf, times this, plus its height.
HEIGHTS = 128

_SEGMENT = "array<struct<before: binary, after: binary>>"


def digest(*texts: Column) -> Column:
    """The SHA-256 of the texts' concatenation in UTF-8, as lower-case hex."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; ``-`` where it is null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def fold(leaf: Column, proof: Column) -> Column:
    """The digest reached from ``leaf`` through the segments of ``proof``: the root, if neither was changed."""
    return F.aggregate(proof, leaf, lambda at, s: digest(_hex(s["before"]), at, _hex(s["after"])))


def siblings_digest(proof: Column) -> Column:
    """One digest for all siblings in ``proof``, from the leaf's level to the root's, left to right."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(_hex(s["before"]), _hex(s["after"]))), ""))


def _segment(members: Column, place: Column) -> Column:
    """The digests in ``members`` before and after the one at ``place`` (from 0)."""

    def joined(part: Column) -> Column:
        return F.unhex(F.array_join(part, ""))

    return F.struct(
        joined(F.slice(members, F.lit(1), place)).alias("before"),
        joined(F.slice(members, place + 2, F.lit(FAN))).alias("after"),
    )


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (``tree``, its number of nodes ``n``, ``place``, ``node``, ``digest``), and the tops.

    Levels have the same columns, with the nodes and digests of ``members`` below.
    """
    levels, tops = [], [nodes.where("n = 1")]
    while True:
        member = F.struct("place", "node", "digest")
        runs = nodes.where("n > 1").groupBy("tree", "n", F.floor(F.col("place") / FAN).alias("run"))
        members = F.col("members")
        height = F.array_max(F.transform(members["node"], lambda n: n % HEIGHTS)) + 1
        nodes = store(
            runs.agg(F.array_sort(F.collect_list(member)).alias("members")).select(
                "tree",
                F.ceil(F.col("n") / FAN).alias("n"),
                F.col("run").alias("place"),
                (members[0]["node"] - members[0]["node"] % HEIGHTS + height).alias("node"),
                digest(F.array_join(members["digest"], "")).alias("digest"),
                members["node"].alias("nodes"),
                members["digest"].alias("members"),
            ),
            "manifest-level",
        )
        if nodes.isEmpty():
            return levels, reduce(DataFrame.unionByName, tops)
        levels.append(nodes)
        tops.append(nodes.where("n = 1").drop("nodes", "members"))


def _ways(levels: list[DataFrame], root: int) -> DataFrame:
    """For every node below ``levels`` its ``segments`` up to the root, by pointer jumping."""
    links = [
        level.select(F.posexplode("nodes").alias("at", "below"), "members", "node").select(
            F.col("below").alias("node"), F.col("node").alias("above"), F.array(_segment(F.col("members"), F.col("at"))).alias("segments")
        )
        for level in levels
    ]
    ways, distance = store(reduce(DataFrame.unionByName, links), "manifest-ways"), 1
    while not ways.where(F.col("above") != root).isEmpty():
        # Only nodes at least as high as the distance are pointed to. They get few as the distance grows, while
        # ever more nodes point to each, so that Spark can send them to every task instead.
        high = ways.where(F.col("node") % HEIGHTS >= distance)
        onward = high.select(F.col("node").alias("above"), F.col("above").alias("next"), F.col("segments").alias("further"))
        ways = store(
            ways.join(onward, "above", "left").select(
                "node",
                F.coalesce("next", "above").alias("above"),
                F.concat("segments", F.coalesce("further", F.array().cast(_SEGMENT))).alias("segments"),
            ),
            "manifest-ways",
        )
        distance *= 2
    return ways.select("node", "segments")


def prove(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` and their ``proof``.

    ``leaf`` names the column of row digests (see ``row_digest``). Groups and keys ascend, nulls
    first and texts by their bytes; rows with the same key go by their digest. The three
    new columns replace any of those names. ``rows`` should be narrow (leave texts out).
    An empty table gives an empty result.
    """
    sorted_by = [F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest")]
    stored = store(rows.select(F.struct("*").alias("row"), *sorted_by), "manifest-leaves")
    numbered = assign_ids(stored, ["group", "key", "digest"], start=-1, id_col="at")
    trees = store(numbered.groupBy("group").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("n")), "manifest-trees")
    # Groups are few, so Spark sends them to every task; otherwise it splits a large group's rows.
    leaves = numbered.join(trees.withColumnRenamed("group", "name"), F.col("group").eqNullSafe(F.col("name"))).select(
        "row", "tree", "n", (F.col("at") - F.col("tree")).alias("place"), (F.col("at") * HEIGHTS).alias("node"), "digest"
    )
    levels, subroots = _grow(leaves.drop("row"))
    ranked = assign_ids(subroots.select("node", "digest"), ["node"], start=-1, id_col="place")
    upper, top = _grow(ranked.select(F.lit(0).alias("tree"), F.lit(trees.count()).alias("n"), "place", "node", "digest"))
    root = top.select("node", "digest").first()
    none = F.array().cast(_SEGMENT)
    parents = subroots.select("node", F.array().cast("array<string>").alias("members"))
    if levels:
        parents = levels[0].select("node", "members").unionByName(parents.where(F.col("node") % HEIGHTS == 0))
    if links := levels[1:] + upper:
        parents = parents.join(_ways(links, root["node"]), "node", "left")
    else:
        parents = parents.withColumn("segments", none)
    # A group of one row has no level of its own: its leaf is the subroot.
    alone = F.col("n") == 1
    run = F.when(alone, F.col("node")).otherwise(F.col("node") - F.col("place") % FAN * HEIGHTS + 1)
    own = F.when(alone, none).otherwise(F.array(_segment(F.col("members"), (F.col("place") % FAN).cast("int"))))
    height = sum([(F.col("n") > FAN**k).cast("int") for k in range(len(levels))], F.lit(0))
    proven = leaves.withColumn("node", run).join(parents, "node").withColumn("proof", F.concat(own, F.coalesce("segments", none)))
    new = {
        "subroot": fold(F.col("digest"), F.slice("proof", F.lit(1), height)),
        "root": F.lit(root["digest"] if root else None).cast("string"),
        "proof": F.col("proof"),
    }
    return proven.select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c not in new], *[value.alias(name) for name, value in new.items()]
    )
