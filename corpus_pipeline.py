"""From raw documents to a sharded training corpus.

Each stage takes the documents that the one before kept, and is stored before the next
begins, so a lost executor or a stopped run repeats one stage at most. All but the
last return the columns they are given. Stages accept empty tables, null and
repeated rows, and further columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airwaves.llm import decontamination, language_id, mixing, sharding, simhash
from airwaves.llm.queries import RADIUS, SHARDS, SHINGLE, TARGETS, label_domains
from airwaves.session import work_dir
from airwaves.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and texts unlike all languages that the documents state."""
    return language_id.keep_recognised(docs, language_id.learn_profiles(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each near-duplicate group keep the document with the smallest id.

    Rows that repeat that id stay with it, and rows without an id all stay.
    """
    groups = simhash.near_duplicates(docs, SHINGLE, RADIUS)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the domains of the ``labels`` table meet their target weights."""
    return mixing.mix(docs, label_domains(read_table(spark, sf_dir, "labels")), TARGETS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` of every document."""
    return sharding.with_shards(docs, SHARDS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("domain mixing", mix_domains),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the sharded corpus."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
