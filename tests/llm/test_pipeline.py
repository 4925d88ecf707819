"""The corpus pipeline: what each stage keeps, and odd rows."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from airwaves.llm import mixing
from airwaves.llm.queries import label_domains
from rows import documents


@pytest.fixture(scope="module")
def stages(spark):
    """The documents before the first stage and after each."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    results = [spark.read.parquet(f"{tables}/documents.parquet")]
    for _, stage in pipeline.STAGES:
        results.append(stage(spark, results[-1], tables).cache())
    return tables, results


def ids(df):
    return [r["doc_id"] for r in df.select("doc_id").collect()]


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, stages):
    tables, (docs, known, single, clean, mixed, sharded) = stages
    assert len(ids(known)) == docs.count()  # all are in a language that the table states
    assert single.select("text").distinct().count() == single.count()
    assert 0.85 * known.select("text").distinct().count() < single.count() < known.count()
    items = [r["text"] for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    held = {r["doc_id"] for r in single.collect() if any(i in r["text"] for i in items)}
    dropped = set(ids(single)) - set(ids(clean))
    assert held <= dropped and len(dropped) < 2 * len(held) + 5
    labels = {r["doc_id"]: r["domain"] for r in label_domains(spark.read.parquet(f"{tables}/labels.parquet")).collect()}
    kept = set(ids(mixed))
    good = [i for i in ids(clean) if labels.get(i) == "good"]
    assert sum(i in kept for i in good) > 0.97 * len(good)
    assert sharded.columns == [*docs.columns, "shard"] and sorted(ids(sharded)) == sorted(ids(mixed))
    assert all(r.columns == docs.columns for r in (known, single, clean, mixed))


def test_stages_accept_odd_and_empty_tables(spark, stages):
    tables, _ = stages
    odd = documents(spark, [None, "", "!?", "the same few words here again", "the same few words here again", "x " * 60_000], extra="row shard found id")
    odd = odd.unionByName(odd.where("doc_id = 3")).unionByName(odd.selectExpr("null as doc_id", "text", "null as lang", "source", "n_chars", "row", "shard", "found", "id"))

    def words(df):
        return df.agg(F.sum(F.size(mixing.tokens(F.col("text"))))).first()[0]

    for _, stage in pipeline.STAGES:
        assert words(stage(spark, odd, tables)) <= 1.5 * words(odd)
        empty = stage(spark, odd.limit(0), tables)
        assert empty.count() == 0 and empty.columns == odd.columns
    assert sorted(ids(pipeline.keep_one_of_near_duplicates(spark, odd.where("doc_id > 2"), tables))) == [3, 3, 5]
