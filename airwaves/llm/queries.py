"""The text jobs as functions of (spark, tables_dir), over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from airwaves.llm import decontamination, language_id, maxent, mixing, personal_data, secret_scan, sharding, simhash, spans, warc
from airwaves.session import work_dir
from airwaves.tables import read_table

#: Shards of the training corpus.
SHARDS = 16
#: Near duplicates: words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE, RADIUS = 4, 4
#: The share of training tokens that each domain of the labels table should have.
TARGETS = {"good": 0.85, "poor": 0.1, "toxic": 0.05}


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard once there is one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded = sharding.with_shards(docs, SHARDS).withColumn(
        "grown_shard", sharding.jump_shard(F.col("doc_id"), SHARDS + 1)
    )
    return sharding.number_in_shard(sharded).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def scan_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the certain spans, all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    return _span_report(found, personal_data.BASE_KINDS)


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials per document: counts by kind, a digest of the certain spans, all spans."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    return _span_report(found, secret_scan.BASE_KINDS)


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    certain = spans.as_text(spans.of_kinds(F.col("spans"), kinds))
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(certain.cast("binary"), 256).alias("base_sha256"),
        spans.as_text(F.col("spans")).alias("spans"),
    )


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that state theirs."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language_id.learn_profiles(docs.where(F.coalesce(~held_out, F.lit(True))))
    return language_id.identify_languages(docs, profiles).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE, RADIUS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, and list what the archives hold, read back from their files."""
    pages = read_table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    name = "urn:page:"
    folder = work_dir(spark, "archives")
    marked = warc.mark_revisits(pages)
    warc.write_archives(
        marked.select(
            F.concat(F.lit(name), F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("id"),
            "uri",
            "payload",
            F.concat(F.lit(name), F.col("refers_to").cast("string")).alias("refers_to"),
        ),
        folder,
    )

    def page(record: str) -> Column:
        return F.substring(record, len(name) + 1, 20).try_cast("long")

    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
        "digests_hold",
    )


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items found in documents, copied or reworded, one row per document and item."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` (a key of ``TARGETS``) from the quality and toxicity labels."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's domain posterior, and how often to read it so that domains meet their targets."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labelled = label_domains(read_table(spark, tables_dir, "labels"))
    model = mixing.learn_domains(docs, labelled, list(TARGETS))
    members = mixing.members(docs, model)
    rates = mixing.rate(F.col("posterior"), mixing.fit_rates(members, list(TARGETS.values())))
    return members.select(
        "doc_id",
        "tokens",
        *[F.col("posterior")[k].alias(f"p_{domain}") for k, domain in enumerate(TARGETS)],
        rates.alias("rate"),
        mixing.copies(rates, F.col("doc_id")).alias("copies"),
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is, by a language model learned from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model, counts = maxent.train(docs.where(~held_out))
    return maxent.score(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
