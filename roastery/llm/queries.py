"""The training-data operators applied to a folder's tables, one function each.

Every function takes (spark, folder), reads the whole ``<table>.parquet`` it is
for and returns the operator's full result.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm import (
    language,
    mixing,
    multi_index,
    packing,
    passages,
    quality_rules,
    reputation,
    secret_scan,
    simhash,
    site_quality,
    warc,
)
from roastery.llm.reputation import UrlRule
from roastery.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder``; Python tasks of the session find this package where the caller did."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{folder}/{name}.parquet")


# Hosts and paths that are always blocked or allowed, whatever is known of their pages.
URL_RULES = (
    UrlRule("block", "net/"),
    UrlRule("allow", "example.net/en/"),
    UrlRule("block", "example.com/de/"),
    UrlRule("allow", "org/fr/"),
)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; profiles learn from three quarters of them, the rest is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = language.held_out(F.col("doc_id"))
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an earlier document has too, with the place of their first copy."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weights 5, 2, 1 takes of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("row.doc_id", "size", "source_size", "target", "taken")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by key format, a digest of these spans, and all spans."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))

    def count(kind: str):
        return F.size(F.filter("found.keys", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    every = F.array_sort(F.concat("found.keys", "found.random"))
    return found.select(
        "doc_id",
        *[count(form.kind) for form in secret_scan.KEY_FORMATS],
        F.sha2(secret_scan.listed(F.col("found.keys")), 256).alias("base_sha256"),
        secret_scan.listed(every).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return multi_index.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's part in its language."""
    docs = read_table(spark, folder, "documents")
    weights = site_quality.fit_classifier(docs, read_table(spark, folder, "labels"))
    sites = docs.select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    return site_quality.site_quality(sites, weights).withColumn("kept", F.col("score") >= 0.5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document and whether the rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = quality_rules.judge(docs, measures=figures)
    return judged.select(
        "doc_id", *figures, failed.alias("base_failed"), (~failed & F.col("failed_rule").isNull()).alias("kept")
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    archive = scratch_path(spark, "warc")
    index = warc.write_bundles(read_table(spark, folder, "pages"), archive)
    return warc.read_records(index, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, by rules and by how many poor pages its host has."""
    pages = read_table(spark, folder, "pages")
    return reputation.judge_urls(pages, reputation.is_poor_page(F.col("html")), URL_RULES)
