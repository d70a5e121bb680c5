from __future__ import annotations

from pyspark.sql import functions as F

from roastery.llm import site_quality
from tests.llm.conftest import prose


def test_held_out_labels_are_predicted(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet"))
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    held_out = F.col("doc_id") % 3 == 0
    weights = site_quality.fit_classifier(docs, labels.where(~held_out))
    scored = site_quality.site_quality(docs.select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path")), weights)
    rows = scored.join(labels.where(held_out), "doc_id").collect()
    right = sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in rows)
    good = [r for r in rows if r["quality"] == 1]
    assert right >= 0.95 * len(rows)
    assert sum(r["score"] >= 0.5 for r in good) >= 0.99 * len(good)


def test_small_sites_stay_near_the_whole(spark):
    poor, good = "### buy $$$ now " * 40, prose(1, 200)
    rows = [(i, good if i % 10 else poor, "large", "a") for i in range(300)] + [(300 + i, poor, "poor", "b") for i in range(300)]
    rows += [(900, poor, "small", None), (901, good, "small", None), (902, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, host string, path string")
    labels = spark.createDataFrame([(r[0], int(r[1] == good)) for r in rows[:400]], "doc_id bigint, quality int")
    found = {r["doc_id"]: r for r in site_quality.site_quality(docs, site_quality.fit_classifier(docs, labels)).collect()}
    assert len(found) == len(rows)
    whole = sum(r["text_score"] for r in found.values()) / len(found)
    assert found[1]["host_score"] > 0.8 > 0.2 > found[301]["host_score"]
    # One other document moves a site only part of the way.
    assert found[301]["host_score"] < found[901]["host_score"] < whole < found[900]["host_score"] < found[1]["host_score"] + 0.1


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"), "score")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    weights = site_quality.fit_classifier(docs, labels)
    assert {r["text_score"] for r in site_quality.site_quality(docs, weights).collect()} == {0.5}
    assert site_quality.site_quality(docs, weights).count() == docs.count()
    assert site_quality.site_quality(docs.limit(0), weights).count() == 0
