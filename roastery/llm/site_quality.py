"""Document quality from a classifier and from the site, by hierarchical empirical Bayes.

A logistic classifier reads the text alone.  Its probabilities, averaged over
a host and over each path of the host, tell how good the other documents there
are.  Hosts and paths differ, but a mean of few documents differs by chance
too: each host is drawn towards the whole corpus and each path towards its
host, the more so the fewer documents it has.  How strongly is learned from
the spread of the means.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.llm.quality_rules import Measures
from roastery.llm.text import utf8
from roastery.session import checkpoint_dir

EDGE = 1e-3  # no probability is nearer to 0 or 1


def features(text: bytes | None) -> list[float]:
    """Figures that tell prose from junk, each between 0 and 1."""
    m = Measures(text)
    n, size = max(m.n_words, 1), max(len(m.text), 1)
    upper = size - len(m.text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = size - len(m.text.translate(None, b"0123456789"))
    marks = m.text.count(b"!") + m.text.count(b"?")
    return [
        1.0,
        min(m.n_symbols / n, 1.0),
        min(marks / n, 1.0),
        m.n_repeat_words / n,
        m.n_dup_lines / max(len(m.lines), 1),
        len(set(m.words)) / n,
        min(upper / size, 1.0),
        min(digits / size, 1.0),
        min(m.word_chars / n / 20, 1.0),
        min(np.log1p(m.n_words) / 10, 1.0),
    ]


def fit_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> np.ndarray:
    """Logistic weights of :func:`features`, from about ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor, NULL unlabelled).
    Without labels all weights are 0, which says nothing about any text.
    """
    labels = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IS NOT NULL")
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["quality"].cast(pa.float64()), pa.array([features(t) for t in utf8(batch["text"])], pa.list_(pa.float64()))],
                ["quality", "features"],
            )

    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")
    table = rows.mapInArrow(run, "quality double, features array<double>").toArrow()
    n = len(features(None))
    if not len(table):
        return np.zeros(n)
    x, y = np.asarray(table["features"].combine_chunks().flatten()).reshape(-1, n), np.asarray(table["quality"])
    weights = np.zeros(n)
    for _ in range(30):  # Newton's method with a slight pull towards 0
        p = 1 / (1 + np.exp(-x @ weights))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(n)
        weights += np.linalg.solve(curve, x.T @ (y - p) - 0.1 * weights)
    return weights


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(EDGE), F.least(F.lit(1 - EDGE), p))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: str, parent: str) -> float:
    """How many documents of its own a group needs to count as much as its parent.

    The spread of the group means beyond what chance explains is the groups'
    true spread; the smaller it is, the stronger the parent.
    """
    n, p = F.col("n"), F.col(parent)
    r = groups.agg(
        F.sum(n * (F.col(mean) - p) ** 2).alias("spread"), F.sum(p * (1 - p)).alias("chance"),
        F.sum(n * p * (1 - p)).alias("noise"), F.sum(n).alias("n"),
    ).first()
    if not r["n"] or not r["noise"]:
        return 1.0
    true = max((r["spread"] - r["chance"]) / r["n"], 1e-6)
    return float(np.clip(r["noise"] / r["n"] / true - 1, 1.0, 1e6))


def site_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Quality of every row of ``docs`` (``doc_id``, ``text``, ``host``, ``path``).

    Columns: ``doc_id``; ``text_score``, the classifier's probability from the
    text; ``host_score`` and ``path_score``, the posterior means for the
    document's site, its own score left out; and ``score``, all combined.  NULL
    hosts and paths are groups like others, a NULL text counts as empty, and
    rows with equal ids are scored each.
    """
    checkpoint_dir(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(t) for t in utf8(batch["text"])]).reshape(len(batch), -1)
            scores = np.clip(1 / (1 + np.exp(-x @ weights)), EDGE, 1 - EDGE) if len(batch) else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["host"], batch["path"], pa.array(scores)], ["doc_id", "host", "path", "text_score"]
            )

    kinds = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", "host", "path")}
    scored = docs.select("doc_id", "host", "path", "text").mapInArrow(
        run, ", ".join([*(f"{c} {k}" for c, k in kinds.items()), "text_score double"])
    ).checkpoint()
    paths = scored.groupBy("host", "path").agg(F.sum("text_score").alias("good"), F.count("*").alias("n"))
    hosts = paths.groupBy(F.col("host").alias("of_host")).agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n")).checkpoint()
    whole = hosts.agg(F.sum("host_good") / F.sum("host_n")).first()[0] or 0.5
    host_pull = _strength(
        hosts.select(F.col("host_n").alias("n"), (F.col("host_good") / F.col("host_n")).alias("mean"), F.lit(whole).alias("whole")), "mean", "whole"
    )
    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).withColumn(
        "shrunk", (F.col("host_good") + host_pull * whole) / (F.col("host_n") + host_pull)
    )
    sites = sites.select(
        F.col("of_host"), F.col("path").alias("of_path"), "good", "n", "host_good", "host_n", "shrunk", (F.col("good") / F.col("n")).alias("mean")
    ).checkpoint()
    path_pull = _strength(sites, "mean", "shrunk")

    own = F.col("text_score")
    host_score = (F.col("host_good") - own + host_pull * whole) / (F.col("host_n") - 1 + host_pull)
    path_score = (F.col("good") - own + path_pull * F.col("host_score")) / (F.col("n") - 1 + path_pull)
    joined = scored.join(sites, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
    evidence = _logit(own) + _logit(F.col("path_score")) - _logit(F.lit(whole))
    return (
        joined.withColumn("host_score", host_score)
        .withColumn("path_score", path_score)
        .select("doc_id", "text_score", "host_score", "path_score", (1 / (1 + F.exp(-evidence))).alias("score"))
    )
