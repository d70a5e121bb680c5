from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from roastery.llm import mixing
from tests.llm.conftest import prose


def plain_targets(sizes: dict[str | None, int], weights, most: int) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, left, rest = {}, float(sum(sizes.values())), set(names)
    while rest:
        level = left / sum(weight[n] for n in rest)
        over = {n for n in rest if level * weight[n] > most * sizes[n] + 1e-9}
        for n in over or rest:
            target[n] = most * sizes[n] if over else level * weight[n]
        left -= sum(most * sizes[n] for n in over)
        rest = rest - over if over else set()
    return target


def test_targets_match_resharing_by_hand(spark):
    draw = random.Random(4)
    for sizes in (
        {"a": 100, "b": 5, "c": 1000, None: 7}, {"a": 0, "b": 10}, {"a": 0}, {f"s{i:02}": draw.randint(0, 3000) for i in range(40)},
    ):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
        found = {r["source"]: r["target"] for r in mixing.source_targets(rows, (5, 2, 1), 3).collect()}
        expected = plain_targets(sizes, (5, 2, 1), 3)
        assert found.keys() == expected.keys()
        assert all(abs(found[s] - expected[s]) < 1e-6 for s in sizes)


def test_seats_go_to_the_highest_quotients(spark):
    draw = random.Random(6)
    for n, seats in ((1, 5), (7, 3), (12, 200), (30, 1000), (5, 0)):
        votes = [float(draw.choice([0, draw.randint(1, 50), draw.randint(1, 100_000)])) for _ in range(n)] + [10.0, 10.0]
        rows = spark.createDataFrame(list(enumerate(votes)), "party bigint, votes double")
        found = {r["party"]: r["won"] for r in mixing.apportion(rows, "votes", F.lit(seats).cast("bigint"), ["party"]).collect()}
        quotients = sorted((-v / (2 * k + 1), i) for i, v in enumerate(votes) if v for k in range(seats))
        expected = defaultdict(int)
        for _, party in quotients[:seats]:
            expected[party] += 1
        assert found == {i: expected[i] for i in range(len(votes))}


def test_sources_come_near_their_targets(spark):
    rows = [(i, prose(i, 1 + i * 37 % 400), f"s{i % 7}" if i % 11 else None) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(docs, shard_words=5000)
    found = mixed.selectExpr("row.doc_id", "row.source", "size", "source_size", "target", "passes", "parts", "taken").collect()
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5), shard_words=5000).select(
        "row.doc_id", "row.source", "size", "source_size", "target", "passes", "parts", "taken").collect())
    taken, target = defaultdict(int), {}
    for r in found:
        assert r["size"] == len(rows[r["doc_id"]][1].split()) and 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 8 for s in target)
    assert abs(sum(target.values()) - sum(r["size"] for r in found)) < 1e-3


def test_mixed_rows_hold_the_words_taken(spark, odd_docs):
    taken = mixing.mix_sources(odd_docs).selectExpr("row.doc_id", "row.text", "taken", "size").collect()
    rows = mixing.mixed_documents(odd_docs)
    assert rows.columns == odd_docs.columns
    words = defaultdict(int)
    for r in rows.collect():
        words[r["doc_id"]] += len(r["text"].encode().split())
        assert r["n_chars"] == len(r["text"])
    expected = defaultdict(int)
    for r in taken:
        expected[r["doc_id"]] += r["taken"]
    assert words == {i: n for i, n in expected.items() if n}
    assert mixing.mixed_documents(odd_docs.limit(0)).count() == 0
