from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roastery.llm import multi_index as index


def plain_search(vectors: dict[int, list[float]], queries, k: int) -> dict[int, list[tuple[int, float]]]:
    ids = sorted(vectors)
    matrix = np.array([vectors[i] for i in ids], np.float32).astype(np.float64)
    found = {}
    for q in queries:
        scores = (matrix * np.array(vectors[q], np.float32).astype(np.float64)).sum(axis=1)
        ranked = sorted((-s, i) for s, i in zip(scores, ids, strict=True) if i != q)
        found[q] = [(i, -s) for s, i in ranked[:k]]
    return found


@pytest.mark.parametrize("table", ["sf0.01", "sf0.1"])
def test_recall_is_high(spark, data_root, table):
    rows = spark.read.parquet(str(data_root / table / "embeddings.parquet"))
    vectors = {r["vec_id"]: r["embedding"] for r in rows.collect()}
    expected = plain_search(vectors, [i for i in vectors if i % 20 == 0], 20)
    found = index.search(rows, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for r in found:
        assert r["score"] == pytest.approx(np.dot(np.float64(vectors[r["query_id"]]), np.float64(vectors[r["vec_id"]])), abs=1e-12)
        hits += r["vec_id"] in {i for i, _ in expected[r["query_id"]]}
    assert hits >= 0.9 * sum(map(len, expected.values()))


def test_visiting_everything_is_exact_with_ties_and_odd_rows(spark):
    draw = np.random.default_rng(3)
    vectors = {i: draw.normal(size=6).round(1).tolist() for i in range(300)} | {i: [0.5] * 6 for i in range(300, 420)}
    vectors = {i: v for i, v in vectors.items() if any(v)}
    bad = [(900, None), (901, []), (902, [0.0] * 6), (903, [None] * 6), (904, [float("nan")] * 6), (920, [float("inf")] * 6), (940, [1.0, 2.0])]
    rows = spark.createDataFrame([*vectors.items(), *list(vectors.items())[:5], *bad], "vec_id bigint, embedding array<float>")
    rows = rows.withColumn("score", F.lit("clash"))
    found = {}
    for r in index.search(rows, F.col("vec_id") % 20 == 0, k=20, visit_share=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    expected = plain_search(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert {q: [i for i, _ in r] for q, r in found.items()} == {q: [i for i, _ in r] for q, r in expected.items()}


def test_cells_are_visited_nearest_first():
    draw = np.random.default_rng(1)
    books = index.Codebooks(draw.normal(size=(9, 3)), draw.normal(size=(7, 3)))
    sizes, query = draw.integers(0, 5, (9, 7)), draw.normal(size=6)
    near = -(books.first @ query[:3])[:, None] - (books.second @ query[3:])[None, :]
    for enough in (1, 20, 60, sizes.sum()):
        seen = index.visited(query, books, sizes, enough)
        assert sizes[seen].sum() >= enough
        assert near[seen].max() <= near[~seen].min() if not seen.all() else True


def test_few_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert index.search(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    pair = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], schema)
    assert index.search(pair, F.col("vec_id") == 0).collect() == [(0, 1, 1, 1.0)]
    assert index.search(pair.limit(1), F.lit(True)).count() == 0


def test_small_tables_give_full_results(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=6).tolist()) for i in range(30)]
    # One id has several vectors, none of which it may find itself.
    rows += [(0, draw.normal(size=6).tolist()) for _ in range(4)]
    found = index.search(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.lit(True), k=20)
    assert {r["query_id"]: r["count"] for r in found.groupBy("query_id").count().collect()} == {i: 20 for i in range(30)}


def test_each_length_is_searched_on_its_own(spark):
    draw = np.random.default_rng(5)
    vectors = {i: draw.normal(size=(6, 1, 9)[i % 3]).tolist() for i in range(90)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<float>")
    found = {}
    for r in index.search(rows, F.col("vec_id") < 30, k=5, visit_share=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    for i in range(30):
        alike = {j: v for j, v in vectors.items() if j % 3 == i % 3}
        assert found[i] == [j for j, _ in plain_search(alike, [i], 5)[i]]
