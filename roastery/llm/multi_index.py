"""Nearest neighbours by an inverted multi-index (Babenko and Lempitsky, 2012).

Vectors are cut into two halves, each half goes to the nearest of up to 64
centroids, and the pair of centroids names a cell.  A query visits cells by the
sum of its two half-distances, smallest first, with a heap, until they hold a
given share of all entries and enough for a full result; what it meets there is
ranked by exact inner product.

Entries and queries are dealt to blocks of bounded size and meet block by
block.  A vector that occurs many times is kept only with as many of its
smallest ids as a result can show, which loses nothing because ties go to the
smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.session import checkpoint_dir

SHELF = 8  # first-half centroids whose entries lie together
BLOCK = 4096


class Codebooks(NamedTuple):
    """Centroids of the first and of the second half, a row each."""

    first: np.ndarray
    second: np.ndarray


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part.

    Left out are vectors that are NULL, hold a NULL or non-finite component or
    only zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _centroids(points: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from the first distinct points."""
    distinct, first = np.unique(points, axis=0, return_index=True)
    centres = distinct[np.argsort(first)][:n]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        for k in range(len(centres)):
            if (own := nearest == k).any():
                centres[k] = points[own].mean(axis=0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def learn_codebooks(vectors: DataFrame, sample_rows: int = 20_000) -> Codebooks:
    """Codebooks from the ``sample_rows`` vectors, all of one length, whose ids hash lowest."""
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()["embedding"]
    points = _matrix(drawn.combine_chunks())
    n = max(1, min(64, len(points) // 8))
    middle = points.shape[1] // 2
    return Codebooks(_centroids(points[:, :middle], n), _centroids(points[:, middle:], n))


def visited(query: np.ndarray, books: Codebooks, sizes: np.ndarray, enough: float) -> np.ndarray:
    """Which cells a query visits: by summed distance, until they hold ``enough`` entries.

    ``sizes[i, j]`` is the number of entries in the cell of the i-th first and
    j-th second centroid.  The distance of a half is its negated inner product.
    """
    middle = books.first.shape[1]
    near = -(books.first @ query[:middle]), -(books.second @ query[middle:])
    order = near[0].argsort(kind="stable"), near[1].argsort(kind="stable")
    first, second = near[0][order[0]].tolist(), near[1][order[1]].tolist()
    counts = sizes[np.ix_(*order)].tolist()
    width = [0] * len(first)  # cells visited in each row, in order of distance
    heap, found = [(first[0] + second[0], 0, 0)], 0
    while heap and found < enough:
        _, i, j = heapq.heappop(heap)
        width[i] = j + 1
        found += counts[i][j]
        # A cell is due once its neighbours nearer in either half have been visited.
        if j + 1 < len(second) and (i == 0 or width[i - 1] > j + 1):
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if i + 1 < len(first) and width[i + 1] == j:
            heapq.heappush(heap, (first[i + 1] + second[j], i + 1, j))
    seen = np.zeros(sizes.shape, bool)
    for i, n in enumerate(width):
        seen[order[0][i], order[1][:n]] = True
    return seen


def _rank(entries: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best ``k`` entries that each query of a block meets in it."""
    found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    if len(entries) and len(queries):
        entries = entries.sort_by("vec_id")
        ids, own = np.asarray(entries["vec_id"]), np.asarray(queries["query_id"])
        points, asked = _matrix(entries["embedding"].combine_chunks()), _matrix(queries["embedding"].combine_chunks())
        row, column = np.asarray(entries["first"]) % SHELF, np.asarray(entries["second"])
        cells = np.asarray(queries["cells"].combine_chunks().flatten()).reshape(len(own), SHELF)
        parts = []
        for at in range(0, len(own), 256):
            here = slice(at, at + 256)
            open_cells = (cells[here][:, row] >> column & 1).astype(bool) & (own[here, None] != ids)
            scores = np.where(open_cells, asked[here] @ points.T, -np.inf)
            least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            # Equal vectors must tie exactly, which a matrix product doesn't promise.
            q, e = np.nonzero(open_cells & (scores >= (least - 1e-9 * (1 + np.abs(np.nan_to_num(least, neginf=0))))[:, None]))
            exact = (asked[here][q] * points[e]).sum(axis=1)
            best = np.lexsort((ids[e], -exact, q))
            place = np.arange(len(best)) - np.searchsorted(q[best], q[best])
            best = best[place < k]
            parts.append((own[here][q[best]], ids[e[best]], exact[best]))
        found = [np.concatenate(c) for c in zip(*parts, strict=True)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))


def search(vectors: DataFrame, is_query: Column, k: int = 20, visit_share: float = 0.5, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest other vectors found for each row of ``vectors`` where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; the result has ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the inner product, largest first
    and ties to the smaller id.  Vectors that :func:`usable` leaves out are
    neither found nor searched for.  Vectors of different lengths have no inner
    product, so each length is searched on its own.  Rows that repeat an id and its
    vector are one; an id with several vectors is asked and found for each of them.

    ``visit_share`` is the share of all entries that a query looks at, or more
    where that would be too few to find ``k`` others.  Vectors
    without any structure need about a half for a recall of 0.9; where there
    are clusters, a few hundredths do.
    """
    checkpoint_dir(vectors.sparkSession)
    points = usable(vectors).withColumn("is_query", is_query).distinct().checkpoint()
    # Each model that made vectors has its length, so these are few.
    lengths = [r[0] for r in points.where("is_query").select(F.size("embedding")).distinct().collect()]
    met = vectors.sparkSession.createDataFrame([], "query_id bigint, vec_id bigint, score double")
    for length in sorted(lengths):
        met = met.unionByName(_met(points.where(F.size("embedding") == length), k, visit_share, sample_rows))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _met(points: DataFrame, k: int, visit_share: float, sample_rows: int) -> DataFrame:
    """The best ``k`` entries that each query meets in each block, for ``points`` of one length."""
    books = learn_codebooks(points, sample_rows)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, middle = _matrix(batch["embedding"]), books.first.shape[1]
                codes = [pa.array(_nearest(x[:, :middle], books.first)), pa.array(_nearest(x[:, middle:], books.second))]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], *codes], ["vec_id", "embedding", "first", "second"])

    kind = points.schema["embedding"].dataType.simpleString()
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    entries = (
        points.withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= k + 1)
        .select(F.col("vec_id").cast("bigint"), "embedding")
        .mapInArrow(code, f"vec_id bigint, embedding {kind}, first bigint, second bigint")
        .checkpoint()
    )
    sizes = np.zeros((len(books.first), len(books.second)), np.int64)
    for r in entries.groupBy("first", "second").count().collect():  # at most 64 * 64 rows
        sizes[r["first"], r["second"]] = r["count"]
    queries = points.where("is_query").select(F.col("vec_id").cast("bigint").alias("query_id"), "embedding")
    asked = queries.groupBy("query_id").count().agg(F.sum("count").alias("all"), F.max("count").alias("most")).first()
    query_blocks = -(-(asked["all"] or 0) // BLOCK)
    # A query doesn't find the vectors of its own id, so these come on top.
    enough = max(visit_share * sizes.sum(), k + (asked["most"] or 0))
    n_shelves = -(-len(books.first) // SHELF)
    blocks = [int(-(-sizes[s * SHELF : (s + 1) * SHELF].sum() // BLOCK)) for s in range(n_shelves)]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = np.left_shift(np.int64(1), np.arange(sizes.shape[1]))
        for batch in batches:
            if not len(batch):
                continue
            masks = np.zeros((len(batch), n_shelves * SHELF), np.int64)
            for i, query in enumerate(_matrix(batch["embedding"])):
                masks[i, : len(sizes)] = visited(query, books, sizes, enough) @ powers
            for shelf in range(n_shelves):
                cells = masks[:, shelf * SHELF : (shelf + 1) * SHELF]
                lists = pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), SHELF).cast(pa.list_(pa.int64()))
                here = pa.RecordBatch.from_arrays(
                    [batch["query_id"], batch["embedding"], pa.array([shelf] * len(batch), pa.int64()), lists],
                    ["query_id", "embedding", "shelf", "cells"],
                )
                yield here.filter(pa.array(cells.any(axis=1)))

    n_blocks = F.array(*[F.lit(max(1, b)) for b in blocks])
    shelf = F.floor(F.col("first") / SHELF)
    dealt_entries = entries.select(
        "*",
        shelf.alias("shelf"),
        F.pmod(F.xxhash64("vec_id"), F.get(n_blocks, shelf.cast("int"))).cast("int").alias("entry_block"),
        F.explode(F.sequence(F.lit(0), F.lit(max(1, query_blocks) - 1))).alias("query_block"),
    )
    dealt_queries = queries.mapInArrow(visit, f"query_id bigint, embedding {kind}, shelf bigint, cells array<bigint>").select(
        "*",
        F.explode(F.sequence(F.lit(0), F.get(n_blocks, F.col("shelf").cast("int")) - 1)).alias("entry_block"),
        F.pmod(F.xxhash64("query_id"), F.lit(max(1, query_blocks))).cast("int").alias("query_block"),
    )
    keys = ["shelf", "entry_block", "query_block"]
    return (
        dealt_entries.groupBy(*keys)
        .cogroup(dealt_queries.groupBy(*keys))
        .applyInArrow(lambda e, q: _rank(e, q, k), "query_id bigint, vec_id bigint, score double")
    )
