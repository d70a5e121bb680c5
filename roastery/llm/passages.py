"""Repeated passages, found by content-defined chunking.

A gear hash rolls over the text and ends a chunk at every word where its top
bits are zero.  The hash depends on the last 16 bytes only, so words inserted
or removed move no boundary but the nearest ones, and a passage falls into the
same chunks wherever it stands.  Chunks are compared by digest, a few in a row at a
time, because in a large corpus nearly every single chunk has been seen before;
stretches of chunks that an earlier place has too are repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.text import SPACE, WORD, utf8
from roastery.session import checkpoint_dir

WINDOW_SHIFTS = (1, 2, 4, 8)
GEAR = np.random.default_rng(2016).integers(0, 1 << 16, 256, np.uint16)


def chunks(text: bytes | None) -> tuple[np.ndarray, list[int]]:
    """Word number at which each chunk starts, closed by the number of words, and the chunks' digests.

    Chunks have five words on average and two at least, save the last.  White
    space counts as one space.
    """
    words = (text or b"").split()
    if not words:
        return np.zeros(1, np.int64), []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    rolled = GEAR[np.frombuffer(joined, np.uint8)]
    # After these steps each entry is the sum of 16 gears, each shifted by its distance.
    for shift in WINDOW_SHIFTS:
        rolled[shift:] += rolled[:-shift] << shift
    due = rolled[ends - 1] >> 14 == 0
    due[1:] &= ~due[:-1]
    due[-1] = True
    last = np.flatnonzero(due)
    starts = np.concatenate(([0], last + 1))
    froms = np.concatenate(([0], ends[last[:-1]] + 1))
    digest = xxhash.xxh3_64_intdigest
    return starts, [digest(joined[a:b]) for a, b in zip(froms.tolist(), ends[last].tolist(), strict=True)]


def chunk_runs(starts: np.ndarray, digests: list[int], run_words: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """From each chunk, the fewest chunks in a row that have ``run_words`` words: first chunk, chunk behind the last, digest.

    Chunks too near to the end of the text begin no run.
    """
    behind = np.searchsorted(starts, starts[:-1] + run_words)
    behind = behind[behind < len(starts)]
    joined = np.array(digests, np.uint64).tobytes()
    digest = xxhash.xxh3_64_intdigest
    return np.arange(len(behind)), behind, [digest(joined[8 * i : 8 * j]) for i, j in enumerate(behind.tolist())]


def document_runs(docs: DataFrame, run_words: int) -> DataFrame:
    """``doc_id``, ``start``, ``end`` and ``digest`` of every run of chunks of every whole text, and the ``words`` of its first chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends, words, digests = [], [], [], [], []
            for i, text in enumerate(utf8(batch["text"])):
                at, own = chunks(text)
                first, behind, found = chunk_runs(at, own, run_words)
                rows.append(np.full(len(first), i))
                starts.append(at[first])
                ends.append(at[behind])
                words.append(np.diff(at)[first])
                digests += found
            if digests:
                numbers = [pa.array(np.concatenate(x).astype(np.int32)) for x in (starts, ends, words)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(np.concatenate(rows))), *numbers, pa.array(np.array(digests, np.uint64).view(np.int64))],
                    ["doc_id", "start", "end", "words", "digest"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, start int, end int, words int, digest bigint")


def repeated_passages(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """Stretches of text that stand at an earlier place too.

    Columns: ``doc_id``, ``start_word`` and ``end_word`` (exclusive) of the
    stretch, ``first_doc_id`` and ``first_word``, the earlier place with most of it.
    Earlier means a smaller id, or an earlier word of the same document; the
    first copy of a passage is never listed.  A stretch is ``min_words`` long or
    longer, and each part of it belongs to half of ``min_words`` or more that
    follow each other at one earlier place, so that common phrases in a row make
    no passage.  Up to a chunk at either end of a passage may be missing.  Rows
    with a NULL id and texts without words have no passages; rows that repeat an
    id and text count once.  Texts that share an id are treated as one document,
    where a passage at the same word of two of them is no repeat.
    """
    checkpoint_dir(docs.sparkSession)
    found = document_runs(docs.where("doc_id IS NOT NULL"), -(-min_words // 2))
    place = F.struct("doc_id", "start")
    firsts = (
        found.groupBy(F.col("digest").alias("same"))
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first <> last")
        # Once written, this side is dealt anew for the join, which can then split a run that stands everywhere.
        .checkpoint()
    )
    again = found.join(firsts, F.col("digest") == F.col("same")).where(place != F.col("first"))
    along = Window.partitionBy("doc_id").orderBy("start")
    by_place = (
        again.select("doc_id", "start", "end", "words", "first")
        .distinct()
        .withColumn("new", F.when(F.col("start") <= F.lag("end").over(along), 0).otherwise(1))
        .withColumn("stretch", F.sum("new").over(along))
        .groupBy("doc_id", "stretch", F.col("first.doc_id").alias("first_doc_id"), (F.col("first.start") - F.col("start")).alias("shift"))
        .agg(F.sum("words").alias("words"), F.min("start").alias("start"), F.max("end").alias("end"))
    )
    best = F.max(F.struct("words", -F.col("first_doc_id"), (F.col("start") + F.col("shift")).alias("at"), "first_doc_id"))
    return (
        by_place.groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), best.alias("best"))
        .where(F.col("end_word") - F.col("start_word") >= min_words)
        .select("doc_id", "start_word", "end_word", "best.first_doc_id", F.col("best.at").alias("first_word"))
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the stretches that ``passages`` lists; other texts stay as they are."""
    cuts = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_list(F.struct("start_word", "end_word")).alias("cuts"))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    own = F.col("row.text")
    pieces = F.regexp_extract_all(own, F.lit(f"[{SPACE}]*{WORD}"), F.lit(0))
    numbered = F.transform(pieces, lambda word, i: F.struct(word.alias("word"), i.alias("i")))
    left = F.filter(numbered, lambda w: ~F.exists("cuts", lambda c: (c["start_word"] <= w["i"]) & (w["i"] < c["end_word"])))
    text = F.when(F.col("cuts").isNull(), own).otherwise(F.array_join(F.transform(left, lambda w: w["word"]), ""))
    joined = rows.join(cuts, F.col("row.doc_id") == F.col("cut_id"), "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
