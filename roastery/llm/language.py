"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A language's profile is its most frequent n-grams in order of frequency.  A
document gets the same kind of list, and the language whose profile puts the
document's n-grams least out of place wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.text import utf8

UNKNOWN = "und"
SPACE = 32


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(text: bytes | None) -> np.ndarray:
    """Every run of one to three characters in words of letters, lower-cased, as one long each.

    A word counts with one space on either side.  Three code points of 21 bits
    fit a long, so n-grams of any script are exact.
    """
    points = np.frombuffer((text or b"").decode().lower().encode("utf-32-le"), np.uint32)
    is_letter = _letters()[points]
    if not is_letter.any():
        return np.empty(0, np.int64)
    points = np.concatenate(([SPACE], np.where(is_letter, points, SPACE), [SPACE])).astype(np.int64)
    points = points[np.concatenate(([True], (points[1:] != SPACE) | (points[:-1] != SPACE)))]
    pairs = points[:-1] << 21 | points[1:]
    return np.concatenate((points[points != SPACE], pairs, pairs[:-1] << 21 | points[2:]))


def top_grams(text: bytes | None, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams of a text, most frequent first, ties by value."""
    found, counts = np.unique(grams(text), return_counts=True)
    if len(found) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        found, counts = found[counts >= least], counts[counts >= least]
    return found[np.argsort(-counts, kind="stable")[:size]]


class Profiles(NamedTuple):
    """``grams[i]`` has place ``places[i]`` in the profile of ``languages[owners[i]]``; ``grams`` is sorted and may repeat."""

    languages: list[str]
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    size: int

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The nearest language, ties to the first by name, and 1 less its distance as a share of the largest possible."""
        own = top_grams(text, self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        low = np.searchsorted(self.grams, own)
        many = np.searchsorted(self.grams, own, "right") - low
        rank = np.repeat(np.arange(len(own)), many)
        at = np.arange(len(rank)) + np.repeat(low - np.cumsum(many) + many, many)
        # An n-gram that a profile lacks is out of place by ``size``; what the others fall short of that brings a language nearer.
        nearer = np.bincount(self.owners[at], self.size - np.abs(self.places[at] - rank), len(self.languages))
        best = int(nearer.argmax())
        return self.languages[best], float(nearer[best] / (self.size * len(own)))


def learn_profiles(labelled: DataFrame, size: int = 400, rows_per_language: int = 5000) -> Profiles:
    """Profiles from ``text`` and ``lang`` of ``labelled``; rows with a NULL in either are left out.

    Copies of a text count once.  Of a language with more than
    ``rows_per_language`` different texts about that many are drawn, by a hash
    of the text.  Every language is learned; its profile takes ``size`` entries
    of 24 bytes, so all languages that have an ISO 639 code fit in 80 MB.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    texts = labelled.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = texts.groupBy(F.col("lang").alias("of_lang")).agg(F.count("*").alias("n_texts"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = utf8(batch["text"]), np.array(batch["lang"].to_pylist(), object)
            for lang in sorted(set(langs)):
                found, counts = np.unique(
                    np.concatenate([grams(texts[i]) for i in np.flatnonzero(langs == lang)]), return_counts=True
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts)], ["lang", "gram", "n"]
                )

    share = F.lit(rows_per_language) / F.col("n_texts")
    drawn = (
        labelled.join(F.broadcast(sizes), F.col("lang") == F.col("of_lang"))  # a row for each language
        .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
        .select("text", "lang")
        .distinct()
    )
    ranked = (
        drawn.mapInArrow(count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1)
        .where(F.col("place") < size)
    )
    learned = ranked.select("lang", "gram", "place").orderBy("gram", "lang").toArrow()  # size rows a language
    languages, owners = np.unique(np.array(learned["lang"].to_pylist(), object), return_inverse=True)
    return Profiles(languages.tolist(), np.asarray(learned["gram"]), owners, np.asarray(learned["place"]), size)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``, from the whole text alone.

    A text that is NULL or has no letter gives ``und`` with score 0, as does
    any text when no profile was learned.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(tuple(profiles))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = Profiles(*broadcast.value)
        for batch in batches:
            found = [learned.predict(t) for t in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the part that profiles must not learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
