"""Spelling variants: words that differ from a far more frequent one by a single edit.

Words are compared along the sorted vocabulary.  An edit matrix has a row for
each character of a word, and neighbours in sorted order share the rows of their
common prefix, so each row is worked out once for all words that begin alike.
Only the three cells beside the diagonal can hold a distance of one.  Where none
does, the whole range of words with that prefix is skipped.

Two words that are one edit apart agree in their first or in their last half.
The vocabulary is dealt to groups that agree in such a half, and the part they
agree in is taken off.  Groups that are still too large are divided again in the
same way, so no task ever holds more than a small group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.session import checkpoint_dir

FAR = 2  # any distance above one


def _letter_table() -> bytes:
    """Latin-1 letters, A-Z as a-z; all other characters become a space."""
    letters = bytes(range(0xC0, 0x100)) + b"abcdefghijklmnopqrstuvwxyz"
    table = bytearray(b" " * 256)
    for c in letters:
        table[c] = c
    table[ord("A") : ord("Z") + 1] = b"abcdefghijklmnopqrstuvwxyz"
    return bytes(table)


LETTERS = _letter_table()


def letter_runs(text: str | None) -> bytes:
    """``text`` in Latin-1, character by character, with a space for everything but the letters a-z and U+00C0 to U+00FF."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS)


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5, most_words: int = 100_000) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs``.

    A word is a longest run of the letters A-Z, in either case, and U+00C0 to
    U+00FF.  Words of fewer than ``min_length`` characters or ``min_count``
    occurrences are left out.  NULL texts have no words.  A task adds up the
    counts of about ``most_words`` words before it hands them on.
    """

    def table(counts: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(w for w in letter_runs(text.as_py()).split() if len(w) >= min_length)
                if len(counts) >= most_words:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _shared_prefixes(flat: np.ndarray, at: np.ndarray, size: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Length of the prefix that each word shares with the one before it; -1 for the first of a group."""
    shared = np.zeros(len(at), np.int64)
    left = np.arange(1, len(at))
    left = left[group[left] == group[left - 1]]
    shared[np.setdiff1d(np.arange(len(at)), left)] = -1
    depth = 0
    while len(left):
        left = left[(size[left] > depth) & (size[left - 1] > depth)]
        left = left[flat[at[left] + depth] == flat[at[left - 1] + depth]]
        depth += 1
        shared[left] = depth
    return shared


def near_pairs(group: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words of the same group that are one edit apart, each pair in both orders.

    ``words`` are distinct within a group and sorted by group, then by code point.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    at = np.concatenate(([0], np.cumsum(size + 1)[:-1]))
    flat = np.frombuffer("\0".join([*words, "\0\0\0"]).encode("utf-32-le", "surrogatepass"), np.uint32)
    shared = _shared_prefixes(flat, at, size, group)
    # A node is a prefix, named by the first word that has it; at first it is the empty one of each group.
    firsts = np.flatnonzero(shared < 0)
    asked = np.arange(len(words))
    node = firsts[np.searchsorted(firsts, asked, "right") - 1]
    # Distances between the prefix and the asked word's first depth - 1, depth and depth + 1 characters.
    less, same, more = (np.full(len(words), d, np.int8) for d in (FAR, 0, 1))
    found, depth = [], 0
    while len(node):
        longer = size[asked] - depth
        last = np.select([longer == -1, longer == 0, longer == 1], [less, same, more], FAR)
        hit = (size[node] == depth) & (last == 1)
        found.append((node[hit], asked[hit]))
        # The next row, once for each prefix that is one character longer.
        ends = np.append(np.flatnonzero(shared < depth), len(words))
        heads = np.flatnonzero((shared <= depth) & (size > depth))
        low = np.searchsorted(heads, node)
        many = np.searchsorted(heads, ends[np.searchsorted(ends, node, "right")]) - low
        from_row = np.repeat(np.arange(len(node)), many)
        node = heads[np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(from_row))]
        asked, less, same, more = (x[from_row] for x in (asked, less, same, more))
        letter, place = flat[at[node] + depth], at[asked] + depth
        new_less = np.minimum(less + (flat[place - 1] != letter), same + 1)
        new_same = np.minimum(np.minimum(same + (flat[np.minimum(place, len(flat) - 1)] != letter), more + 1), new_less + 1)
        new_more = np.minimum(more + (flat[np.minimum(place + 1, len(flat) - 1)] != letter), new_same + 1)
        depth += 1
        open_rows = (np.minimum(np.minimum(new_less, new_same), new_more) <= 1) & (size[asked] >= depth - 1)
        node, asked = node[open_rows], asked[open_rows]
        less, same, more = (x[open_rows].astype(np.int8) for x in (new_less, new_same, new_more))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _halves(words: DataFrame) -> DataFrame:
    """Deal each row to the groups in which it meets all words that are one edit away.

    Of two such words the shorter one, of m characters, has its first or its last
    m // 2 characters in common with the other.
    """

    size = F.char_length("rest")

    def parts(k: Column) -> Column:
        first = F.struct(
            F.concat_ws(":", "group", F.lit("first"), k, F.substring("rest", F.lit(1), k)).alias("group"),
            F.substring("rest", k + 1, size).alias("rest"),
        )
        last = F.struct(
            F.concat_ws(":", "group", F.lit("last"), k, F.substring("rest", size - k + 1, k)).alias("group"),
            F.substring("rest", F.lit(1), size - k).alias("rest"),
        )
        # Words too short to agree in a half all meet in one group.
        return F.when(k > 0, F.array(first, last)).otherwise(F.array(first))

    shorter = F.array_distinct(F.transform(F.array(size, F.greatest(size - 1, F.lit(0))), lambda m: F.floor(m / 2).cast("int")))
    return words.select("word", "n", F.explode(F.flatten(F.transform(shorter, parts))).alias("part")).select("word", "n", "part.group", "part.rest")


def near_words(words: DataFrame, most: int = 4096) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of ``words`` (``word``, ``n``) that are one edit apart.

    An edit inserts, deletes or replaces one character.  Each pair is given in
    both orders.  ``words`` are distinct.  Groups of over ``most`` words are
    divided further, until what differs is at most two characters long.
    """
    checkpoint_dir(words.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []

        def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
            names = np.unique(table["group"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)[1] if len(table) else np.empty(0, int)
            cuts = np.flatnonzero(np.diff(names)) + 1
            while len(cuts) or len(names):
                # Whole groups, about 16,384 words at a time.
                end = len(names) if len(names) <= 16_384 or not len(cuts) else int(cuts[max(np.searchsorted(cuts, 16_384, "right") - 1, 0)])
                part, own = table.slice(0, end), names[:end]
                found, asked = near_pairs(own, part["rest"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part[c].combine_chunks().take(pa.array(i)) for c, i in (("word", asked), ("word", found), ("n", found))], ["word", "near", "near_n"]
                )
                table, names = table.slice(end), names[end:]
                cuts = cuts[cuts > end] - end

        for batch in batches:
            if not len(batch):
                continue
            # The last group may go on in the next batch.
            open_group = batch["group"][-1].as_py()
            if kept and open_group == kept[-1]["group"][-1].as_py():
                kept.append(batch)
                continue
            first = int(np.searchsorted(batch["group"].to_numpy(zero_copy_only=False) == open_group, True))
            yield from pairs(pa.Table.from_batches([*kept, batch.slice(0, first)]))
            kept = [batch.slice(first)]
        if kept:
            yield from pairs(pa.Table.from_batches(kept))

    open_words = words.select("word", "n", F.lit("").alias("group"), F.col("word").alias("rest"))
    dealt = []
    while True:
        halves = _halves(open_words).checkpoint()
        large = halves.groupBy(F.col("group").alias("large")).agg(F.count("*").alias("size"), F.max(F.char_length("rest")).alias("longest"))
        large = large.where((F.col("size") > most) & (F.col("longest") > 2)).select("large").checkpoint()
        if large.isEmpty():
            dealt.append(halves)
            break
        same = F.col("group") == F.col("large")
        dealt.append(halves.join(large, same, "left_anti"))
        open_words = halves.join(large, same, "left_semi")
    every = dealt[0]
    for more in dealt[1:]:
        every = every.unionByName(more)
    met = every.repartition("group").sortWithinPartitions("group", "rest").mapInArrow(run, "word string, near string, near_n bigint")
    return met.distinct()


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Every word of ``words`` (``word``, ``n``) with the form it is a variant of.

    ``n_near`` counts the words one edit away.  The most frequent of them, the
    first in code-point order among equals, is the word's ``form`` if it occurs
    at least ``ratio`` times as often; else ``form`` and ``form_n`` are NULL.
    ``root`` is the last word that forms lead to, the word itself if it has none.
    """
    checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = near_words(words).groupBy(F.col("word").alias("of")).agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    form_n = -F.col("best.col1")
    is_form = form_n >= ratio * F.col("n")
    known = words.join(best, F.col("word") == F.col("of"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, form_n).alias("form_n"),
    ).checkpoint()
    # A form is several times as frequent as its variant, so chains are short; each step doubles how far they are followed.
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        moved = roots.join(further, F.col("root") == F.col("at"), "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            break
    ends = roots.select(F.col("word").alias("from"), "root")
    return known.join(ends, F.col("word") == F.col("from"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
