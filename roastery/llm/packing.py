"""Packing documents into training sequences by first-fit decreasing.

A document's token ids, closed by an end id, are cut into full sequences and a
tail.  Tails go longest first into the first sequence with room for them; a
tournament tree over the sequences' room finds it in logarithmic time.  What
room is left is then closed with the contents of the emptiest sequences, cut
to size, and the last one is split into sequences whose lengths are powers of
two, which need no padding.

Documents are dealt at random to tasks and packed there in groups of bounded
size, so no group depends on another.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 0
# How the vocabulary's makers split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

Piece = tuple[int, int, int]  # document, start, length


@cache
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose ranks ``path`` holds, one base64 token and its id a line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


# From about a million characters on, white space in a row is too much for the split pattern's backtracking.
LONG_SPACE = 100_000


@cache
def plain_bpe(path: str) -> Tokenizer:
    """The same tokenizer in a slower library that takes any text, from the ``.json`` file beside ``path``."""
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def token_ids(vocabulary: str, text: str | None) -> np.ndarray:
    """The ids of a whole text and the end id; NULL counts as empty."""
    text = text or ""
    if len(text) >= LONG_SPACE and any(len(space) >= LONG_SPACE for space in re.findall(r"\s+", text)):
        ids = plain_bpe(vocabulary).encode(text, add_special_tokens=False).ids
    elif "<|" in text:
        ids = byte_bpe(vocabulary).encode(text, allowed_special="all")
    else:
        ids = byte_bpe(vocabulary).encode_ordinary(text)
    return np.array([*ids, END_ID], "<u4")


class Room:
    """A tournament tree: each node holds the larger room of its two children, each leaf that of one sequence."""

    def __init__(self, n: int, size: int) -> None:
        self.leaves = 1 << max(0, n - 1).bit_length()
        self.most = [size] * (2 * self.leaves)

    def first_fit(self, length: int) -> int:
        """Take ``length`` from the first sequence with room for it and return its number."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.most[node] < length:
                node += 1
        found = node - self.leaves
        self.most[node] -= length
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return found


def close_gaps(open_bins: list[list[Piece]], size: int) -> list[list[Piece]]:
    """Fill the fullest sequences with pieces of the emptiest, cut to fit; all but the last one come out full."""
    room = {i: size - sum(p[2] for p in b) for i, b in enumerate(open_bins)}
    order = sorted(room, key=lambda i: (room[i], i))
    low, high = 0, len(order) - 1
    while low < high:
        into, out = open_bins[order[low]], open_bins[order[high]]
        while out and room[order[low]]:
            doc, start, length = out.pop()
            taken = min(length, room[order[low]])
            into.append((doc, start + length - taken, taken))
            room[order[low]] -= taken
            if taken < length:
                out.append((doc, start, length - taken))
        high -= not out
        low += not room[order[low]]
        if out:
            room[order[high]] = size - sum(p[2] for p in out)
    return [b for b in open_bins if b]


def split_by_powers(pieces: list[Piece]) -> list[list[Piece]]:
    """Deal the pieces of one sequence to sequences whose lengths are different powers of two."""
    total = sum(p[2] for p in pieces)
    todo, bins = pieces[::-1], []
    for power in (1 << k for k in reversed(range(total.bit_length())) if total >> k & 1):
        bins.append([])
        while power:
            doc, start, length = todo.pop()
            taken = min(length, power)
            bins[-1].append((doc, start, taken))
            power -= taken
            if taken < length:
                todo.append((doc, start + taken, length - taken))
    return bins


def pack(lengths: list[int], size: int) -> list[list[Piece]]:
    """Sequences of at most ``size`` tokens that hold each document's tokens once."""
    full = [[(i, start, size)] for i, n in enumerate(lengths) for start in range(0, n - size + 1, size)]
    tails = sorted(((n % size, i) for i, n in enumerate(lengths) if n % size), key=lambda t: (-t[0], t[1]))
    room, bins = Room(len(tails), size), [[] for _ in tails]
    for length, i in tails:
        bins[room.first_fit(length)].append((i, lengths[i] - length, length))
    filled = [sum(p[2] for p in b) == size for b in bins]
    full += [b for b, f in zip(bins, filled, strict=True) if f]
    for part in close_gaps([b for b, f in zip(bins, filled, strict=True) if b and not f], size):
        full += [part] if sum(p[2] for p in part) == size else split_by_powers(part)
    return full


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, size: int = 1024, group_docs: int = 4096, group_tokens: int = 8_000_000, seed: int = 23
) -> DataFrame:
    """One row for each piece of a document (``doc_id``, ``text``) in a sequence.

    ``start`` counts the document's ids before the piece, ``offset`` those
    before it in its sequence; ``ids_crc32`` is the CRC-32 of its ids as
    little-endian 32-bit numbers and ``doc_tokens`` the document's number of
    ids with the end id.  ``vocabulary`` is a file of token ranks that every
    executor can open, by default ``byte_bpe_50k.tiktoken`` in the folder that
    TOKENIZER_DIR names; the same vocabulary for ``tokenizers`` lies beside it as
    ``.json``.  A NULL or empty text is its end id alone.  Rows with
    equal ids are packed each on its own.  A group ends at ``group_docs``
    documents or ``group_tokens`` tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        sequence = TaskContext.get().partitionId() << 32
        names, ids, tokens = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in pack([len(x) for x in ids], size):
                offset = 0
                for i, start, length in pieces:
                    rows.append((names[i], start, length, zlib.crc32(ids[i][start : start + length]), len(ids[i]), sequence, offset))
                    offset += length
                sequence += 1
            types = [pa.int64()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], columns)

        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                names.append(name)
                ids.append(token_ids(ranks, text.as_py()))
                tokens += len(ids[-1])
                if len(ids) >= group_docs or tokens >= group_tokens:
                    yield packed()
                    names, ids, tokens = [], [], 0
        if ids:
            yield packed()

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    # Sorting makes a task that runs again see its rows in the same order.
    dealt = docs.select("doc_id", "text", F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"))
    return (
        dealt.repartition("draw")
        .sortWithinPartitions("draw", "doc_id")
        .select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .mapInArrow(run, ", ".join(f"`{c}` bigint" for c in columns))
    )
