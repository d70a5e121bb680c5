"""Near-duplicate documents by SimHash fingerprints and Burkhard-Keller trees.

A fingerprint has a bit set where more than half of the document's shingle
hashes have it.  Documents whose fingerprints differ in at most ``radius``
bits are linked, and linked documents form a group.

Equal fingerprints are folded into one before any search, so a group of
thousands of exact copies costs one row.  The rest is dealt to shards: the 64
bits are cut into ``radius + 2`` blocks, and two fingerprints within the
radius agree in at least two of these, so each pair meets in the shard of some
pair of blocks.  Every shard builds a tree whose children are keyed by their
distance to the parent and follows only the edges that the triangle inequality
leaves open.  Trees stay in the task that builds them; nothing that grows with
the corpus is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.components import connected_components
from roastery.llm.text import utf8
from roastery.session import checkpoint_dir

HASH_SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text, A-Z taken as a-z.

    A text of fewer than ``shingle`` words is one shingle; one without words,
    and NULL, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            digest(joined[a:b], HASH_SEED)
            for a, b in zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
        ],
        "<u8",
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Sums of up to 255 rows fit a byte, which keeps the long first sum narrow.
    whole = len(bits) // 255 * 255
    counts = bits[whole:].sum(axis=0, dtype=np.int64)
    counts += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in utf8(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


class BKTree:
    """A Burkhard-Keller tree over 64-bit fingerprints."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while (distance := (node[0] ^ value).bit_count()) in node[1]:
            node = node[1][distance]
        node[1][distance] = (value, {})

    def within(self, value: int, radius: int) -> list[int]:
        """Every stored fingerprint at most ``radius`` bits away."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            stored, children = open_nodes.pop()
            distance = (stored ^ value).bit_count()
            if distance <= radius:
                found.append(stored)
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])
        return found


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the groups of one shard: each member with one other, never all pairs."""
    tree, parent = BKTree(), {}

    def root(v: int) -> int:
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for value in values:
        parent[value] = value
        for near in tree.within(value, radius):
            a, b = root(near), root(value)
            if a != b:
                parent[b] = a
                yield near, value
        tree.add(value)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``u``, ``v``) that join all of ``prints`` within ``radius`` bits into their groups.

    ``prints`` holds distinct values in ``fingerprint``.
    """
    n_blocks = radius + 2
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    shards = []
    for number, pair in enumerate(combinations(range(n_blocks), 2)):
        mask = sum(((1 << edges[i + 1]) - 1) & ~((1 << edges[i]) - 1) for i in pair)
        signed = mask - (1 << 64) if mask >> 63 else mask
        shards.append(F.struct(F.lit(number).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bits")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero((rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [rows.shape[1]]))
            several = ends - starts > 1
            found = [
                link
                for a, b in zip(starts[several].tolist(), ends[several].tolist(), strict=True)
                for link in shard_links(rows[2, a:b].view(np.uint64).tolist(), radius)
            ]
            both = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["u", "v"])

        for batch in batches:
            rows = np.stack([np.asarray(batch[c]).astype(np.int64) for c in ("pair", "bits", "fingerprint")])
            rest = np.concatenate((rest, rows), axis=1)
            if not rest.shape[1]:
                continue
            # The last shard may go on in the next batch.
            last = (rest[0] == rest[0, -1]) & (rest[1] == rest[1, -1])
            whole = rest.shape[1] - int(last.sum())
            if whole:
                yield links(rest[:, :whole])
                rest = rest[:, whole:]
        if rest.shape[1]:
            yield links(rest)

    return (
        prints.select(F.explode(F.array(*shards)).alias("shard"), "fingerprint")
        .select("shard.pair", "shard.bits", "fingerprint")
        .repartition("pair", "bits")
        .sortWithinPartitions("pair", "bits", "fingerprint")
        .mapInArrow(run, "u bigint, v bigint")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts
    that are NULL or without words share fingerprint 0 and so form a group.
    Rows with the same id are treated each by its own text; a NULL id never
    names a group unless the group has no other.  Only ``doc_id`` and ``text``
    are read.
    """
    checkpoint_dir(docs.sparkSession)
    # Hashing the texts is the costly part: its result is kept, not repeated.
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    ids = rooted.groupBy(F.col("root").alias("root_of")).agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(ids, F.col("root") == F.col("root_of")).select(F.col("fingerprint").alias("print"), "component_id")
    return prints.join(labels, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` that stay: of each group of near duplicates, the one with the smallest id.

    NULL ids come last, and of rows with the same id the one whose text sorts
    first stays.  Every group keeps exactly one row, also where groups share an
    id or have none.
    """
    text = F.coalesce("text", F.lit(""))
    # Ids may repeat or be NULL, so a document is known by its id and its text; only the digest of the text travels.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))
    grouped = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, radius)
    first = grouped.where(F.col("doc_id.id").eqNullSafe(F.col("component_id.id")))
    first = first.select(F.col("doc_id").alias("key"), F.col("component_id").alias("group")).distinct()
    rows = docs.select(key.alias("key"), text.alias("order"), F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    return rows.join(first, "key").groupBy("group").agg(F.min_by("row", "order").alias("row")).select("row.*")
