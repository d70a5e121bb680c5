"""Merkle manifest of a dataset: one hash for the whole, and a proof for every document.

Each row is hashed to a leaf.  The leaves of a source, in order, are hashed in
runs of ``WIDTH`` to their parents until one hash is left, the source's subroot;
the subroots are hashed in the same way to the root.  Whoever knows the root can
check a single document with the siblings on its way up, without the others.

A block of ``WIDTH ** LEVELS`` neighbours is one row that keeps each level as
one string of hashes.  Parents are hashes of fixed-width parts of the string,
and a node's siblings are what stands beside it in its part.  The tops of the
blocks are the next, far smaller, set of nodes.  So a source of any size is
spread over many tasks, and none holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.llm.text import let
from roastery.operators.ranking import rank_rows

WIDTH = 3
LEVELS = 6
BLOCK = WIDTH**LEVELS
HEX = 64  # characters of one hash


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf(columns: Sequence[Column]) -> Column:
    """The hash of one row: each value as its length in bytes, a colon and itself, NULL as a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _parents(level: Column) -> Column:
    """The string of the next level: a hash for every ``WIDTH`` hashes, the last of what is left."""
    run = WIDTH * HEX
    starts = F.sequence(F.lit(0), F.floor((F.char_length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)), "")


def _blocks(nodes: DataFrame, done: int) -> DataFrame:
    """One row for each block of ``nodes`` (``tree``, ``place``, ``size``, ``node``, ``row``), with its levels up to its ``top``.

    ``size`` counts the nodes of a tree before the first step, and ``done`` the
    levels that earlier steps have built; a tree stops at its single last node.
    """
    powers = F.array(*[F.lit(WIDTH**k).cast("bigint") for k in range(done, done + LEVELS)])
    steps = F.filter(powers, lambda p: p < F.col("size"))
    members = F.array_sort(F.collect_list(F.struct("place", "node", "row")))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "size").agg(members.alias("members"))
    first = F.array(F.array_join(F.col("members.node"), ""))
    levels = F.aggregate(steps, first, lambda built, _: F.concat(built, F.array(let(F.element_at(built, -1), _parents))))
    return blocks.withColumn("levels", levels).withColumn("top", F.element_at("levels", -1))


def _siblings(levels: Column, at: Column) -> Column:
    """What stands before and behind a block's ``at``-th node and its ancestors in their runs, lowest level first."""

    def beside(level: Column, k: Column) -> Column:
        def cut(own: Column) -> Column:
            start = own - own % WIDTH
            before = F.substring(level, (start * HEX + 1).cast("int"), ((own - start) * HEX).cast("int"))
            behind = F.substring(level, ((own + 1) * HEX + 1).cast("int"), ((start + WIDTH - 1 - own) * HEX).cast("int"))
            return F.struct(before.alias("before"), behind.alias("behind"))

        return let(F.floor(at / F.pow(F.lit(WIDTH), k)).cast("int"), cut)

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _build(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The blocks of every step, from the nodes up to one top for each tree."""
    steps = []
    while True:
        steps.append(_blocks(nodes, LEVELS * len(steps)).checkpoint())
        largest = -(-largest // BLOCK)
        if largest <= 1:
            return steps
        nodes = steps[-1].select("tree", F.col("block").alias("place"), "size", F.col("top").alias("node"), F.lit(None).alias("row"))


def _open(steps: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every node's ``row`` with ``above``'s columns; its ``path`` grows by the siblings inside the tree.

    ``above`` has a row for each ``tree``.
    """
    carried = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(steps):
        over = above.select(F.col("tree").alias("of_tree"), F.col("block").alias("of_block"), "path", *carried)
        joined = blocks.join(over, (F.col("tree") == F.col("of_tree")) & (F.col("block") == F.col("of_block")))
        members = joined.select("tree", "levels", F.posexplode("members").alias("at", "member"), "path", *carried)
        path = F.concat(_siblings(F.col("levels"), F.col("at")), "path")
        above = members.select("tree", F.col("member.place").alias("block"), "member.row", "member.node", path.alias("path"), *carried)
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the place of each row in the hash tree.

    ``leaves`` has ``source``, ``doc_id``, ``leaf`` and any other columns, which
    are kept.  Leaves lie in the order of ``doc_id``, NULL first, then of
    ``leaf``, and sources by name, NULL first.  Added are ``subroot`` (of the
    source), ``root`` and ``path``: from the lowest level to the root, the hashes
    ``before`` and ``behind`` the row's own in its run.  Rows that repeat an id
    have a leaf each.  An empty table gives no rows.
    """
    row = F.struct(*[F.col(c) for c in leaves.columns]).alias("row")
    # The texts are hashed once; from here on only their leaves move.
    named = leaves.select("source", "doc_id", "leaf", row).checkpoint()
    ranked = rank_rows(named, [F.col("doc_id").asc_nulls_first(), F.col("leaf").asc()], group_cols=["source"])
    nodes = ranked.select(
        F.struct("source").alias("tree"), F.col("_rank0").alias("place"), F.col("_group_n").alias("size"), F.col("leaf").alias("node"), "row"
    )
    most = named.groupBy("source").count().agg(F.max("count"), F.count("*")).first()
    documents = _build(nodes, most[0] or 0)

    subroots = rank_rows(documents[-1].select("tree", "top"), [F.col("tree.source").asc_nulls_first()])
    roots = _build(
        subroots.select(
            F.lit(0).alias("tree"), F.col("_rank0").alias("place"), F.col("_group_n").alias("size"), F.col("top").alias("node"), F.struct("tree").alias("row")
        ),
        most[1],
    )
    nothing = F.array().cast("array<struct<before:string,behind:string>>")
    sources = _open(roots, roots[-1].select("tree", F.col("top").alias("root"), nothing.alias("path")))
    over = sources.select("row.tree", F.col("node").alias("subroot"), "root", "path")
    return _open(documents, over).select("row.*", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """One hash for all siblings of a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["behind"])), ""), 256)


def folded(own: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to; that of the manifest only if the row is unchanged."""
    return F.aggregate(path, own, lambda node, s: digest(s["before"], node, s["behind"]))
