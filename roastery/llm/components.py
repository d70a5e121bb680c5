"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest one among them.

    With ``larger`` every node passes its smallest neighbour to those above
    itself, otherwise to those below and to itself (large-star and small-star
    of Kiveris et al., 2014).
    """
    turned = links.select(F.col("v").alias("u"), F.col("u").alias("v"))
    around = links.unionByName(turned) if larger else links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = around.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low"))
    low = low.select("node", F.least("node", "low").alias("low"))
    # Inverted keys make Spark deal both sides anew, and only a fresh shuffle can split a node with very many links.
    joined = around.join(low, F.bitwise_not("u") == F.bitwise_not("node"))
    if larger:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            low.select(F.col("node").alias("u"), F.col("low").alias("v"))
        )
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``u``, ``v``, both integers).

    Each step is written to the checkpoint folder, so the plan stays short and
    a lost executor costs one step.  Steps grow with the logarithm of the
    longest chain.  Links of a node with itself are ignored.
    """
    links = links.where("u <> v").distinct().checkpoint()
    state = None
    while True:
        # The set of links no longer changes when its size and mixed hash don't.
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.crc32(F.concat_ws(",", "u", "v")))).first()
        if now[0] == 0 or now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component"))
            ).distinct()
        state = now
        links = _stars(_stars(links, larger=True), larger=False).checkpoint()
