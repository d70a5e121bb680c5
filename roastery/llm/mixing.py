"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix has as many words as the corpus.  Sources share them by weight, none
beyond ``max_passes`` times its own size.  The words are allocated in equal
blocks: a source's target divided by 1, 3, 5, ... gives its quotients, and the
highest quotients of all sources win a block each.  The blocks of a source are
allocated to its shards in the same way.  In a shard documents lie in seeded
order; whole passes take every block, and the rest is a run of blocks from a
seeded start, so that few documents are cut.

Everything is a join, an aggregate or a window over at most one shard's part
of a source.  Tables with a row for each source or shard stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.text import SPACE, WORD, word_count
from roastery.session import checkpoint_dir

BUCKETS = 1 << 16  # parts of a source; one task orders the documents of a part


def source_targets(sources: DataFrame, weights: Sequence[int], max_passes: int) -> DataFrame:
    """Add ``target`` to one row for each source (``source``, ``source_size``).

    ``weights`` repeat over the sources in code-point order, NULL last.  What a
    source can't take is shared among the others by weight: all stop at the
    same number of words for each unit of weight, or at their own limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    table = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sources.withColumn("weight", table[(F.row_number().over(by_name) - 1) % len(weights)])
        .withColumn("most", max_passes * F.col("source_size").cast("double"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        # Counting too many sources as stopped only lowers the level, so the highest possible one is right.
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")))
        .drop("weight", "most", "left", "level")
    )


def apportion(parties: DataFrame, votes: str, seats: Column, tie: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Add ``won``: how many of ``seats`` each row of ``parties`` gets by highest quotients.

    ``tie`` orders rows with equal quotients and ``within`` names the columns
    of separate elections.  With n rows, the lowest quotient that wins lies
    between total / (seats + n / 2) and total / (seats - n / 2) votes a seat,
    so only about 3 n quotients are compared, however many seats there are.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    half = F.count(F.lit(1)).over(group) / 2
    known = parties.withColumns({"_seats": seats, "_total": F.sum(votes).over(group), "_half": half})
    share = F.when(F.col("_total") > 0, F.col(votes) / F.col("_total")).otherwise(0.0)
    known = known.withColumns(
        {
            "_sure": F.greatest(F.lit(0), F.floor(share * (F.col("_seats") - F.col("_half")) + 0.5) - 1).cast("bigint"),
            "_most": F.when(share > 0, F.floor(share * (F.col("_seats") + F.col("_half")) + 0.5) + 1).otherwise(0).cast("bigint"),
        }
    ).withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
    seat = F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most"))))
    order = group.orderBy(F.desc_nulls_last("_quotient"), *[F.col(c).asc_nulls_last() for c in tie])
    wins = F.col("_quotient").isNotNull() & (F.col("_place") <= F.col("_open"))
    return (
        known.withColumn("_seat", seat)
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") - 1))
        .withColumn("_place", F.row_number().over(order))
        .groupBy(*parties.columns)
        .agg((F.first("_sure") + F.count(F.when(wins, 1))).alias("won"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    max_passes: int = 3,
    block_words: int = 8,
    shard_words: int = 500_000,
    seed: int = 17,
) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``, ``source``) with what the mix takes of it.

    Columns: ``row`` (the input row), ``size`` (words), ``source_size``,
    ``target`` (of its source), ``passes`` (times it is taken whole), ``parts``
    (ranges of words taken once more, as ``start`` and ``end``) and ``taken``
    (words in all).  A NULL or blank text has size 0 and nothing is taken; a
    NULL source is a source of its own.  Rows with equal ids are all mixed.
    Reruns give the same mix.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sized = docs.select(
        F.struct(*[F.col(c) for c in docs.columns]).alias("row"),
        "source",
        # Equal for two NULL sources, so a join on it needs no second shuffle of the texts.
        F.struct("source").alias("key"),
        word_count(F.col("text")).alias("size"),
        # The text counts too, so that rows without an id spread.
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"),
    ).withColumn("bucket", F.pmod(F.xxhash64("draw"), F.lit(BUCKETS)))
    # At most BUCKETS rows a source; all allocation below works on this table.
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")).checkpoint()

    sources = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_passes)
    all_blocks = F.round(F.sum("source_size").over(Window.partitionBy(F.lit(0))) / block_words).cast("bigint")
    sources = apportion(sources, "target", all_blocks, ["source"]).withColumnRenamed("won", "source_blocks")

    n_shards = F.least(F.lit(BUCKETS), F.ceil(F.col("source_size") / shard_words)).cast("bigint")
    named = sources.withColumnRenamed("source", "name")
    placed = buckets.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = placed.withColumn("shard", F.col("bucket") % F.greatest(n_shards, F.lit(1)))
    shards = placed.groupBy("source", "shard").agg(F.sum("words").alias("shard_words"), F.first("source_blocks").alias("source_blocks"))
    shards = apportion(shards, "shard_words", F.col("source_blocks"), ["shard"], ["source"])
    shards = shards.select(
        F.col("source").alias("name"), F.col("shard").alias("of_shard"), F.col("shard_words").cast("double").alias("shard_words"), "won"
    ).withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("shard_words") / block_words)).cast("bigint"))
    quota = F.least("won", max_passes * F.col("blocks"))
    first = F.pmod(F.xxhash64("name", "of_shard", F.lit(seed)), F.col("blocks"))
    block = F.col("shard_words") / F.col("blocks")
    shards = shards.withColumns(
        {
            "passes": F.floor(quota / F.col("blocks")),
            "from": F.round(first * block).cast("bigint"),
            "to": F.round((first + quota % F.col("blocks")) * block).cast("bigint"),
        }
    )
    in_shard = Window.partitionBy("source", "shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        placed.withColumn("offset", F.coalesce(F.sum("words").over(in_shard), F.lit(0)))
        .join(shards, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("of_shard")))
        .select(
            F.struct("source").alias("of_key"), F.col("bucket").alias("of_bucket"), "offset", "source_size", "target",
            "passes", "from", "to", F.col("shard_words").cast("bigint").alias("around"),
        )
        .checkpoint()
    )

    before = Window.partitionBy("key", "bucket").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = sized.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    laid = laid.join(plan, (F.col("key") == F.col("of_key")) & (F.col("bucket") == F.col("of_bucket")))
    start = F.col("offset") + F.col("before")

    def part(turn: int) -> Column:
        """The document's words inside the run, which may go on from the shard's first word."""
        shift = turn * F.col("around")
        return F.struct(
            F.greatest(F.lit(0), F.col("from") - shift - start).cast("bigint").alias("start"),
            F.least("size", F.col("to") - shift - start).cast("bigint").alias("end"),
        )

    parts = F.filter(F.array(part(0), part(1)), lambda p: p["end"] > p["start"])
    more = F.aggregate("parts", F.lit(0).cast("bigint"), lambda total, p: total + p["end"] - p["start"])
    return laid.withColumn("parts", parts).select(
        "row", "size", "source_size", "target", "passes", "parts", (F.col("passes") * F.col("size") + more).alias("taken")
    )


def mixed_documents(docs: DataFrame, **settings: object) -> DataFrame:
    """The mix as rows with the columns of ``docs``: a document taken k times gives k rows.

    A part of a document keeps the white space between its words; ``n_chars``,
    where ``docs`` has it, is the length of what is left.
    """
    mixed = mix_sources(docs, **settings)
    text = F.col("row.text")
    whole = F.array_repeat(text, F.col("passes").cast("int"))
    pieces = F.when(F.size("parts") > 0, F.regexp_extract_all(text, F.lit(f"[{SPACE}]*{WORD}"), F.lit(0)))
    cut = F.transform(
        F.col("parts"),
        lambda p: F.when(p["end"] - p["start"] == F.col("size"), text).otherwise(
            F.array_join(F.slice(F.col("pieces"), (p["start"] + 1).cast("int"), (p["end"] - p["start"]).cast("int")), "")
        ),
    )
    texts = mixed.where("taken > 0").withColumn("pieces", pieces).select("row", F.explode(F.concat(whole, cut)).alias("part"))
    changed = {"text": F.col("part"), "n_chars": F.char_length("part").cast("bigint")}
    return texts.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
