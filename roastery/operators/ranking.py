"""Distributed global ranking: row numbers and n-tiles without a single-task window.

An un-partitioned ``Window.orderBy`` moves every row into one task.  Here rows
are range-partitioned on the full sort key, sorted inside each partition and
written once as Parquet to a fresh folder under the shared checkpoint folder
(range bounds are sampled, so the layout must be pinned before it is
counted).  Reading it back, each row knows its file and its position in that
file (``_metadata.row_index``); files carry the number of their task, and its
order is the range order.  Counting rows per (file, group) gives a small table whose
running offsets, added to a row's position, are its exact zero-based rank.
Ties never pile up in one task because the sort key always ends in a unique
column, and the written table survives the loss of any executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.session import scratch_path, shuffle_partitions, shuffles_cleaned


def _idiv(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs, exact."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def task_number(file_name: Column) -> Column:
    """The number of the task that wrote a Parquet part file, whatever its number of digits."""
    return F.regexp_extract(file_name, r"^part-(\d+)", 1).cast("bigint")


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    group_cols: Sequence[str] = (),
    partitions: int | None = None,
    rank_col: str = "_rank0",
    size_col: str = "_group_n",
) -> DataFrame:
    """Add the zero-based rank of each row within its group, and the group size.

    ``order_by`` holds sort expressions (``F.col("x").desc()`` and so on) and
    must end in a column that is unique within a group, so that the order is
    total and the result does not depend on the partitioning.  Groups are few:
    every task gets the offsets of all of them.
    """
    spark = df.sparkSession
    n_parts = partitions or shuffle_partitions(spark)
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order_by)
    pinned_at = scratch_path(spark, "ranking")
    # One file a task, whatever the session's limit on file sizes: positions are counted per task.
    in_order = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    with shuffles_cleaned(spark):
        in_order.write.option("maxRecordsPerFile", 0).parquet(pinned_at)
    numbered = (
        spark.read.schema(df.schema)
        .parquet(pinned_at)
        .withColumn("_file", task_number(F.col("_metadata.file_name")))
        .withColumn("_pos", F.col("_metadata.row_index"))
    )
    gcols = list(group_cols)
    runs = numbered.groupBy("_file", *gcols).agg(
        F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_run_n")
    )
    by_group = Window.partitionBy(*[F.col(g) for g in gcols]) if gcols else Window.partitionBy(F.lit(0))
    runs = runs.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_run_n").over(by_group.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).withColumn(size_col, F.sum("_run_n").over(by_group))
    runs = runs.select(
        F.col("_file").alias("_r_file"),
        *[F.col(g).alias(f"_r_{g}") for g in gcols],
        "_first_pos",
        "_offset",
        F.col(size_col).alias("_r_size"),
    )
    cond = [F.col("_file") == F.col("_r_file")] + [F.col(g).eqNullSafe(F.col(f"_r_{g}")) for g in gcols]
    joined = numbered.join(F.broadcast(runs), cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_pos") - F.col("_first_pos")).cast("bigint").alias(rank_col),
        F.col("_r_size").cast("bigint").alias(size_col),
    )


def tile_of(rank0: Column, n: Column, tiles: int) -> Column:
    """The ``NTILE(tiles)`` number of zero-based rank ``rank0`` among ``n`` rows.

    With q = n div tiles and r = n mod tiles the first r tiles hold q + 1 rows
    and the rest q rows, as SQL's NTILE assigns them.
    """
    k = F.lit(tiles).cast("bigint")
    q = _idiv(n, k)
    r = F.pmod(n, k)
    big = r * (q + 1)
    return (
        F.when(rank0 < big, _idiv(rank0, q + 1) + 1)
        .otherwise(r + _idiv(rank0 - big, F.greatest(q, F.lit(1).cast("bigint"))) + 1)
        .cast("int")
    )


def quantile_tiles(
    df: DataFrame,
    key: str,
    scores: dict[str, tuple[str, bool]],
    tiles: int = 5,
    group_cols: Sequence[str] = (),
    partitions: int | None = None,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add one n-tile column per entry of ``scores`` to every row of ``df``.

    ``scores`` maps an output column to ``(value column, descending)``.
    Ascending orders put NULL values first and descending orders put them
    last, as SQL does by default; ties break by ``key`` ascending.  ``key`` is
    unique within a group.  All scores are ranked in one range-partitioned
    pass: each row is exploded once per score, ranked within (group, score)
    and folded back to one row per key.  Of the other columns only those in
    ``carry`` are kept, all by default; each one is sorted along with every score.
    """
    names = list(scores)
    gcols = list(group_cols)
    carried = [c for c in df.columns if c not in gcols and c != key and (carry is None or c in carry)]
    value_type = "decimal(38,6)"
    copies = []
    for i, name in enumerate(names):
        value_col, descending = scores[name]
        v = F.col(value_col).cast(value_type)
        # Nulls first ascending, last descending: encode that in a leading flag
        # so that every score sorts ascending on (flag, value).
        null_rank = F.when(v.isNull(), F.lit(2 if descending else 0)).otherwise(F.lit(1))
        copies.append(
            F.struct(
                F.lit(i).alias("_score"),
                null_rank.alias("_null_rank"),
                (-v if descending else v).alias("_value"),
            )
        )
    # One row per (input row, score) from a single pass over ``df``.
    stacked = df.select(*gcols, key, *carried, F.explode(F.array(*copies)).alias("_s")).select(
        *gcols, key, *carried, "_s._score", "_s._null_rank", "_s._value"
    )
    ranked = rank_rows(
        stacked,
        [F.col("_null_rank").asc(), F.col("_value").asc_nulls_first(), F.col(key).asc()],
        group_cols=gcols + ["_score"],
        partitions=partitions,
    )
    with_tiles = ranked.withColumn("_tile", tile_of(F.col("_rank0"), F.col("_group_n"), tiles))
    # Every stacked copy of a row carries the same values, so any copy will do.
    return with_tiles.groupBy(*gcols, key).agg(
        *[F.first(c).alias(c) for c in carried],
        *[F.max(F.when(F.col("_score") == i, F.col("_tile"))).alias(name) for i, name in enumerate(names)],
    )


def sequence_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    seq_col: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Gap-free numbers from 1 along a total order, whatever the partitioning."""
    ranked = rank_rows(df, order_by, partitions=partitions)
    return ranked.withColumn(seq_col, F.col("_rank0") + 1).drop("_rank0", "_group_n")
