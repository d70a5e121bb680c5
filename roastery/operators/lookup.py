"""Joins of a large table against a dimension.

Two hazards shape these helpers.  Broadcasting is only safe for a side whose
size is known to be small.  The optimizer estimates a table by its compressed
files, and rows of ids are many times larger in memory, so a dimension is
broadcast only when ``IN_MEMORY`` times its estimate is under
``spark.sql.autoBroadcastJoinThreshold`` (no job is run to find out).  Every
other join here is a sort-merge join, as Spark itself would go by the plain
estimate and gather millions of rows in the driver.  And in a shuffled left join all rows with a NULL key
would hash to one task: most orders are anonymous.  So a NULL key is replaced,
for the join only, by a hash of another column of its row; the join condition
still asks for a real key, so these rows match nothing and merely spread over
all tasks.  Hot non-NULL keys (a few heavy buyers) are split by adaptive
execution's skew join, which ``local_session`` and any cluster config should
leave enabled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes in memory for each byte of a compressed file of ids.
IN_MEMORY = 20


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is never broadcast: for tables that grow with the sales."""
    return df.hint("merge")


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """True when the size in memory is surely under the session's broadcast threshold, whatever unit it is set in."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return 0 <= estimated_bytes(df) * IN_MEMORY <= limit


def left_lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str | None = None,
    nulls_possible: bool = True,
) -> DataFrame:
    """Left join ``df.key = dim.dim_key``, keeping every row of ``df``.

    The result has ``df``'s columns followed by ``dim``'s other columns.  A
    dimension estimated small is broadcast.  Otherwise, when ``key`` can be
    NULL, those rows are dealt by the first other column of ``df``.  Pass
    ``nulls_possible=False`` when the key is never NULL, so the join keeps an
    existing partitioning on ``key``.
    """
    dim_key = dim_key or key
    small = is_small(dim)
    left, right = df.alias("_lk_l"), (F.broadcast(dim) if small else shuffled(dim)).alias("_lk_r")
    own, other = F.col(f"_lk_l.`{key}`"), F.col(f"_lk_r.`{dim_key}`")
    on = own == other
    spread_by = next((c for c in df.columns if c != key), None)
    if nulls_possible and not small and spread_by:
        spread = F.xxhash64(F.col(f"_lk_l.`{spread_by}`")).cast(df.schema[key].dataType)
        on = (F.coalesce(own, spread) == other) & own.isNotNull()
    return left.join(right, on, "left").select(
        *[F.col(f"_lk_l.`{c}`").alias(c) for c in df.columns],
        *[F.col(f"_lk_r.`{c}`").alias(c) for c in dim.columns if c != dim_key],
    )
