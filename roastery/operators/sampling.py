"""Seeded draws that label or expand any DataFrame, repeatable at any partitioning.

Each draw hashes (seed, purpose, row key) into u in [0, 1) (see
``roastery.functions.hashing``), so the same row always gets the same value,
on any number of tasks and after any retry.  These turn the shop simulator's
random choices into table operators: weighted labels, uniform dates, random
foreign keys, Poisson counts and row expansion.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions.hashing import key_text, uniform
from roastery.operators.lookup import left_lookup
from roastery.operators.ranking import sequence_numbers


def cumulative_shares(weights: Sequence[float]) -> list[float]:
    """Running sums of weight shares, added from the left in double precision."""
    total = float(sum(weights))
    out, acc = [], 0.0
    for w in weights:
        acc += float(w) / total
        out.append(acc)
    return out


def weighted_choice(u: Column, values: Sequence[str], weights: Sequence[float]) -> Column:
    """The first value whose cumulative share exceeds ``u``; the last if none does."""
    expr = None
    for value, share in zip(values, cumulative_shares(weights)):
        expr = F.when(u < share, value) if expr is None else expr.when(u < share, value)
    return expr.otherwise(values[-1])


def assign_weighted(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    weights: Sequence[float],
    seed: int,
    purpose: str,
) -> DataFrame:
    """Add ``u`` and a weighted ``value`` to every row, keyed by ``key``."""
    u = uniform(seed, purpose, key_text(key))
    return df.withColumn("u", u).withColumn("value", weighted_choice(F.col("u"), values, weights))


def assign_date(df: DataFrame, key: str, start: dt.date, end: dt.date, seed: int, purpose: str) -> DataFrame:
    """Add ``assigned_date``, uniform over the closed range; no rows if it is empty."""
    n_days = (end - start).days + 1
    if n_days <= 0:
        return df.where(F.lit(False)).withColumn("assigned_date", F.lit(None).cast("date"))
    u = uniform(seed, purpose, key_text(key))
    offset = F.floor(u * F.lit(n_days)).cast("int")
    return df.withColumn("assigned_date", F.date_add(F.lit(start), offset))


def sample_foreign_key(
    df: DataFrame,
    key: str,
    targets: DataFrame,
    target_key: str,
    match_rate: float,
    seed: int,
    out_col: str = "linked_id",
) -> DataFrame:
    """Link each row to a uniformly drawn target row, with replacement, or to NULL.

    Targets are numbered 1..m by ``target_key`` with the distributed
    sequence operator; a row keeps a link when u1 < ``match_rate`` and then
    takes the target numbered floor(u2 * m) + 1.  The join on that number is a
    plain hash join, and the unlinked rows skip it so they do not gather.
    """
    numbered = sequence_numbers(
        targets.select(F.col(target_key).alias("_target")).distinct(), [F.col("_target").asc()], seq_col="_pick"
    )
    m = numbered.select(F.count(F.lit(1))).scalar()
    u_link = uniform(seed, "link", key_text(key))
    u_pick = uniform(seed, "pick", key_text(key))
    pick = F.when(u_link < match_rate, (F.floor(u_pick * m.cast("double")) + 1).cast("bigint"))
    drawn = df.withColumn("_pick", pick)
    linked = left_lookup(drawn, numbered, "_pick")
    return linked.drop("_pick").withColumnRenamed("_target", out_col)


def poisson_cdf(rate: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... in double precision, until it stops growing."""
    out, p, acc, k = [], math.exp(-rate), 0.0, 0
    while True:
        acc += p
        out.append(acc)
        k += 1
        p *= rate / k
        if acc >= 1.0 or (k > rate and p < 1e-17):
            return out


def poisson_count(u: Column, rate: Column, rates: Sequence[float]) -> Column:
    """The smallest k with u < P(X <= k), for a rate among ``rates``.

    The CDF of each rate is a literal array; the count is how many of its
    entries are at most u, computed with a higher-order filter.
    """
    expr = None
    for r in rates:
        cdf = F.array(*[F.lit(p) for p in poisson_cdf(r)])
        k = F.size(F.filter(cdf, lambda p: p <= u))
        expr = F.when(rate == F.lit(float(r)), k) if expr is None else expr.when(rate == F.lit(float(r)), k)
    return expr.cast("int")


def poisson_counts(df: DataFrame, key: Column, rate: Column, rates: Sequence[float], seed: int, purpose: str) -> DataFrame:
    """Add ``rate`` and a Poisson ``count`` at that rate to every row."""
    u = uniform(seed, purpose, key)
    return df.withColumn("rate", rate.cast("double")).withColumn("count", poisson_count(u, F.col("rate"), rates))


def expand_rows(df: DataFrame, count: str, index_col: str = "unit_no") -> DataFrame:
    """Each row becomes ``count`` rows numbered 1..count; none for NULL or below 1."""
    n = F.col(count)
    units = F.when(n >= 1, F.sequence(F.lit(1), n))
    return df.withColumn(index_col, F.explode(units))
