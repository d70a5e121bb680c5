"""Repeatable uniform draws hashed from a seed, a purpose and a row key.

``F.rand(seed)`` depends on how rows are partitioned; a hash of the row's own
key does not, so every draw here gives the same value for a row whatever the
partitioning, the number of executors or a task retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = float(2**32)


def key_text(c: str | Column) -> Column:
    """Text form of a key: decimal digits for ids, ``yyyy-MM-dd`` for dates."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def uniform(seed: int, purpose: str, key: Column) -> Column:
    """u in [0, 1): first 8 hex digits of md5("seed|purpose|key") over 2^32."""
    text = F.concat(F.lit(f"{seed}|{purpose}|"), key)
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(TWO_TO_32)
