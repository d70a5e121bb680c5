"""Surrogate keys for the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(id_col: str | Column) -> Column:
    """Lower-case hex MD5 of an id's plain decimal digits; a NULL id has no key.

    Id 1 gives ``c4ca4238a0b923820dcc509a6f75849b``.  Ids must be integral
    columns: ``1`` and ``1.0`` are different texts and hash differently.
    """
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(column.cast("string"))
