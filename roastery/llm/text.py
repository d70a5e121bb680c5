"""Word and text helpers shared by the operators.

A word is a run of characters other than the six ASCII white-space ones.
Python's ``bytes.split()`` splits at exactly these, so Spark expressions and
Python tasks agree on every text.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"


def word_count(text: Column) -> Column:
    """Number of words, 0 for NULL."""
    # Each word and the white space behind it shrink to one mark.
    marks = F.regexp_replace(F.regexp_replace(text, rf"^[{SPACE}]+", ""), rf"{WORD}[{SPACE}]*", ".")
    return F.coalesce(F.char_length(marks), F.lit(0)).cast("bigint")


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
