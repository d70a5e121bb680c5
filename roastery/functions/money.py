"""Decimal money arithmetic: rounding, exact rounded ratios and discount parsing.

Money stays decimal from the raw tables to the outputs.  Spark rounds
decimals half away from zero, which is the rounding the reports promise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(c: str | Column, places: int = 2, type_: str | None = None) -> Column:
    """Round a decimal half away from zero, optionally casting to ``type_``."""
    rounded = F.round(_col(c), places)
    return rounded.cast(type_) if type_ else rounded


def rounded_ratio(amount: str | Column, count: str | Column, type_: str = "decimal(38,2)") -> Column:
    """``amount / count`` rounded to cents half away from zero, computed exactly.

    ``amount`` holds at most two decimals (a sum of rounded amounts).  Plain
    decimal division keeps only six decimals before the final rounding, which
    can round twice and miss by a cent once counts pass ten thousand; integer
    arithmetic on cents does not.  A zero or NULL count gives NULL.
    """
    cents = (_col(amount) * F.lit(100)).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    doubled = F.abs(cents) * 2 + n
    # Integer division done exactly: subtract the remainder before dividing.
    quotient = ((doubled - F.pmod(doubled, n * 2)) / (n * 2)).cast("decimal(38,0)")
    signed = F.when(cents < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, (signed / F.lit(100)).cast(type_))


# The loyalty level ``none`` in any case or spacing means no discount.
NO_DISCOUNT_WORD = "none"
PERCENT_PATTERN = r"^[0-9]+(\.[0-9]+)?%$"


def parse_discount_level(c: str | Column) -> Column:
    """Turn loyalty discount text into a rate of type decimal(5,4).

    White space is removed and case ignored; ``none`` is 0; a decimal number
    followed by ``%`` is that number over 100; NULL, empty or any other text
    (and rates too large for the type) give NULL.
    """
    text = F.lower(F.regexp_replace(_col(c), r"\s", ""))
    number = F.regexp_extract(text, r"^([0-9]+(\.[0-9]+)?)%$", 1).try_cast("decimal(38,18)")
    return (
        F.when(text == NO_DISCOUNT_WORD, F.lit(0).cast("decimal(5,4)"))
        .when(text.rlike(PERCENT_PATTERN), (number / F.lit(100)).try_cast("decimal(5,4)"))
        .otherwise(F.lit(None).cast("decimal(5,4)"))
    )
