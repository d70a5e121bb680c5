"""Splitting and checking CSV text lines with built-in expressions.

Lines are split on commas outside double quotes; a quoted field loses its
enclosing quotes and a doubled quote inside it becomes one quote.  Field
checks return the reason a field does not fit its column, or NULL when it
fits, so the first failing field of a line is a ``coalesce`` away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, unlike $, does not overlook a line end after the value.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
POSITION_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
BOOLEAN_WORDS = ("true", "false")


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Array of field texts, quotes removed; an empty field is empty text.

    A comma separates fields if an even number of quotes follows it.  The line is
    cut at its quotes, so the work grows with its length only.
    """

    def mark(part: Column, quotes_behind: Column) -> Column:
        return F.when(quotes_behind % 2 == 0, F.replace(part, F.lit(","), F.lit('",'))).otherwise(part)

    # Behind each quote then stands a comma if it marks a separator, else an apostrophe.
    from_end = F.transform(F.reverse(F.split(line, '"', -1)), mark)
    fields = F.split(F.array_join(F.reverse(from_end), "\"'"), '",', -1)
    return F.transform(fields, lambda field: unquote(F.replace(field, F.lit("\"'"), F.lit('"'))))


def integer_problem(field: Column, type_: str) -> Column:
    fits = field.rlike(INTEGER_PATTERN) & field.try_cast(type_).isNotNull()
    return F.when(~fits, F.lit("bad_integer"))


def date_problem(field: Column) -> Column:
    fits = field.rlike(DATE_PATTERN) & F.try_to_date(field, "yyyy-MM-dd").isNotNull()
    return F.when(~fits, F.lit("bad_date"))


def amount_problem(field: Column, type_: str) -> Column:
    fits = field.rlike(AMOUNT_PATTERN) & field.try_cast(type_).isNotNull()
    return F.when(~fits, F.lit("bad_amount"))


def position_problem(field: Column) -> Column:
    return F.when(~field.rlike(POSITION_PATTERN), F.lit("bad_position"))


def boolean_problem(field: Column) -> Column:
    return F.when(~F.lower(field).isin(*BOOLEAN_WORDS), F.lit("bad_boolean"))
