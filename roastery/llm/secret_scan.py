"""Secret scanning: known key formats, and strings too random to be words.

Three patterns find keys by their form.  Beyond these, a window slides over
every long string of one character class and the Shannon entropy of its
characters is kept up to date from their counts: each step takes one character
out and one in.  A string whose busiest window is random enough is reported.
What the allow list knows as harmless is cut out first, together with the path
segment it stands in, so a key further down the same path is still found.  Each
part between slashes, dashes and underscores is judged by itself: addresses,
file paths and package names are made of short words, a key is not.

All of it is built from Spark SQL functions.  No pattern matches a line break.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.llm.text import let

LONG = "bigint"


class KeyFormat(NamedTuple):
    """``group`` of a match needs ``least`` characters; shorter matches are dropped, but use up their text."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


class RandomString(NamedTuple):
    """Strings of the characters in ``alphabet`` with over ``bits`` of entropy in some window."""

    kind: str
    pattern: str
    alphabet: str
    window: int
    bits: float


KEY_FORMATS = (
    KeyFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    # Both match a whole run of the class or nothing, so the least length can stand in the pattern.
    KeyFormat("access", r"AKIA[A-Z0-9]{12,}"),
    KeyFormat("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)

# Both need a digit and a letter, which ordinary long words don't have.
RANDOM_STRINGS = (
    RandomString("random_hex", r"(?<![0-9A-Fa-f])(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{24,}", "0123456789abcdef", 24, 3.0),
    RandomString(
        "random_base64",
        r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
        20,
        3.7,
    ),
)

# Strings that look random and are public: UUIDs, alphabets and counting digits, and what names itself a sample.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)0123456789|abcdefghij",
    r"(?i)example|sample|placeholder|changeme|dummy",
)


def _running(values: Column, start: Column) -> Column:
    """Running totals of a short array of longs, from ``start`` on."""
    empty = F.struct(start.cast(LONG).alias("sum"), F.array().cast(f"array<{LONG}>").alias("all"))
    return F.aggregate(
        values,
        empty,
        lambda a, v: F.struct((a["sum"] + v).alias("sum"), F.concat(a["all"], F.array(a["sum"] + v)).alias("all")),
        lambda a: a["all"],
    )


def running_totals(values: Column, block: int = 256) -> Column:
    """Running totals of an array of longs; blocks keep the cost of growing arrays in proportion to its size."""

    def blocks(v: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / block).cast("int"))
        return F.transform(starts, lambda i: F.slice(v, i * block + 1, F.lit(block)))

    def joined(parts: Column) -> Column:
        sums = F.transform(parts, lambda p: F.aggregate(p, F.lit(0).cast(LONG), lambda a, v: a + v))
        before = F.concat(F.array(F.lit(0).cast(LONG)), _running(sums, F.lit(0)))
        # There is one more running total than there are blocks.
        known = F.slice(before, F.lit(1), F.size(parts))
        return F.flatten(F.zip_with(parts, known, _running))

    return F.when(F.size(values) > 0, let(let(values, blocks), joined)).otherwise(F.array().cast(f"array<{LONG}>"))


def located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as ``start``, ``end`` (in characters, end exclusive) and ``match``.

    The pieces between the matches give the places.
    """
    both = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between")
    )

    def places(b: Column) -> Column:
        widths = F.transform(
            F.arrays_zip(b["found"].alias("f"), F.slice(b["between"], F.lit(1), F.size(b["found"])).alias("g")),
            lambda z: (F.char_length(z["f"]) + F.char_length(z["g"])).cast(LONG),
        )
        return F.zip_with(
            b["found"],
            running_totals(widths),
            lambda m, end: F.struct((end - F.char_length(m)).alias("start"), end.alias("end"), m.alias("match")),
        )

    nothing = F.array().cast(f"array<struct<start:{LONG},end:{LONG},match:string>>")
    return F.when(text.rlike(pattern), let(both, places)).otherwise(nothing)


def window_entropy(string: Column, alphabet: str, window: int) -> Column:
    """The largest Shannon entropy, in bits, of ``window`` characters in a row; 0 for a shorter string."""

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def slide(places: Column) -> Column:
        start = F.struct(
            F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("most")
        )

        def step(state: Column, i: Column) -> Column:
            def moved(both: Column) -> Column:
                # Out goes the character that leaves the window, then in comes the next one.
                n_out = F.when(both["out"] > 0, F.get(state["counts"], both["out"] - 1)).otherwise(0)
                n_in = F.get(state["counts"], both["in"] - 1) - F.when(both["in"] == both["out"], 1).otherwise(0)
                total = state["weight"] + weight(n_out - 1) - weight(n_out) + weight(n_in + 1) - weight(n_in)
                counts = F.transform(
                    state["counts"],
                    lambda n, k: n + (k + 1 == both["in"]).cast("int") - (k + 1 == both["out"]).cast("int"),
                )
                bits = F.when(i >= window, F.lit(math.log2(window)) - total / window).otherwise(0.0)
                return F.struct(counts.alias("counts"), total.alias("weight"), F.greatest(state["most"], bits).alias("most"))

            leaving = F.when(i > window, F.get(places, i - window - 1)).otherwise(0)
            return let(F.struct(F.get(places, i - 1).alias("in"), leaving.alias("out")), moved)

        return F.aggregate(F.sequence(F.lit(1), F.size(places)), start, step, lambda s: s["most"])

    places = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(alphabet), c))
    return F.when(F.char_length(string) >= window, let(F.filter(places, lambda p: p > 0), slide)).otherwise(0.0)


def _spans(matches: Column, order: int, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"], F.lit(order).alias("order"), m["end"], F.lit(kind).alias("kind")))


def _long_enough(form: KeyFormat) -> Callable[[Column], Column]:
    return lambda m: F.char_length(F.regexp_extract(m["match"], form.pattern, form.group)) >= form.least


def _random(kind: RandomString, between: str) -> Callable[[Column], Column]:
    # The alphabet has small letters only where case carries nothing.
    fold = F.lower if kind.alphabet == kind.alphabet.lower() else (lambda c: c)

    def is_random(piece: Column) -> Column:
        return piece.rlike(kind.pattern) & (window_entropy(fold(piece), kind.alphabet, kind.window) > kind.bits)

    return lambda m: F.exists(F.split(m["match"], between, -1), is_random)


def key_spans(text: Column, formats: Sequence[KeyFormat] = KEY_FORMATS) -> Column:
    """Spans (``start``, ``order``, ``end``, ``kind``) of the key formats, by start, then in the order of ``formats``."""
    found = []
    for order, form in enumerate(formats):
        matches = located(text, form.pattern)
        found.append(_spans(F.filter(matches, _long_enough(form)) if form.least > 1 else matches, order, form.kind))
    return F.array_sort(F.concat(*found))


def random_spans(
    text: Column, first_order: int, strings: Sequence[RandomString] = RANDOM_STRINGS, allowed: Sequence[str] = ALLOWED
) -> Column:
    """Spans of strings with a random part outside the path segments in which a pattern of ``allowed`` matches."""
    # Matches start only where a segment does, which keeps the search linear in long strings.
    harmless = rf"(?<![^/])[^/]*?(?:{'|'.join(f'(?:{p})' for p in allowed)})[^/]*+|[/_-]"
    found = [
        _spans(F.filter(located(text, kind.pattern), _random(kind, harmless)), order, kind.kind)
        for order, kind in enumerate(strings, first_order)
    ]
    return F.array_sort(F.concat(*found))


def find_secrets(text: Column) -> Column:
    """``keys`` and ``random``: the two lists of spans in a text, NULL counting as empty.

    A random string inside a key is not listed again.
    """
    text = F.coalesce(text, F.lit(""))
    both = F.struct(key_spans(text).alias("keys"), random_spans(text, len(KEY_FORMATS)).alias("random"))

    def apart(b: Column) -> Column:
        new = F.filter(
            b["random"], lambda r: ~F.exists(b["keys"], lambda k: (k["start"] <= r["start"]) & (k["end"] >= r["end"]))
        )
        return F.struct(b["keys"].alias("keys"), new.alias("random"))

    return let(both, apart)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _mask(line: Column, mask: str) -> Column:
    def cut(spans: Column) -> Column:
        start = F.struct(F.lit(0).cast(LONG).alias("at"), F.lit("").alias("done"))

        def step(state: Column, s: Column) -> Column:
            gap = F.substring(line, (state["at"] + 1).cast("int"), F.greatest(F.lit(0), s["start"] - state["at"]).cast("int"))
            inside = s["start"] < state["at"]  # overlaps a span that is masked already
            return F.struct(
                F.greatest(state["at"], s["end"]).alias("at"),
                F.when(inside, state["done"]).otherwise(F.concat(state["done"], gap, F.lit(mask))).alias("done"),
            )

        def rest(state: Column) -> Column:
            return F.concat(state["done"], F.substring(line, (state["at"] + 1).cast("int"), F.char_length(line)))

        return F.aggregate(spans, start, step, rest)

    return let(find_secrets(line), lambda f: cut(F.array_sort(F.concat(f["keys"], f["random"]))))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; no row is dropped.

    Overlapping spans become one mask.  ``n_chars``, where ``docs`` has it, is
    the length of the new text of a changed row.  NULL stays NULL.
    """
    patterns = "|".join(f"(?:{p.pattern})" for p in (*KEY_FORMATS, *RANDOM_STRINGS))
    text = F.col("text")
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.when(line.rlike(patterns), _mask(line, mask)).otherwise(line))
    clean = F.when(text.rlike(patterns), F.array_join(lines, "\n")).otherwise(text)
    row = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), clean.alias("clean"))
    same = F.col("clean").eqNullSafe(F.col("row.text"))
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(same, F.col("row.n_chars")).otherwise(F.char_length("clean").cast(LONG))
    return row.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
