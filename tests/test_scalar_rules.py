"""Scalar rules checked on generated values against plain-Python Decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roastery.functions.csv_text import split_fields
from roastery.functions.keys import surrogate_key
from roastery.functions.money import parse_discount_level, rounded_ratio


def python_ratio(cents: int, n: int) -> Decimal:
    return (Decimal(cents) / 100 / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_rounded_ratio_is_exact(spark, pairs):
    # Many pairs sit next to a half cent, where six-decimal division rounds twice.
    pairs = pairs + [(2 * n * k + n, 2 * n) for k, n in [(7, 20011), (123, 99991)]]
    rows = [(Decimal(c) / 100, n) for c, n in pairs]
    df = spark.createDataFrame(rows, "amount decimal(38,2), n long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("amount"), F.col("n"))).collect()]
    assert got == [python_ratio(c, n) for c, n in pairs]


def python_level(text):
    if text is None:
        return None
    t = "".join(ch for ch in text if not ch.isspace()).lower()
    if t == "none":
        return Decimal(0)
    if t.endswith("%") and t[:-1] and all(c.isdigit() or c == "." for c in t[:-1]) and t[:-1].count(".") <= 1:
        body = t[:-1]
        if body.startswith(".") or body.endswith("."):
            return None
        value = Decimal(body) / 100
        return value if value < 10 else None
    return None


LEVEL_TEXT = st.one_of(
    st.none(),
    st.sampled_from(["None", "none", "NONE", " None ", "", "3%", " 5%", "10 %", "15% ", "7.5%", "%", "5", "abc", "12.%", "100%"]),
    st.builds(lambda n, sp: f"{sp}{n}{sp}%", st.integers(0, 999), st.sampled_from(["", " ", "\t"])),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(LEVEL_TEXT, min_size=1, max_size=100))
def test_discount_levels_parse_like_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_discount_level("t")).collect()]
    assert got == [python_level(t) for t in texts]


def test_surrogate_key_is_md5_of_digits(spark):
    df = spark.createDataFrame([(1,), (0,), (-5,), (None,)], "id long")
    got = [r[0] for r in df.select(surrogate_key("id")).collect()]
    assert got[0] == "c4ca4238a0b923820dcc509a6f75849b"
    assert got[1] == "cfcd208495d565ef66e7dff9f98764da"
    assert got[3] is None and len(set(got)) == 4


def python_fields(line: str) -> list[str]:
    cuts = [i for i, c in enumerate(line) if c == "," and line[i:].count('"') % 2 == 0]
    fields = [line[a + 1 : b] for a, b in zip([-1, *cuts], [*cuts, len(line)], strict=True)]
    return [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == f[-1] == '"' else f for f in fields]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=",\"'a\n\\", max_size=12), min_size=1, max_size=300))
def test_csv_lines_split_at_commas_outside_quotes(spark, lines):
    df = spark.createDataFrame([(i,) for i in lines], "line string")
    assert [r[0] for r in df.select(split_fields(F.col("line"))).collect()] == [python_fields(i) for i in lines]


def test_long_csv_lines_split(spark):
    # Made-up lines with 100,000 fields, quoted fields and quotes in one field.
    lines = [",".join(["7"] * 100_000), ",".join(['"a,b"'] * 100_000), '1,"' + '""' * 100_000 + '",2']
    found = spark.createDataFrame([(i,) for i in lines], "line string").select(split_fields(F.col("line")).alias("f")).collect()
    assert [len(r["f"]) for r in found] == [100_000, 100_000, 3]
    assert set(found[1]["f"]) == {"a,b"} and found[2]["f"][1] == '"' * 100_000
