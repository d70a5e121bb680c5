from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from roastery.llm import quality_rules as rules
from tests.llm.conftest import prose

FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_figures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    flat = text
    for space in "\t\n\x0b\x0c\r":
        flat = flat.replace(space, " ")
    words = [w for w in flat.split(" ") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered |= {i, i + 1, i + 2}
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if line.strip(" \t\n\x0b\x0c\r"):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(covered)


def test_figures_match_a_plain_version(spark, odd_texts):
    texts = odd_texts + ["a b c a b c", "a a a a", "x # $ %", "a b c d a b c", prose(2, 60) + "\n" + prose(2, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: tuple(r[f] for f in FIGURES) for r in rules.judge(docs, measures=FIGURES).collect()}
    assert found == {i: plain_figures(t) for i, t in enumerate(texts)}


def test_many_distinct_words_keep_windows_apart():
    words = [str(i) for i in range((1 << 21) + 10)]
    measured = rules.Measures(" ".join([*words, "5", "6", "7"]).encode())
    assert measured.n_repeat_words == 6


def test_verdict_does_not_depend_on_the_order(spark, odd_docs):
    junk = "BUY!! #now# $$$ | " * 40
    docs = odd_docs.withColumn("text", F.coalesce("text", F.lit(junk)))
    there = rules.judge(docs, rules.DEFAULT_RULES).selectExpr("doc_id", "failed_rule IS NULL").collect()
    back = rules.judge(docs, rules.DEFAULT_RULES[::-1], sample_rows=1).selectExpr("doc_id", "failed_rule IS NULL").collect()
    assert sorted(there) == sorted(back)


def test_rules_that_reject_more_for_less_come_first(spark):
    def slow(measured):
        return sum(range(20_000)) < 0

    docs = spark.createDataFrame([(i, "short") for i in range(50)], "doc_id bigint, text string")
    order = rules.rule_order(docs, [rules.Rule("slow", slow), rules.Rule("short", lambda m: m.n_words < 5)])
    assert [r.name for r in order] == ["short", "slow"]


def test_prose_stays_and_junk_goes(spark, odd_docs):
    docs = spark.createDataFrame(
        [(1, prose(1, 300)), (2, "buy now " * 100), (3, "### $$$ " + "&&& word " * 90), (4, None)], "doc_id bigint, text string"
    )
    assert [r["doc_id"] for r in rules.keep_good(docs).collect()] == [1]
    assert rules.keep_good(odd_docs).schema == odd_docs.schema
    assert rules.keep_good(odd_docs.limit(0)).count() == 0


def test_columns_named_like_the_verdict_stay(spark):
    docs = spark.createDataFrame([(1, prose(1, 200), "own", 7)], "doc_id bigint, text string, failed_rule string, n_words int")
    assert rules.keep_good(docs).collect() == docs.collect()
