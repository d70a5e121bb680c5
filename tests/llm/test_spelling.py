from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roastery.llm import spelling
from tests.llm.conftest import prose


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@settings(max_examples=300, deadline=None, database=None)
@given(st.sets(st.tuples(st.integers(0, 2), st.text("abé\U0001f642", max_size=7)), max_size=40))
def test_pairs_equal_brute_force(rows):
    rows = sorted(rows)
    group, words = np.array([g for g, _ in rows], int), [w for _, w in rows]
    found = list(zip(*map(np.ndarray.tolist, spelling.near_pairs(group, words)), strict=True)) if rows else []
    n = range(len(rows))
    assert sorted(found) == [(i, k) for i in n for k in n if group[i] == group[k] and one_edit(words[i], words[k])]


@pytest.fixture(scope="module")
def vocabulary() -> dict[str, int]:
    """Made-up words with misspellings of each other, short ones and very long ones."""
    base = sorted(set(prose(5, 900).split()))
    words = base + [w[:i] + "x" + w[i + k :] for i, w in enumerate(base * 2) for i, k in [(i % (len(w) + 1), i % 2)]]
    words += ["a", "b", "ab", "abc", "é", "pr" * 400, "pr" * 400 + "x", "pr" * 399 + "rr"]
    return {w: 1 + (i * 7919) % 300 for i, w in enumerate(sorted(set(words)))}


def plain_forms(words: dict[str, int]) -> dict[str, tuple]:
    near = defaultdict(list)
    by_size = defaultdict(list)
    for w in words:
        by_size[len(w)].append(w)
    for w in words:
        near[w] = [v for k in (-1, 0, 1) for v in by_size[len(w) + k] if one_edit(w, v)]
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


@pytest.mark.parametrize("most", [4096, 20])
def test_forms_equal_brute_force(spark, vocabulary, monkeypatch, most):
    real = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words: real(words, most))
    table = spark.createDataFrame(list(vocabulary.items()), "word string, n bigint")
    found = spelling.spelling_forms(table).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == plain_forms(vocabulary)
    assert len(found) == len(vocabulary)


def test_words_are_counted_over_all_texts(spark, odd_docs):
    expected = Counter(w for r in odd_docs.collect() for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")))
    found = spelling.word_counts(odd_docs, min_length=4, min_count=2).collect()
    assert dict(map(tuple, found)) == {w: n for w, n in expected.items() if len(w) >= 4 and n >= 2}


def test_empty_tables(spark, odd_docs):
    assert spelling.spelling_forms(spelling.word_counts(odd_docs.limit(0))).count() == 0
