"""Rows for the training-data operators.

All texts, tokens and keys in these tests are made up.
"""

from __future__ import annotations

import random
from pathlib import Path

import pytest

SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "ra", "si", "tu", "ve", "zo", "pi"]


def prose(seed: int, n_words: int) -> str:
    """Made-up prose of ``n_words`` words; equal seeds give equal text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n_words))


@pytest.fixture(scope="session", autouse=True)
def package_on_executors(spark):
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts that break careless code: none, blank, one word, odd white space, other scripts, very long."""
    return [
        None, "", "  \n\t ", "one", "ONE", "two  words", "a\nb\r\nc\x0bd\x0ce", " no break space here\u0085end",
        "日本語のテキスト 🙂 и русский", "a" * 30_000, prose(1, 20_000), "line one two\n" * 400, "\n\nx\n\nx\n",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with repeated rows, NULLs and columns named like results."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b", "c"][i % 4], i, "x", 1.5) for i, t in enumerate(odd_texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, score double"
    return spark.createDataFrame(rows + rows[3:5], schema)
