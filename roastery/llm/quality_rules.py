"""Document quality rules as a short-circuit cascade.

Rules reject a document independently, so their order changes only the cost.
Each rule's cost and rejection rate are measured on a sample, and the rules
that reject most per second run first; a rejected document skips the rest.
The verdict is the same in every order.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.text import utf8

SYMBOLS = b"#*$%&|<>"


class Measures:
    """What the rules look at in one UTF-8 text; each figure is worked out when first asked for."""

    def __init__(self, text: bytes | None) -> None:
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in three-word windows that occur twice or more, the first occurrence included."""
        if self.n_words < 4:
            return 0
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in self.words), np.int64, self.n_words)
        pairs = ids[:-1] * len(numbers) + ids[1:]
        if len(numbers) >= 1 << 21:  # three numbers no longer fit 63 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs[:-1] * len(numbers) + ids[2:]
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        covered = np.zeros(self.n_words, bool)
        for again in (order[1:][same], order[:-1][same]):
            for shift in range(3):
                covered[again + shift] = True
        return int(covered.sum())


class Rule(NamedTuple):
    """``rejects`` takes the Measures of a text."""

    name: str
    rejects: Callable[[Measures], bool]


DEFAULT_RULES = (
    Rule("too_short", lambda m: m.n_words < 50),
    Rule("repeated_windows", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    # A heading that comes back once or twice is no fault.
    Rule("repeated_lines", lambda m: m.n_dup_lines > 2 and 10 * m.n_dup_lines > 3 * len(m.lines)),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
)


def rule_order(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 2000) -> list[Rule]:
    """``rules`` by rejections per second of work, most first, as measured on about ``sample_rows`` rows."""
    total = docs.count()
    if not total:
        return list(rules)
    share = min(1.0, sample_rows / total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = [0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in utf8(batch["text"]):
                for i, rule in enumerate(rules):
                    began = time.perf_counter_ns()
                    rejected[i] += rule.rejects(Measures(text))
                    spent[i] += time.perf_counter_ns() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules))), pa.array(spent), pa.array(rejected)], ["rule", "spent", "rejected"])

    drawn = docs.select("text").where(F.rand(7) < share)
    figures = drawn.mapInArrow(run, "rule bigint, spent bigint, rejected bigint").groupBy("rule").agg(F.sum("spent"), F.sum("rejected"))
    gain = {r[0]: r[2] / max(r[1], 1) for r in figures.collect()}  # one row a rule
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0), i))]


def judge(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 2000,
    verdict: str = "failed_rule",
) -> DataFrame:
    """``docs`` with the column ``verdict``, the name of the rule that rejected the row or NULL.

    ``measures`` names figures of :class:`Measures` to add as long columns;
    those are worked out for every row, rejected or not.  A NULL text counts
    as empty.  An input column named like a result is replaced.
    """
    ordered = rule_order(docs, rules, sample_rows)
    kept = [f for f in docs.schema.fields if f.name not in {*measures, verdict}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts, figures = [], [[] for _ in measures]
            for text in utf8(batch["text"]):
                measured = Measures(text)
                verdicts.append(next((rule.name for rule in ordered if rule.rejects(measured)), None))
                for name, column in zip(measures, figures, strict=True):
                    column.append(getattr(measured, name))
            yield pa.RecordBatch.from_arrays(
                [batch[f.name] for f in kept] + [pa.array(c, pa.int64()) for c in figures] + [pa.array(verdicts, pa.string())],
                [f.name for f in kept] + [*measures, verdict],
            )

    added = ", ".join([*(f"`{m}` bigint" for m in measures), f"`{verdict}` string"])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), added])
    return docs.mapInArrow(run, schema)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged."""
    verdict = "failed_rule"
    while verdict in docs.columns:
        verdict += "_"
    return judge(docs, rules, verdict=verdict).where(F.col(verdict).isNull()).select(*docs.columns)
