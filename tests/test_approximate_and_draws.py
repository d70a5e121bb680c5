"""Queries without an exact SQL statement, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from collections import defaultdict

import pytest

from roastery import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "odd")


def test_approx_buyers_within_five_percent(spark, folder):
    fact = jobs.fact_order_details(spark, folder)
    exact = defaultdict(set)
    for r in fact.where("customer_key IS NOT NULL").select("customer_key", "order_date").collect():
        exact[r["order_date"].replace(day=1)].add(r["customer_key"])
    got = {r["month"]: r["buyers_estimate"] for r in jobs.approx_buyers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, keys in exact.items():
        assert abs(got[month] - len(keys)) <= 0.05 * len(keys)


def test_approx_percentiles_within_rank_error(spark, folder):
    sales = jobs.flat_order_details(spark, folder)
    values = defaultdict(lambda: defaultdict(float))
    for r in sales.select("store_name", "order_id", "total_amount").collect():
        values[r["store_name"]][r["order_id"]] += float(r["total_amount"] or 0)
    got = {r["store_name"]: r for r in jobs.approx_order_value_percentiles(spark, folder).collect()}
    assert set(got) == set(values)
    for store, per_order in values.items():
        xs = sorted(per_order.values())
        n = len(xs)
        assert got[store]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_pos = math.ceil(q * n)
            positions = [j + 1 for j, x in enumerate(xs) if abs(x - got[store][col]) < 1e-6]
            assert positions and min(abs(p - exact_pos) for p in positions) <= 0.01 * n + 1


def _u(text: str) -> float:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


def test_poisson_counts_match_python(spark, folder):
    got = {r["order_date"]: (r["rate"], r["count"]) for r in jobs.poisson_counts(spark, folder).collect()}
    for day, (rate, count) in got.items():
        slow = dt.date(2022, 2, 25) <= day <= dt.date(2022, 5, 31)
        assert rate == (3.0 if slow else 10.0)
        u = _u(f"42|poisson|{day.isoformat()}")
        k, p, cdf = 0, math.exp(-rate), math.exp(-rate)
        while u >= cdf:
            k += 1
            p *= rate / k
            cdf += p
        assert count == k or abs(u - cdf) < 1e-12
