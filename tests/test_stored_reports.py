"""Reports that read the stored warehouse: dashboards, date filters and buyer summaries."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from roastery import jobs
from roastery.plans import buyer_summaries, warehouse
from roastery.sources.raw import RawTables
from roastery.sources.store import TableStore


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    folder = str(data_root / "sf0.001")
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")), base=folder)
    warehouse.refresh_warehouse(RawTables.read(spark, folder), store, jobs.DEFAULT_AS_OF)
    return folder, store


def test_filtered_report_opens_only_its_months(spark, built):
    folder, store = built
    stored = jobs.filtered_daily_revenue(spark, folder, stores=None, target=store.root)
    assert rows(stored) == rows(jobs.filtered_daily_revenue(spark, folder, stores=None))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan


def test_buyers_over_spans(spark, built):
    _, store = built
    assert len(buyer_summaries.update_summaries(store)) == 36
    found = {(r[0], r[1]): r[2] for r in buyer_summaries.approx_buyers_by_period(store).collect()}
    buyers: dict[dt.date, set] = {}
    for key, day in store.read("fact_order_details").select("customer_key", "order_date").where("customer_key IS NOT NULL").distinct().collect():
        buyers.setdefault(day.replace(day=1), set()).add(key)
    months = sorted(buyers)
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), estimate in found.items():
        exact = len(set().union(*(buyers[m] for m in months if first <= m <= last)))
        assert abs(estimate - exact) <= 0.05 * exact
    # Only a month with new sales is summarised again.
    assert buyer_summaries.update_summaries(store) == []
    june = store.read("fact_order_details", first="2024-06", last="2024-06")
    warehouse.store_months(store, "fact_order_details", june.limit(0), ["2024-06"])
    assert buyer_summaries.update_summaries(store) == ["2024-06"]
    left = {(r[0], r[1]): r[2] for r in buyer_summaries.approx_buyers_by_period(store).collect()}
    gone = dt.date(2024, 6, 1)
    assert left.items() >= {k: v for k, v in found.items() if not k[0] <= gone <= k[1]}.items()
    assert all(gone not in span for span in left)
    assert buyer_summaries.update_summaries(store) == []
