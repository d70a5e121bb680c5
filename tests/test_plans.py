"""Physical-plan checks: built-in expressions only, no cartesian joins, distributed ranking."""

from __future__ import annotations

from collections import Counter

import pytest

from roastery import jobs

# Jobs whose plans are inspected (streaming and storing jobs return stored tables).
PLANNED = [
    "fact_order_details", "flat_order_details", "flat_customer_metrics", "rfm_segments", "product_mix",
    "daily_revenue", "order_volume", "store_performance", "category_breakdown", "product_mix_share",
    "registered_vs_anonymous", "filtered_daily_revenue", "order_type_mix", "monthly_store_category_revenue",
    "top_products_by_store", "approx_order_value_percentiles", "discount_cost_by_month", "approx_buyers_by_month",
    "sales_by_weekday", "segment_summary", "ltv_by_customer_age", "activity_windows", "cohort_retention",
    "cohort_revenue", "first_purchase_lag", "inter_purchase_gaps", "new_vs_returning_by_month",
    "segment_migration", "monthly_segment_counts", "basket_size_distribution", "product_pair_affinity",
    "order_totals", "till_total_mismatches", "sequential_order_ids", "raw_duplicate_ids",
    "unmatched_references", "assign_weighted", "sample_foreign_key", "poisson_counts", "expand_rows",
    "rejected_csv_lines", "repeated_deliveries", "delivery_freshness", "store_day_anomalies", "rfm_score_drift",
    "product_history", "as_sold_order_details", "store_demand_forecast",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_uses_builtins_and_equi_joins(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, (name, op)


@pytest.mark.parametrize("name", ["rfm_segments", "flat_customer_metrics", "sequential_order_ids", "monthly_segment_counts", "rfm_score_drift"])
def test_ranking_never_gathers_rows_in_one_partition(spark, data_root, name):
    lines = plan_text(getattr(jobs, name)(spark, str(data_root / "sf0.001"))).splitlines()
    # The only single-partition step allowed is the running offset over the
    # per-file row counts of the pinned ranking table: one row per file.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_file" in lines[i + 1], (name, lines[i + 1])


def test_filters_reach_the_scans(spark, data_root):
    text = plan_text(jobs.filtered_daily_revenue(spark, str(data_root / "sf0.001")))
    assert "OrderDate" in text and "EqualTo(OrderType,Takeaway)" in text
    assert "In(StoreName" in text


@pytest.mark.parametrize("limit", ["-1", "64m"])
def test_large_dimensions_are_joined_once(spark, data_root, limit):
    folder = str(data_root / "sf0.001")
    expected = Counter(map(tuple, jobs.flat_order_details(spark, folder).collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        df = jobs.flat_order_details(spark, folder)
        text = plan_text(df)
        assert Counter(map(tuple, df.collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Union" not in text
    # The fact resolves its buyers, once for the lines and once for the basket labels, and the mart widens each line.
    assert text.count("shop_customers.parquet") == 3
