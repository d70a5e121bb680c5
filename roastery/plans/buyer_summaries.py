"""Distinct buyers over any span of months, from one small sketch for each month.

A sketch (HyperLogLog) has the same size however many buyers it has seen, and the
sketches of several months merge into that of the whole span, which counts a buyer
of several months once.  So the sales history is read once, and later only in months
that have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.plans.warehouse import MONTH, month_of
from roastery.sources.store import TableStore

SUMMARIES = "buyer_summaries"
SKETCH_SIZE = 14  # 2 ** 14 registers: a standard error of 0.8 %


def changed_months(store: TableStore) -> list[str]:
    """Months of the stored fact written after their summary."""
    sales, known = store.part_versions("fact_order_details"), store.part_versions(SUMMARIES)
    return sorted(m for m, version in sales.items() if (version or "") > (known.get(m) or "") or (version is None and known.get(m)))


def update_summaries(store: TableStore) -> list[str]:
    """Bring the summaries up to date with the stored fact and return the months that were summarised anew."""
    months = changed_months(store)
    if months:
        sales = store.read("fact_order_details", first=months[0], last=months[-1]).select("customer_key", month_of("order_date").alias(MONTH))
        sketches = (
            sales.where(F.col("customer_key").isNotNull() & F.col(MONTH).isin(months))
            .groupBy(MONTH)
            .agg(F.hll_sketch_agg("customer_key", SKETCH_SIZE).alias("buyers"))
            .withColumn("month", F.to_date(F.concat(MONTH, F.lit("-01"))))
        )
        store.write_parts(SUMMARIES, sketches, MONTH, months)
    return months


def approx_buyers_by_period(store: TableStore) -> DataFrame:
    """Estimated buyers from the start of ``first_month`` to the end of ``last_month``, for every such pair of months with buyers."""
    sketches = store.read(SUMMARIES)
    sketches = sketches.withColumn("months", sketches.select(F.collect_set("month")).scalar())
    # A row for each month a span can start with; from there the sketches add up month by month.
    starts = sketches.select(F.explode(F.filter("months", lambda m: m <= F.col("month"))).alias("first_month"), "month", "buyers")
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = starts.withColumn("merged", F.hll_union_agg("buyers").over(so_far))
    return merged.select(
        "first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate("merged").cast("double").alias("buyers_estimate")
    )
