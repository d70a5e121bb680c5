"""Sales reports over the sales mart (``flat_order_details``) and the fact.

The mart holds lines, so order counts are distinct ``order_id`` counts.
Revenue sums the mart's per-line rounded ``total_amount``; where a report
says so, it sums the fact's unrounded amounts and rounds once.  Every report
is one or two grouped aggregations: partial aggregation runs before the
shuffle, so no store, day or category ever gathers its raw lines in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.dates import month_start, week_start
from roastery.functions.money import round_money, rounded_ratio
from roastery.session import pinned

REVENUE = "decimal(38,2)"


def _revenue(col: str = "total_amount", zero_if_empty: bool = False):
    total = F.sum(col).cast(REVENUE)
    return F.coalesce(total, F.lit(0).cast(REVENUE)) if zero_if_empty else total


def _orders(col: str = "order_id"):
    return F.countDistinct(col).cast("bigint")


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Orders and revenue per order date."""
    return sales.groupBy("order_date").agg(
        _orders().alias("orders"), _revenue(zero_if_empty=True).alias("revenue")
    )


GRAINS = ("day", "week", "month")


def order_volume(sales: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Orders per day, per week (from Monday) and per month.

    The (date, order) pairs are made distinct once; each grain then counts
    distinct orders per period from that much smaller set.
    """
    pairs = sales.where(F.col("order_id").isNotNull()).select("order_date", "order_id").distinct()
    starts = {"day": F.col("order_date"), "week": week_start("order_date"), "month": month_start("order_date")}
    periods = F.explode(
        F.array(*[F.struct(F.lit(g).alias("grain"), starts[g].alias("period_start")) for g in grains])
    )
    expanded = pairs.select(periods.alias("p"), "order_id").select("p.grain", "p.period_start", "order_id")
    return expanded.groupBy("grain", "period_start").agg(_orders().alias("orders"))


def store_performance(sales: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per store name (NULL is one store)."""
    per_store = sales.groupBy("store_name").agg(_orders().alias("orders"), _revenue().alias("revenue"))
    return per_store.withColumn("aov", rounded_ratio(F.col("revenue"), F.col("orders")))


def category_breakdown(sales: DataFrame) -> DataFrame:
    """Units, revenue and revenue share per product category as stored."""
    per_cat = sales.groupBy("product_category").agg(
        F.sum("quantity").cast("bigint").alias("units"), _revenue().alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy(F.lit(0)))
    return per_cat.withColumn(
        "revenue_share",
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")),
    )


def product_mix_share(sales: DataFrame) -> DataFrame:
    """Orders per basket label and their share of all orders."""
    per_label = sales.groupBy("product_mix_type").agg(_orders().alias("orders"))
    # An order has one label, so the counts add up to all orders.
    all_orders = F.sum("orders").over(Window.partitionBy(F.lit(0)))
    return per_label.withColumn(
        "order_share", F.when(all_orders > 0, F.col("orders").cast("double") / all_orders.cast("double"))
    )


def registered_vs_anonymous(sales: DataFrame) -> DataFrame:
    """Orders, revenue and AOV for known buyers against anonymous ones."""
    per_kind = sales.groupBy(F.col("customer_id").isNotNull().alias("is_registered")).agg(
        _orders().alias("orders"), _revenue().alias("revenue")
    )
    return per_kind.withColumn("aov", rounded_ratio(F.col("revenue"), F.col("orders")))


def filter_sales(
    sales: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    stores: Iterable[str] | None = None,
    order_types: Iterable[str] | None = None,
) -> DataFrame:
    """Restrict the mart by a closed date range, store names and order types.

    Matching is exact; NULL matches nothing.  ``None`` leaves a dimension open.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("order_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("order_date") <= F.lit(end))
    if stores is not None:
        cond = cond & F.col("store_name").isin(list(stores))
    if order_types is not None:
        cond = cond & F.col("order_type").isin(list(order_types))
    return sales.where(cond)


def filtered_daily_revenue(
    sales: DataFrame,
    start: dt.date,
    end: dt.date,
    stores: Iterable[str],
    order_types: Iterable[str],
) -> DataFrame:
    """Daily orders and revenue within a date range, store set and order-type set."""
    kept = filter_sales(sales, start, end, stores, order_types)
    return kept.groupBy("order_date").agg(_orders().alias("orders"), _revenue().alias("revenue"))


def order_type_mix(sales: DataFrame) -> DataFrame:
    """Orders per (store, order type) and each type's share of the store's orders."""
    triples = (
        sales.where(F.col("order_id").isNotNull())
        .select("store_name", "order_type", "order_id")
        .distinct()
    )
    per_type = triples.groupBy("store_name", "order_type").agg(F.count(F.lit(1)).alias("orders"))
    per_store = triples.groupBy("store_name").agg(F.countDistinct("order_id").alias("store_orders"))
    joined = per_type.join(per_store, per_type["store_name"].eqNullSafe(per_store["store_name"]), "inner")
    return joined.select(
        per_type["store_name"],
        per_type["order_type"],
        per_type["orders"].cast("bigint").alias("orders"),
        (per_type["orders"].cast("double") / per_store["store_orders"].cast("double")).alias("share"),
    )


def monthly_store_category_revenue(sales: DataFrame) -> DataFrame:
    """Orders, units and revenue per month, store and category."""
    return sales.groupBy(
        month_start("order_date").alias("month"), "store_name", "product_category"
    ).agg(
        _orders().alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        _revenue().alias("revenue"),
    )


def top_products_by_store(sales: DataFrame, k: int = 3) -> DataFrame:
    """Each store's ``k`` best-selling products by revenue.

    The ranking window runs over (store, product) totals, whose size per store
    is bounded by the product list, never over raw lines.
    """
    totals = (
        sales.where(F.col("product_name").isNotNull())
        .groupBy("store_name", "product_name")
        .agg(F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).cast(REVENUE).alias("revenue"))
    )
    ranking = Window.partitionBy("store_name").orderBy(F.col("revenue").desc(), F.col("product_name").asc())
    ranked = totals.withColumn("rank", F.row_number().over(ranking).cast("int"))
    return ranked.where(F.col("rank") <= k).select("store_name", "rank", "product_name", "revenue")


# Relative rank error of the approximate percentiles: 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_order_value_percentiles(sales: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of order value per store.

    ``percentile_approx`` keeps a bounded sketch per store and merges sketches
    across tasks, so a busy store costs no more memory than a quiet one.
    """
    orders = sales.groupBy("store_name", "order_id").agg(
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("value")
    )
    per_store = orders.groupBy("store_name").agg(
        F.count("order_id").alias("orders"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"),
    )
    return per_store.select(
        "store_name",
        "orders",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


def discount_cost_by_month(fact: DataFrame) -> DataFrame:
    """Gross, discount and net line amounts per month and discount rate, exact."""
    return fact.groupBy(month_start("order_date").alias("month"), "discount_rate").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("sub_total"), F.lit(0)).cast("decimal(38,2)").alias("gross"),
        F.coalesce(F.sum("discount_amount"), F.lit(0)).cast("decimal(38,6)").alias("discount_given"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,6)").alias("net"),
    )


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
BUYERS_RSD = 0.01


def approx_buyers_by_month(fact: DataFrame, rsd: float = BUYERS_RSD) -> DataFrame:
    """Estimated distinct registered buyers per month, from mergeable sketches."""
    return (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_key", rsd).cast("double").alias("buyers_estimate"))
    )


def sales_by_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders and revenue per weekday from the fact matched to the calendar."""
    days = calendar.select(F.col("date").alias("order_date"), "day_name", "is_weekend")
    matched = fact.join(days, "order_date", "inner")
    return matched.groupBy("day_name", "is_weekend").agg(
        F.countDistinct("order_key").cast("bigint").alias("orders"),
        round_money(F.sum("total_amount"), 2, REVENUE).alias("revenue"),
    )


# A store-day is unusual when its revenue is this many median absolute
# deviations away from the store's median for that weekday.
ANOMALY_THRESHOLD = 3.0


def store_day_anomalies(sales: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Store-days whose revenue is far from the store's usual revenue for the weekday.

    Per (store, weekday) the usual revenue is the median day and the spread
    the median absolute deviation (MAD) of days from it; a day more than
    ``threshold`` MADs away is reported as ``high`` or ``low``, so where most days
    are equal every other day is.  Medians are
    exact: a (store, weekday) group holds one row per calendar day, so its
    size is bounded by the calendar however many lines the store sells.
    """
    daily = sales.groupBy("store_name", "order_date").agg(_revenue(zero_if_empty=True).alias("revenue"))
    daily = daily.withColumn("day_name", F.date_format("order_date", "EEEE"))

    def per_group(df: DataFrame, value: Column, name: str) -> DataFrame:
        """Attach the median of ``value`` over the row's (store, weekday)."""
        medians = df.groupBy("store_name", "day_name").agg(F.median(value).alias(name))
        medians = medians.select(
            F.col("store_name").alias("_g_store"), F.col("day_name").alias("_g_day"), name
        )
        # Null store names are one store: join on them null-safely.
        cond = F.col("store_name").eqNullSafe(F.col("_g_store")) & (F.col("day_name") == F.col("_g_day"))
        return df.join(medians, cond, "inner").drop("_g_store", "_g_day")

    with_usual = per_group(daily, F.col("revenue").cast("double"), "usual_revenue")
    with_dev = with_usual.withColumn("deviation", F.col("revenue").cast("double") - F.col("usual_revenue"))
    scored = per_group(with_dev, F.abs(F.col("deviation")), "mad")
    unusual = F.abs(F.col("deviation")) > F.lit(threshold) * F.col("mad")
    return scored.where(unusual).select(
        "store_name",
        "order_date",
        "day_name",
        "revenue",
        "usual_revenue",
        "deviation",
        "mad",
        F.when(F.col("deviation") > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction"),
    )


def revenue_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and revenue per month and store in two states of the sales mart, and the change of revenue.

    Each state is summed up and stored on its own, so that Spark never has to plan and track both marts at once.
    """
    sides = {"before": before, "after": after}
    measures = [f"{measure}_{side}" for side in sides for measure in ("orders", "revenue")]
    both = None
    for side, sales in sides.items():
        own = sales.groupBy(month_start("order_date").alias("month"), "store_name").agg(
            _orders().alias(f"orders_{side}"), _revenue(zero_if_empty=True).alias(f"revenue_{side}")
        )
        own = pinned(own, f"revenue-{side}")
        both = own if both is None else both.unionByName(own, allowMissingColumns=True)
    # A month and store has at most one row of each side.
    merged = both.groupBy("month", "store_name").agg(*[F.coalesce(F.max(m), F.lit(0)).alias(m) for m in measures])
    return merged.select(
        "month",
        "store_name",
        *[F.col(f"orders_{side}").cast("bigint").alias(f"orders_{side}") for side in sides],
        *[F.col(f"revenue_{side}").cast(REVENUE).alias(f"revenue_{side}") for side in sides],
        (F.col("revenue_after") - F.col("revenue_before")).cast(REVENUE).alias("revenue_change"),
    )
