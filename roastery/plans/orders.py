"""Order-level jobs on the raw headers and lines: baskets, till totals, rates, ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions.money import parse_discount_level, round_money
from roastery.operators.lookup import left_lookup, shuffled
from roastery.operators.ranking import sequence_numbers
from roastery.session import pinned, shares


def _dealt(df: DataFrame, order_id: str, n: int) -> DataFrame:
    """Rows dealt out by order into exactly ``n`` shares.

    Adaptive execution would merge shares until they look large enough as
    compressed bytes; sorted and rid of copies, these take many times the room.
    """
    return df.repartition(n, order_id)


def _headed_lines(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Distinct raw lines whose OrderId has a header row (a semi join: no fan-out).

    Copies are dropped where the join has put them: doing it while files are read
    would hold all lines of a file in memory.
    """
    heads = _dealt(orders.select("OrderId"), "OrderId", shares(orders, order_details))
    return order_details.join(shuffled(heads), "OrderId", "left_semi").distinct()


def basket_size_distribution(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Orders per (number of distinct lines, units on those lines)."""
    per_order = _headed_lines(orders, order_details).groupBy("OrderId").agg(
        F.countDistinct("OrderDetailId").alias("lines"),
        F.sum(F.coalesce(F.col("Quantity"), F.lit(0))).alias("units"),
    )
    return per_order.groupBy(
        F.col("lines").cast("bigint").alias("lines"), F.col("units").cast("bigint").alias("units")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


def product_pair_affinity(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Support, confidence and lift for every pair of products bought together.

    A basket is the set of distinct products of an order, so the pairs one
    basket yields are bounded by the size of the product list however many
    lines the order holds; pairs are generated inside each basket's array and
    counted with a partial aggregation.
    """
    items = _headed_lines(orders, order_details).select("OrderId", "ProductId").distinct()
    baskets = items.groupBy("OrderId").agg(F.array_sort(F.collect_list("ProductId")).alias("items"))
    pairs = baskets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "items",
                    lambda a, i: F.transform(
                        F.slice("items", i + 2, F.greatest(F.size("items") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("product_a"), b.alias("product_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.product_a", "p.product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
    per_product = items.groupBy("ProductId").agg(F.count(F.lit(1)).alias("baskets"))
    n = baskets.select(F.count(F.lit(1))).scalar().cast("double")
    a = per_product.select(F.col("ProductId").alias("product_a"), F.col("baskets").alias("baskets_a"))
    b = per_product.select(F.col("ProductId").alias("product_b"), F.col("baskets").alias("baskets_b"))
    joined = together.join(a, "product_a").join(b, "product_b")
    support = F.col("together").cast("double") / n
    return joined.select(
        F.col("product_a").cast("bigint").alias("product_a"),
        F.col("product_b").cast("bigint").alias("product_b"),
        F.col("together").cast("bigint").alias("together"),
        F.col("baskets_a").cast("bigint").alias("baskets_a"),
        F.col("baskets_b").cast("bigint").alias("baskets_b"),
        support.alias("support"),
        (F.col("together").cast("double") / F.col("baskets_a").cast("double")).alias("confidence"),
        (support / ((F.col("baskets_a").cast("double") / n) * (F.col("baskets_b").cast("double") / n))).alias("lift"),
    )


def order_totals(
    orders: DataFrame, order_details: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Header amounts derived from lines, current prices and the buyer's level.

    ``sub_total`` sums quantity times price over the order's distinct lines;
    the discount is the buyer's largest parsed level (0 if none), rounded to
    cents before it is taken off, as a till does.
    """
    prices = products.select(F.col("ProductId"), F.col("Price"))
    # Dealt by order first: copies and sums are then worked out for one share of the orders at a time.
    n = shares(orders, order_details)
    lines = left_lookup(_dealt(order_details, "OrderId", n).distinct(), prices, "ProductId")
    line_sums = lines.groupBy("OrderId").agg(
        F.sum(F.coalesce(F.col("Quantity") * F.col("Price"), F.lit(0))).alias("line_total")
    )
    heads = _dealt(orders.select("OrderId", "CustomerId"), "OrderId", n).groupBy("OrderId").agg(F.max("CustomerId").alias("CustomerId"))
    priced = heads.join(shuffled(line_sums), "OrderId", "left")
    rates = customers.groupBy("CustomerId").agg(
        F.max(parse_discount_level("LevelOfDiscount")).alias("rate")
    )
    with_rate = left_lookup(priced, rates, "CustomerId")
    sub_total = F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(18,2)")
    rate = F.coalesce(F.col("rate"), F.lit(0)).cast("decimal(5,4)")
    staged = with_rate.select(F.col("OrderId").alias("order_id"), sub_total.alias("sub_total"), rate.alias("rate"))
    discount = round_money(F.col("sub_total") * F.col("rate"), 2, "decimal(18,2)")
    return staged.select(
        "order_id",
        "sub_total",
        discount.alias("discount_amount"),
        (F.col("sub_total") - discount).cast("decimal(18,2)").alias("total_amount"),
        (F.col("rate") > 0).alias("discount_applied"),
    )


def _versions(history: DataFrame, key: str, value: str) -> DataFrame:
    """All versions of a key in one array, by their first day; a NULL day is the beginning of time.

    A key has at most one version per day, so the arrays stay short.
    """
    since = F.coalesce("valid_from", F.to_date(F.lit("0001-01-01"))).alias("since")
    version = F.struct(since, F.col(value).alias("value"))
    return history.groupBy(key).agg(F.array_sort(F.collect_list(version)).alias(f"{value}_versions"))


def _in_force(versions: str, day: str) -> Column:
    """The value of the latest version begun by ``day``, or of the earliest when all begin later."""
    begun = F.filter(versions, lambda v: v["since"] <= F.col(day))
    return F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at(versions, F.lit(1)))["value"]


def as_sold_order_details(
    orders: DataFrame, order_details: DataFrame, product_history: DataFrame, level_history: DataFrame
) -> DataFrame:
    """Each order line at the product price and the buyer's level in force on its order date.

    Unlike in the fact, a later price or level leaves earlier sales as they
    were, and repeated raw rows count once.  Lines without a header are left out.
    """
    heads = orders.select(
        F.col("OrderId").alias("order_id"), F.col("OrderDate").alias("order_date"), F.col("CustomerId").alias("customer_id")
    )
    n = shares(orders, order_details)
    heads = _dealt(heads, "order_id", n).dropDuplicates(["order_id"])
    lines = order_details.select(
        F.col("OrderDetailId").alias("order_detail_id"),
        F.col("OrderId").alias("order_id"),
        F.col("ProductId").alias("product_id"),
        F.col("Quantity").alias("quantity"),
    )
    # Copies of a line share its order, so they are dropped where the join has put them.
    sold = _dealt(lines, "order_id", n).join(shuffled(heads), "order_id").dropDuplicates(["order_id", "order_detail_id"])
    # Few products sell most lines, which a join by product would gather; stored, their prices are seen to be small.
    prices = pinned(_versions(product_history, "product_id", "price"), "price-versions")
    sold = left_lookup(sold, prices, "product_id", nulls_possible=False)
    sold = left_lookup(sold, _versions(level_history, "customer_id", "level_of_discount"), "customer_id")
    rate = F.coalesce(_in_force("level_of_discount_versions", "order_date"), F.lit(0)).cast("decimal(5,4)")
    priced = sold.withColumn("price", _in_force("price_versions", "order_date")).withColumn("discount_rate", rate)
    priced = priced.withColumn("sub_total", (F.col("quantity") * F.col("price")).cast("decimal(21,2)"))
    discount = (F.col("sub_total") * F.col("discount_rate")).cast("decimal(27,6)")
    return priced.select(
        "order_detail_id",
        "order_id",
        "order_date",
        "product_id",
        "quantity",
        "price",
        "discount_rate",
        "sub_total",
        discount.alias("discount_amount"),
        (F.col("sub_total") - discount).cast("decimal(28,6)").alias("total_amount"),
    )


# Recorded field -> computed field, in the order mismatches are listed.
TILL_FIELDS = [
    ("SubTotal", "sub_total"),
    ("DiscountAmount", "discount_amount"),
    ("TotalAmount", "total_amount"),
    ("DiscountApplied", "discount_applied"),
]


def till_total_mismatches(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Orders whose recorded till amounts differ from the recomputed ones."""
    recorded = orders.select("OrderId", "OrderDate", *[r for r, _ in TILL_FIELDS]).distinct()
    joined = recorded.join(totals, recorded["OrderId"] == totals["order_id"], "inner")
    differs = [(~joined[r].eqNullSafe(joined[c]), c) for r, c in TILL_FIELDS]
    mismatch = F.concat_ws(",", *[F.when(d, F.lit(name)) for d, name in differs])
    any_diff = differs[0][0]
    for d, _ in differs[1:]:
        any_diff = any_diff | d
    return joined.where(any_diff).select(
        joined["OrderId"].alias("order_id"),
        joined["OrderDate"].alias("order_date"),
        joined["SubTotal"].alias("recorded_sub_total"),
        joined["sub_total"].alias("computed_sub_total"),
        joined["TotalAmount"].alias("recorded_total_amount"),
        joined["total_amount"].alias("computed_total_amount"),
        mismatch.alias("mismatch"),
    )


# The slow spell of early 2022 and the span of the recorded history.
SLOW_START, SLOW_END = dt.date(2022, 2, 25), dt.date(2022, 5, 31)
HISTORY_START, HISTORY_END = dt.date(2022, 1, 1), dt.date(2024, 12, 31)


def period_order_rates(
    orders: DataFrame,
    slow_start: dt.date = SLOW_START,
    slow_end: dt.date = SLOW_END,
    history_start: dt.date = HISTORY_START,
    history_end: dt.date = HISTORY_END,
) -> DataFrame:
    """Orders per day in the slow spell against every other day of the history."""
    slow_days = (slow_end - slow_start).days + 1
    all_days = (history_end - history_start).days + 1
    date = F.col("OrderDate")
    period = (
        F.when(date.between(slow_start, slow_end), F.lit("slow"))
        .when(date.between(history_start, history_end), F.lit("normal"))
    )
    counted = (
        orders.select("OrderId", period.alias("period"))
        .where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.countDistinct("OrderId").alias("orders"))
    )
    days = F.when(F.col("period") == "slow", F.lit(slow_days)).otherwise(F.lit(all_days - slow_days))
    periods = counted.sparkSession.createDataFrame([("slow",), ("normal",)], "period string")
    return periods.join(counted, "period", "left").select(
        "period",
        days.cast("bigint").alias("days"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        (F.coalesce(F.col("orders"), F.lit(0)).cast("double") / days.cast("double")).alias("orders_per_day"),
    )


def sequential_order_ids(orders: DataFrame) -> DataFrame:
    """A gap-free sequence number per distinct order, in (date, id) order."""
    distinct_orders = orders.select(F.col("OrderId").alias("order_id"), F.col("OrderDate").alias("order_date")).distinct()
    numbered = sequence_numbers(distinct_orders, [F.col("order_date").asc(), F.col("order_id").asc()])
    return numbered.select("order_id", "order_date", F.col("seq").cast("bigint").alias("seq"))
