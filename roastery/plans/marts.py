"""The two reporting marts and the models inside them: basket labels and RFM.

``flat_order_details`` widens every fact line with its dimensions and its
order's basket label; ``flat_customer_metrics`` gives every registered buyer
activity, lifetime value and RFM scores.  The customer mart is computed from
one per-customer aggregate of the fact rather than one grouping per
measure, and lifetime value per registration record is the
customer's total times the number of matching customer rows, which equals the
sum over the (line, customer row) pairs without ever forming them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions.keys import surrogate_key
from roastery.functions.money import round_money, rounded_ratio
from roastery.operators.lookup import left_lookup, shuffled
from roastery.operators.ranking import quantile_tiles
from roastery.plans import star

# The three menu categories that label a basket, compared exactly.
BEVERAGE, PASTRY, SAVORY = "Beverage", "Pastry", "Savory"

# Basket label per (has_beverage, has_pastry, has_savory).
BASKET_LABELS = {
    (1, 1, 1): "All Categories",
    (1, 1, 0): "Beverage + Pastry",
    (1, 0, 1): "Beverage + Savory",
    (0, 1, 1): "Pastry + Savory",
    (1, 0, 0): "Beverage Only",
    (0, 1, 0): "Pastry Only",
    (0, 0, 1): "Savory Only",
    (0, 0, 0): "Other",
}

# RFM segment rules in priority order: the first rule that holds names the
# segment.  Each bound is (score, operator, value).
SEGMENT_RULES = [
    ("Champions", [("r", ">", 4), ("f", ">", 4), ("m", ">", 4)]),
    ("Big Spenders", [("r", "<=", 3), ("f", "<=", 3), ("m", ">=", 4)]),
    ("Loyal", [("r", ">=", 3), ("f", ">=", 4), ("m", ">=", 3)]),
    ("New Customers", [("r", ">=", 4), ("f", "<=", 3)]),
    ("At Risk", [("r", "<=", 2), ("f", ">=", 4)]),
    ("Churned", [("r", "=", 1), ("f", "=", 1), ("m", "=", 1)]),
]
DEFAULT_SEGMENT = "Other"

RFM_TILES = 5
ACTIVE_DAYS = 180


def basket_label(has_beverage: Column, has_pastry: Column, has_savory: Column) -> Column:
    label = None
    for (b, p, s), name in BASKET_LABELS.items():
        cond = (has_beverage == b) & (has_pastry == p) & (has_savory == s)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    return label.otherwise(BASKET_LABELS[(0, 0, 0)])


def _flag(category: Column, name: str) -> Column:
    return F.when(category == name, 1).otherwise(0)


def _by(sales: DataFrame) -> str:
    """How sales refer to their dimensions: the fact by ``key``, the shorter ``star.sales_lines`` by ``id``."""
    return "id" if "order_id" in sales.columns else "key"


def _labels(sales: DataFrame, products_dim: DataFrame) -> DataFrame:
    """One row per order: which of the three categories it holds, and its label."""
    by = _by(sales)
    lines = left_lookup(
        sales.select(f"order_{by}", f"product_{by}"),
        products_dim.select(f"product_{by}", "product_category"),
        f"product_{by}",
    )
    categories = {"has_beverage": BEVERAGE, "has_pastry": PASTRY, "has_savory": SAVORY}
    flags = lines.groupBy(f"order_{by}").agg(
        *[F.max(_flag(F.col("product_category"), name)).cast("int").alias(flag) for flag, name in categories.items()]
    )
    return flags.withColumn("product_mix_type", basket_label(*map(F.col, categories)))


def product_mix(sales: DataFrame, products_dim: DataFrame) -> DataFrame:
    """One row per order key: which of the three categories it holds, and its label.

    ``sales`` is the fact or the ``sales_lines`` behind it.
    """
    labels = _labels(sales, products_dim)
    order_key = F.col("order_key") if _by(sales) == "key" else surrogate_key("order_id").alias("order_key")
    return labels.select(order_key, "has_beverage", "has_pastry", "has_savory", "product_mix_type")


FLAT_ORDER_DETAILS_COLUMNS = [
    "order_detail_id", "order_date", "customer_id", "registration_date", "level_of_discount",
    "order_type", "order_id", "discount_applied", "product_name", "product_category", "price",
    "store_name", "latitude", "longitude", "address", "district", "quantity", "sub_total",
    "discount_rate", "discount_amount", "total_amount", "product_mix_type",
]


def placed_sales(
    sales: DataFrame, customers_dim: DataFrame, orders_dim: DataFrame, products_dim: DataFrame
) -> DataFrame:
    """Sales with what their order and buyer add: all of the sales mart that takes a shuffle.

    The basket label is an aggregate over the order's lines joined back to
    each line.  It is a grouped aggregate rather than a window, so an order
    with a huge number of lines is combined map-side instead of landing in
    one task; joining it back and joining ``dim_order`` are both on
    the order, so the lines are shuffled once for both and adaptive
    execution can split a hot order in either join.  The customer lookup
    spreads the many anonymous lines over all tasks.
    """
    by = _by(sales)
    labels = _labels(sales, products_dim).select(f"order_{by}", "product_mix_type")
    labelled = left_lookup(sales, labels, f"order_{by}", nulls_possible=False)
    order_columns = dict.fromkeys([f"order_{by}", "order_type", "order_id", "discount_applied"])
    with_order = left_lookup(labelled, orders_dim.select(*order_columns), f"order_{by}", nulls_possible=False)
    customer_columns = dict.fromkeys([f"customer_{by}", "customer_id", "registration_date", "level_of_discount"])
    return left_lookup(with_order, customers_dim.select(*customer_columns), f"customer_{by}")


def named_sales(placed: DataFrame, products_dim: DataFrame, stores_dim: DataFrame) -> DataFrame:
    """The sales mart from ``placed_sales``: adds amounts, product and store, whose long texts are never shuffled."""
    by = "key" if "order_key" in placed.columns else "id"
    priced = placed if by == "key" else star.with_amounts(placed).drop("price")
    with_product = left_lookup(
        priced,
        products_dim.select(f"product_{by}", "product_name", "product_category", "price"),
        f"product_{by}",
    )
    with_store = left_lookup(
        with_product,
        stores_dim.select(f"store_{by}", "store_name", "latitude", "longitude", "address", "district"),
        f"store_{by}",
    )
    return with_store.select(
        *[
            round_money("total_amount", 2, "decimal(28,2)").alias("total_amount")
            if c == "total_amount"
            else F.col(c)
            for c in FLAT_ORDER_DETAILS_COLUMNS
        ]
    )


def flat_order_details(
    sales: DataFrame,
    customers_dim: DataFrame,
    orders_dim: DataFrame,
    products_dim: DataFrame,
    stores_dim: DataFrame,
) -> DataFrame:
    """The 22-column sales mart: each sales line with its dimensions and basket label.

    ``sales`` is the fact or, for less to shuffle, the ``sales_lines`` behind it.
    """
    return named_sales(placed_sales(sales, customers_dim, orders_dim, products_dim), products_dim, stores_dim)


def _rule(r: Column, f: Column, m: Column, bounds) -> Column:
    scores = {"r": r, "f": f, "m": m}
    cond = None
    for score, op, value in bounds:
        c = scores[score]
        term = {">": c > value, ">=": c >= value, "<": c < value, "<=": c <= value, "=": c == value}[op]
        cond = term if cond is None else cond & term
    return cond


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Name the RFM segment of a score triple: the first matching rule wins."""
    expr = None
    for name, bounds in SEGMENT_RULES:
        cond = _rule(r, f, m, bounds)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(DEFAULT_SEGMENT)


def customer_activity(fact: DataFrame, as_of: dt.date, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """One row per registered customer key: order counts, last order and spend.

    Counting distinct orders twice in one grouping makes Spark expand every
    row; grouping by (customer, order) first and then by customer keeps both
    steps plain partial aggregations, which also absorb heavy buyers.
    """
    cutoff = F.date_sub(F.lit(as_of), active_days)
    per_order = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "order_key")
        .agg(F.max("order_date").alias("last_date"), F.sum("total_amount").alias("order_total"))
    )
    return per_order.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders_all_time"),
        F.count_if(F.col("last_date") >= cutoff).alias("orders_past_180_days"),
        F.max("last_date").alias("last_order_date"),
        F.sum("order_total").cast("decimal(38,6)").alias("monetary"),
    )


def score_customers(activity: DataFrame, as_of: dt.date, tiles: int = RFM_TILES) -> DataFrame:
    """Add recency, frequency and the three quintile scores and segment."""
    prep = activity.withColumn(
        "recency", F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int")
    ).withColumn("frequency", F.col("orders_all_time").cast("bigint"))
    scored = quantile_tiles(
        prep,
        "customer_key",
        {"r_score": ("recency", True), "f_score": ("frequency", False), "m_score": ("monetary", False)},
        tiles=tiles,
    )
    return scored.withColumn(
        "segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    )


def rfm_segments(fact: DataFrame, as_of: dt.date, tiles: int = RFM_TILES) -> DataFrame:
    """Quintile scores on recency, frequency and monetary value, and the segment."""
    scored = score_customers(customer_activity(fact, as_of), as_of, tiles)
    return scored.select(
        "customer_key", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "segment"
    )


def rfm_score_grid(segments: DataFrame) -> DataFrame:
    """Customers per score triple, with the segment the triple decides."""
    return segments.groupBy("r_score", "f_score", "m_score").agg(
        F.first("segment").alias("segment"), F.count(F.lit(1)).alias("customers")
    ).select("r_score", "f_score", "m_score", "segment", "customers")


def flat_customer_metrics(
    fact: DataFrame, customers_dim: DataFrame, as_of: dt.date, active_days: int = ACTIVE_DAYS
) -> DataFrame:
    """The customer mart: one row per registered buyer key and registration date."""
    scored = score_customers(customer_activity(fact, as_of, active_days), as_of)
    registrations = customers_dim.groupBy("customer_key", "registration_date").agg(
        F.count(F.lit(1)).alias("copies")
    )
    joined = scored.join(shuffled(registrations), "customer_key", "inner")
    ltv = round_money(F.col("monetary") * F.col("copies"), 2, "decimal(38,2)")
    return joined.select(
        "customer_key",
        "registration_date",
        F.when(F.col("orders_past_180_days") > 0, 1).otherwise(0).cast("int").alias("is_active_180d"),
        F.col("orders_all_time").cast("bigint").alias("orders_all_time"),
        F.col("orders_past_180_days").cast("bigint").alias("orders_past_180_days"),
        F.col("recency").cast("int").alias("days_since_last_order"),
        ltv.alias("ltv"),
        F.datediff(F.lit(as_of), F.col("registration_date")).cast("int").alias("customer_age_days"),
        rounded_ratio(ltv, F.col("orders_all_time")).alias("avg_order_value"),
        "r_score",
        "f_score",
        "m_score",
        "segment",
    )
