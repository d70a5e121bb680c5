"""What to offer to whom, and what a new price does to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.operators.lookup import shuffled


def product_offers(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_details: DataFrame, pairs: DataFrame, most: int = 3
) -> DataFrame:
    """For each registered buyer up to ``most`` products never bought that sell best with what they buy.

    ``pairs`` is ``product_pair_affinity``.  A product's ``score`` is the number of
    baskets that hold it together with one of the buyer's products, summed over
    these; ties go to the smaller id.  Only products with a price are offered.
    Buyers of the same products get the same offers, which are worked out once.
    """
    members = customers.select("CustomerId").distinct()
    heads = orders.select("OrderId", "CustomerId").distinct().join(shuffled(members), "CustomerId", "left_semi")
    bought = heads.join(order_details.select("OrderId", "ProductId").distinct(), "OrderId")
    baskets = bought.groupBy("CustomerId").agg(F.array_sort(F.collect_set("ProductId")).alias("bought"))
    swapped = pairs.select(F.col("product_b").alias("product_a"), F.col("product_a").alias("product_b"), "together")
    both_ways = pairs.select("product_a", "product_b", "together").unionByName(swapped)
    offered = products.where("Price IS NOT NULL").select(F.col("ProductId").alias("product_b")).distinct()
    scored = (
        baskets.select("bought").distinct()
        .select("bought", F.explode("bought").alias("product_a"))
        .join(both_ways.join(offered, "product_b", "left_semi"), "product_a")
        .where(~F.array_contains("bought", F.col("product_b")))
        .groupBy("bought", F.col("product_b").alias("product_id"))
        .agg(F.sum("together").alias("score"))
    )
    best_first = Window.partitionBy("bought").orderBy(F.desc("score"), "product_id")
    offers = scored.withColumn("offer_rank", F.row_number().over(best_first)).where(F.col("offer_rank") <= most)
    return baskets.join(offers, "bought").select(F.col("CustomerId").alias("customer_id"), "offer_rank", "product_id", "score")


def price_change_effect(product_history: DataFrame, orders: DataFrame, order_details: DataFrame, days: int = 90) -> DataFrame:
    """Every price change with the product's units, and its share of all units, in the ``days`` before it and from it on.

    A product that was off the list in between has no price change, nor has one
    whose old or new price is missing.  Repeated lines and headers count once,
    and lines without a header don't count.
    """
    along = Window.partitionBy("product_id").orderBy("valid_from")
    changes = (
        product_history.select(
            "product_id", F.col("valid_from").alias("changed_on"), F.lag("price").over(along).alias("old_price"),
            F.col("price").alias("new_price"), F.lag("valid_to").over(along).alias("until"),
        )
        .where("until = changed_on AND old_price <> new_price")
        .drop("until")
    )
    placed = orders.select("OrderId", "OrderDate").distinct()
    sold = order_details.distinct().join(placed, "OrderId").groupBy("ProductId", "OrderDate").agg(F.sum("Quantity").alias("units"))
    sold = sold.select(F.col("ProductId").alias("of_product"), F.col("OrderDate").alias("sold_on"), "units")
    every = sold.groupBy(F.col("sold_on").alias("day")).agg(F.sum("units").alias("all_units"))
    # A row for each change and day, so that both joins are on equal keys.
    dated = changes.withColumn("offset", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))))
    dated = dated.withColumn("on", F.date_add("changed_on", F.col("offset")))
    dated = dated.join(every, F.col("on") == F.col("day"), "left")
    dated = dated.join(sold, (F.col("on") == F.col("sold_on")) & (F.col("product_id") == F.col("of_product")), "left")

    def total(units: str, side: str):
        return F.coalesce(F.sum(F.when(F.expr(side), F.col(units))), F.lit(0)).cast("bigint")

    sides = {"before": "offset < 0", "after": "offset >= 0"}
    keys = ["product_id", "changed_on", "old_price", "new_price"]
    summed = dated.groupBy(*keys).agg(
        *[total("units", side).alias(f"units_{name}") for name, side in sides.items()],
        *[total("all_units", side).alias(f"all_{name}") for name, side in sides.items()],
    )
    shares = [F.try_divide(F.col(f"units_{name}").cast("double"), F.col(f"all_{name}")).alias(f"share_{name}") for name in sides]
    return summed.select(*keys, "units_before", "units_after", *shares)
