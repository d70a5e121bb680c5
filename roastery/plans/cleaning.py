"""Cleaned copies of the raw tables, on which a warehouse counts every sale once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.money import parse_discount_level
from roastery.sources.raw import RawTables
from roastery.sources.store import TableStore

ORDER_TYPES = ("In-store", "Takeaway")
CATEGORIES = ("Beverage", "Pastry", "Savory")
QUARANTINE_TABLE = "quarantined_order_details"


def _respelled(text: str, spellings: tuple[str, ...]) -> Column:
    """The spelling that equals the text but for case, white space and hyphens, else the text as it is."""

    def bare(c: Column) -> Column:
        return F.lower(F.regexp_replace(c, r"[\s-]", ""))

    return F.coalesce(*[F.when(bare(F.col(text)) == bare(F.lit(s)), F.lit(s)) for s in spellings], F.col(text))


def latest_customers(customers: DataFrame) -> DataFrame:
    """One row per customer: the latest registration, on a tie the one with the highest level."""
    newest = Window.partitionBy("CustomerId").orderBy(
        F.desc_nulls_last("RegistrationDate"), parse_discount_level("LevelOfDiscount").desc_nulls_last(), "LevelOfDiscount"
    )
    return customers.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place")


def checked_lines(raw: RawTables) -> DataFrame:
    """Distinct order lines with ``reason``: why a line can't be counted, or NULL."""
    known_orders = raw.orders.select(F.col("OrderId").alias("_order")).distinct()
    known_products = raw.products.select(F.col("ProductId").alias("_product")).distinct()
    lines = raw.order_details.distinct()
    reason = F.when(F.col("_order").isNull(), F.lit("unknown order")).when(F.col("_product").isNull(), F.lit("unknown product"))
    joined = lines.join(known_orders, F.col("OrderId") == F.col("_order"), "left")
    joined = joined.join(known_products, F.col("ProductId") == F.col("_product"), "left")
    return joined.select(*lines.columns, reason.alias("reason"))


def stage_clean_tables(raw: RawTables, store: TableStore) -> DataFrame:
    """Store the five cleaned tables and the lines left out, and return what was removed from each.

    Per table: ``rows_in`` is the sum of ``copies_removed`` (rows equal to
    another), ``superseded`` (older records of a customer), ``quarantined``
    (lines without an order or product) and ``rows_out``.
    """
    lines = checked_lines(raw)
    cleaned = {
        "shop_customers": latest_customers(raw.customers.distinct()),
        "shop_products": raw.products.distinct().withColumn("ProductCategory", _respelled("ProductCategory", CATEGORIES)),
        "shop_stores": raw.stores.distinct(),
        "shop_orders": raw.orders.distinct().withColumn("OrderType", _respelled("OrderType", ORDER_TYPES)),
        "shop_order_details": lines.where("reason IS NULL").drop("reason"),
    }
    store.write(QUARANTINE_TABLE, lines.where("reason IS NOT NULL"))
    removed = []
    for name, table in cleaned.items():
        store.write(name, table)
        rows_in, rows_out = raw.by_name()[name].count(), store.read(name).count()
        quarantined = store.read(QUARANTINE_TABLE).count() if name == "shop_order_details" else 0
        superseded = raw.customers.distinct().count() - rows_out if name == "shop_customers" else 0
        removed.append((name, rows_in, rows_in - superseded - quarantined - rows_out, superseded, quarantined, rows_out))
    return store.spark.createDataFrame(
        removed,
        "table_name string, rows_in bigint, copies_removed bigint, superseded bigint, quarantined bigint, rows_out bigint",
    )
