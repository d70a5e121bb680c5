"""The star schema: four dimensions, the calendar and the line-level sales fact.

Dimensions are plain projections of the raw tables with an MD5 surrogate key.
Nothing is deduplicated: a repeated raw row stays repeated and the fact
multiplies through every matching row, so a repeated id shows up as
repeated lines where the checks in ``roastery.operators.quality`` flag it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.functions.dates import date_key, day_name, is_weekend
from roastery.functions.keys import surrogate_key
from roastery.functions.money import parse_discount_level
from roastery.operators.lookup import left_lookup, shuffled
from roastery.session import shares
from roastery.sources.raw import RawTables

# First day of the calendar dimension.
CALENDAR_START = dt.date(2022, 1, 1)


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per raw customer record with its key and parsed discount rate."""
    return customers.select(
        surrogate_key("CustomerId").alias("customer_key"),
        F.col("CustomerId").cast("bigint").alias("customer_id"),
        F.col("RegistrationDate").alias("registration_date"),
        parse_discount_level("LevelOfDiscount").alias("level_of_discount"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    """One row per product; text and the current price carried unchanged."""
    return products.select(
        surrogate_key("ProductId").alias("product_key"),
        F.col("ProductId").cast("bigint").alias("product_id"),
        F.col("ProductName").alias("product_name"),
        F.col("ProductCategory").alias("product_category"),
        F.col("Price").cast("decimal(10,2)").alias("price"),
    )


def dim_store(stores: DataFrame) -> DataFrame:
    """One row per store with its name, district, city, address and position."""
    return stores.select(
        surrogate_key("StoreId").alias("store_key"),
        F.col("StoreId").cast("bigint").alias("store_id"),
        F.col("StoreName").alias("store_name"),
        F.col("District").alias("district"),
        F.col("City").alias("city"),
        F.col("Address").alias("address"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
    )


def dim_order(orders: DataFrame) -> DataFrame:
    """One row per raw order header: key, order type and the till's discount flag."""
    return orders.select(
        surrogate_key("OrderId").alias("order_key"),
        F.col("OrderId").cast("bigint").alias("order_id"),
        F.col("OrderType").alias("order_type"),
        F.col("DiscountApplied").alias("discount_applied"),
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty if reversed.

    Generated with ``spark.range`` so the days are spread over tasks rather
    than built as one array in a single row.
    """
    n_days = (end - start).days + 1
    return spark.range(max(n_days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )


def dim_date(spark: SparkSession, as_of: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """Calendar from ``start`` to ``as_of``: key, parts, day name and weekend flag."""
    d = F.col("date")
    return date_spine(spark, start, as_of).select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    )


def sales_lines(
    orders: DataFrame,
    order_details: DataFrame,
    customers_dim: DataFrame,
    products_dim: DataFrame,
    stores_dim: DataFrame,
    orders_dim: DataFrame,
) -> DataFrame:
    """Every order line with its header, current price and discount rate, by plain ids.

    Headers and lines pair on OrderId (inner), then each pair meets every
    ``dim_order`` row of its id (inner): both joins are on the order id, so
    they share one hash partitioning.  Buyers are looked up for the headers,
    before these meet their lines.  An id that its dimension does not know
    becomes NULL.  Rows are short, so this is the form to shuffle:
    ``keyed_sales`` adds the long keys and the amounts afterwards.
    """
    heads = orders.select(
        F.col("OrderId").alias("order_id"),
        F.col("CustomerId").alias("customer_id"),
        F.col("StoreId").alias("store_id"),
        F.col("OrderDate").alias("order_date"),
    )
    lines = order_details.select(
        F.col("OrderDetailId").alias("order_detail_id"),
        F.col("OrderId").alias("order_id"),
        F.col("ProductId").alias("product_id"),
        F.col("Quantity").alias("quantity"),
    )

    def known(df: DataFrame, dim: DataFrame, key: str, *carried: str) -> DataFrame:
        found = left_lookup(df, dim.select(key, *carried, F.lit(True).alias("_known")), key)
        return found.withColumn(key, F.when(F.col("_known"), F.col(key))).drop("_known")

    heads = known(heads, customers_dim, "customer_id", "level_of_discount")
    # As many shares as the tables ask for: merged by their compressed size, they would not fit in memory when sorted.
    lines = lines.repartition(shares(orders, order_details), "order_id")
    paired = heads.join(shuffled(lines), "order_id", "inner").join(
        shuffled(orders_dim.select("order_id")), "order_id", "inner"
    )
    with_product = known(known(paired, stores_dim, "store_id"), products_dim, "product_id", "price")
    rate = F.coalesce(F.col("level_of_discount"), F.lit(0).cast("decimal(5,4)")).cast("decimal(5,4)")
    return with_product.withColumn("discount_rate", rate).drop("level_of_discount")


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add the exact amounts of lines with quantity, price and rate; an unknown product has none.

    ``sub_total = quantity * price``, ``discount_amount = sub_total * rate``
    and ``total_amount`` is the rest.
    """
    sub_total = F.col("quantity") * F.col("price")
    discount = sub_total * F.col("discount_rate")
    return lines.withColumns(
        {
            "sub_total": sub_total.cast("decimal(21,2)"),
            "discount_amount": discount.cast("decimal(27,6)"),
            "total_amount": (sub_total - discount).cast("decimal(28,6)"),
        }
    )


def keyed_sales(lines: DataFrame) -> DataFrame:
    """The fact's rows from ``sales_lines``: surrogate keys instead of ids, and the amounts."""
    keys = ("order_detail", "order", "customer", "store", "product")
    key = {k: surrogate_key(f"{k}_id").alias(f"{k}_key") for k in keys}
    return with_amounts(lines).select(
        key["order_detail"],
        "order_detail_id",
        *[key[k] for k in keys[1:]],
        "order_date",
        "quantity",
        "sub_total",
        "discount_rate",
        "discount_amount",
        "total_amount",
    )


def fact_order_details(
    orders: DataFrame,
    order_details: DataFrame,
    customers_dim: DataFrame,
    products_dim: DataFrame,
    stores_dim: DataFrame,
    orders_dim: DataFrame,
) -> DataFrame:
    """Price every order line and resolve its order, customer, store and product keys.

    An unknown id gives a NULL key and, for products, NULL amounts.
    """
    return keyed_sales(sales_lines(orders, order_details, customers_dim, products_dim, stores_dim, orders_dim))


def star_schema(raw: RawTables) -> dict[str, DataFrame]:
    """The four dimensions and the fact built from one set of raw tables, and the ``sales_lines`` behind the fact."""
    dims = {
        "dim_customer": dim_customer(raw.customers),
        "dim_product": dim_product(raw.products),
        "dim_store": dim_store(raw.stores),
        "dim_order": dim_order(raw.orders),
    }
    lines = sales_lines(
        raw.orders,
        raw.order_details,
        dims["dim_customer"],
        dims["dim_product"],
        dims["dim_store"],
        dims["dim_order"],
    )
    return dims | {"sales_lines": lines, "fact_order_details": keyed_sales(lines)}
