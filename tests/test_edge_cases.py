"""A hand-built shop with every edge case the models must get right.

The rows are made up for the test: half-cent discounts, an order exactly 180
days old, unknown store, product and customer ids, an anonymous order, an
order before its buyer registered, an order with no lines and a line with no
order.  Expected values are worked out by hand in exact decimal arithmetic.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from roastery.plans import marts, orders, sales_reports, star
from roastery.sources.raw import RAW_SCHEMAS, RawTables

AS_OF = dt.date(2024, 7, 1)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


CUSTOMERS = [
    (1, "3%", d("2022-01-01")),
    (2, "5%", d("2022-06-15")),
    (3, "10%", d("2023-03-01")),
    (4, "None", d("2023-01-10")),
    (5, "15%", d("2024-06-25")),
    (6, "7%", d("2022-02-02")),
    (7, "3%", d("2022-05-05")),
    (8, "5%", d("2023-09-09")),
]
PRODUCTS = [
    (1, "Drip", "Beverage", D("2.50")),
    (2, "Mocha", "Beverage", D("4.50")),
    (3, "Scone", "Pastry", D("3.00")),
    (4, "Wrap", "Savory", D("4.00")),
    (5, "Mug", "Merch", D("12.00")),
]
STORES = [
    (1, "North", "Hill", "Metro", "1 Main St, Metro", 50.5, 30.5),
    (2, "South", "Dock", "Metro", "2 Main St, Metro", 50.25, 30.25),
]
_DISCOUNTED = {1, 2, 3, 4, 5, 8, 9, 10, 13}
_ORDERS = [
    (1, "2024-06-30", "In-store", 1, 1),
    (2, "2024-05-01", "Takeaway", 1, 1),
    (3, "2023-12-01", "In-store", 1, 2),
    (4, "2024-01-03", "Takeaway", 2, 1),
    (5, "2024-01-02", "In-store", 3, 2),
    (6, "2023-02-01", "In-store", 4, 2),
    (7, "2023-03-01", "Takeaway", 4, 1),
    (8, "2024-06-20", "Takeaway", 5, 1),
    (9, "2023-08-15", "In-store", 6, 9),
    (10, "2022-06-01", "In-store", 7, 1),
    (11, "2024-06-30", "Takeaway", None, 2),
    (12, "2024-06-29", "In-store", 99, 1),
    (13, "2024-06-28", "In-store", 8, 1),
]
ORDERS = [(i, d(day), t, c, s, None, None, i in _DISCOUNTED, None) for i, day, t, c, s in _ORDERS]
LINES = [
    (1, 1, 2, 2), (2, 1, 3, 1), (3, 1, 4, 1), (4, 2, 1, 1), (5, 2, 3, 1), (6, 3, 2, 1), (7, 3, 4, 2),
    (8, 4, 1, 1), (9, 4, 1, 1), (10, 5, 5, 2), (11, 6, 3, 1), (12, 6, 4, 1), (13, 7, 3, 1), (14, 8, 4, 1),
    (15, 9, 1, 1), (16, 9, 5, 1), (17, 10, 99, 1), (18, 11, 2, 1), (19, 12, 3, 2), (20, 99, 1, 1),
]


@pytest.fixture(scope="module")
def raw(spark) -> RawTables:
    return RawTables(
        customers=spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["shop_customers"]),
        products=spark.createDataFrame(PRODUCTS, RAW_SCHEMAS["shop_products"]),
        stores=spark.createDataFrame(STORES, RAW_SCHEMAS["shop_stores"]),
        orders=spark.createDataFrame(ORDERS, RAW_SCHEMAS["shop_orders"]),
        order_details=spark.createDataFrame(LINES, RAW_SCHEMAS["shop_order_details"]),
    )


@pytest.fixture(scope="module")
def built(raw):
    return star.star_schema(raw)


def test_fact_amounts_and_rounding(built):
    fact = {r["order_detail_id"]: r for r in built["fact_order_details"].collect()}
    assert sorted(fact) == list(range(1, 20))
    assert fact[4]["total_amount"] == D("2.425")
    assert fact[4]["discount_rate"] == D("0.03")
    assert fact[10]["sub_total"] == D("24.00") and fact[10]["total_amount"] == D("21.60")
    assert fact[11]["discount_rate"] == 0
    assert fact[17]["sub_total"] is None and fact[17]["product_key"] is None
    assert fact[18]["customer_key"] is None and fact[18]["discount_rate"] == 0
    assert fact[19]["customer_key"] is None
    assert fact[15]["store_key"] is None
    assert sum(r["total_amount"] for r in fact.values() if r["total_amount"] is not None) == D("96.715")


def test_sales_mart_rounds_each_line(built):
    sales = marts.flat_order_details(
        built["fact_order_details"], built["dim_customer"], built["dim_order"], built["dim_product"], built["dim_store"]
    )
    rows = {r["order_detail_id"]: r for r in sales.collect()}
    assert rows[4]["total_amount"] == D("2.43") and rows[6]["total_amount"] == D("4.37")
    assert sum(r["total_amount"] for r in rows.values() if r["total_amount"] is not None) == D("96.74")
    labels = {r["order_id"]: r["product_mix_type"] for r in rows.values()}
    assert labels == {
        1: "All Categories", 2: "Beverage + Pastry", 3: "Beverage + Savory", 4: "Beverage Only",
        5: "Other", 6: "Pastry + Savory", 7: "Pastry Only", 8: "Savory Only", 9: "Beverage Only",
        10: "Other", 11: "Beverage Only", 12: "Pastry Only",
    }
    stores = {r["store_name"]: r for r in sales_reports.store_performance(sales).collect()}
    assert (stores["North"]["orders"], stores["North"]["revenue"], stores["North"]["aov"]) == (7, D("38.02"), D("5.43"))
    assert (stores["South"]["orders"], stores["South"]["revenue"], stores["South"]["aov"]) == (4, D("45.23"), D("11.31"))
    assert (stores[None]["orders"], stores[None]["revenue"], stores[None]["aov"]) == (1, D("13.49"), D("13.49"))


EXPECTED_MART = {
    1: (1, 3, 2, 1, D("32.98"), 912, D("10.99"), 5, 5, 5, "Champions"),
    2: (1, 1, 1, 180, D("4.75"), 747, D("4.75"), 3, 2, 2, "Other"),
    3: (0, 1, 0, 181, D("21.60"), 488, D("21.60"), 2, 3, 4, "Big Spenders"),
    4: (0, 2, 0, 488, D("10.00"), 538, D("5.00"), 1, 4, 2, "At Risk"),
    5: (1, 1, 1, 11, D("3.40"), 6, D("3.40"), 4, 2, 1, "New Customers"),
    6: (0, 1, 0, 321, D("13.49"), 880, D("13.49"), 2, 1, 3, "Other"),
    7: (0, 1, 0, 761, None, 788, None, 1, 1, 1, "Churned"),
}


def test_customer_mart(built):
    mart = marts.flat_customer_metrics(built["fact_order_details"], built["dim_customer"], AS_OF)
    ids = {r["customer_key"]: r["customer_id"] for r in built["dim_customer"].collect()}
    got = {
        ids[r["customer_key"]]: (
            r["is_active_180d"], r["orders_all_time"], r["orders_past_180_days"], r["days_since_last_order"],
            r["ltv"], r["customer_age_days"], r["avg_order_value"], r["r_score"], r["f_score"], r["m_score"],
            r["segment"],
        )
        for r in mart.collect()
    }
    assert got == EXPECTED_MART


def test_repeated_customer_row_multiplies_lifetime_value(spark, raw):
    doubled = RawTables(
        customers=raw.customers.unionByName(raw.customers.where("CustomerId = 4")),
        products=raw.products, stores=raw.stores, orders=raw.orders, order_details=raw.order_details,
    )
    built = star.star_schema(doubled)
    mart = marts.flat_customer_metrics(built["fact_order_details"], built["dim_customer"], AS_OF)
    row = mart.where(mart.customer_key == "a87ff679a2f3e71d9181a67b7542122c").collect()
    assert len(row) == 1
    # Two identical customer rows: each line pairs with both, so ltv doubles.
    assert row[0]["ltv"] == D("40.00")
    assert row[0]["orders_all_time"] == 2


def test_order_totals_half_cent(raw):
    totals = {r["order_id"]: r for r in orders.order_totals(raw.orders, raw.order_details, raw.products, raw.customers).collect()}
    assert (totals[9]["sub_total"], totals[9]["discount_amount"], totals[9]["total_amount"]) == (D("14.50"), D("1.02"), D("13.48"))
    assert totals[13]["sub_total"] == D("0.00") and totals[13]["discount_applied"] is True
    assert totals[11]["discount_applied"] is False
    assert totals[12]["discount_amount"] == D("0.00")


def test_calendar(spark):
    cal = star.dim_date(spark, AS_OF, dt.date(2022, 1, 1))
    rows = cal.orderBy("date").collect()
    assert len(rows) == 913
    assert sum(r["is_weekend"] for r in rows) == 262
    assert tuple(rows[0]) == (20220101, dt.date(2022, 1, 1), 2022, 1, 1, 1, "Saturday", True)
    assert any(r["date"] == dt.date(2024, 2, 29) for r in rows)
    assert star.dim_date(spark, dt.date(2021, 1, 1), dt.date(2022, 1, 1)).count() == 0
