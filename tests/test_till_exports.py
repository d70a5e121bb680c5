"""Full till exports: loading, products through time, sales at the price of their day, demand forecast.

All export lines are made up for the test, malformed ones on purpose.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from roastery import jobs
from roastery.plans import forecast, orders, till_exports
from roastery.sources.raw import EXPORT_FILES, RAW_SCHEMAS, TILL_EXPORTS_SCHEMA, read_table
from roastery.sources.store import TableStore

HEADERS = {name: ",".join(RAW_SCHEMAS[table].names) for name, table in EXPORT_FILES.items()}
JAN, APR, JUL, OCT = dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1), dt.date(2024, 10, 1)


def lines_of(export_id, day, **files):
    """Rows of one export; a file given as None is missing, one not given has only its header."""
    rows = []
    for name in EXPORT_FILES:
        lines = files.get(name.removesuffix(".csv"), [])
        if lines is not None:
            rows += [(export_id, day, name, no, line) for no, line in enumerate([HEADERS[name], *lines], 1)]
    return rows


def exports_of(spark, *exports):
    return spark.createDataFrame([row for export in exports for row in export], TILL_EXPORTS_SCHEMA)


def test_an_export_stops_at_its_first_bad_file(spark, tmp_path):
    store_line = '1,Drip & Dough,,Northvale,"84 Linden St, ""B""",51.2,-6.75\r'
    exports = exports_of(
        spark,
        lines_of(1, JAN, Customers=["1,3%,2023-12-01"], Products=["1,Drip,Beverage,2.50", ""], Stores=[store_line]),
        lines_of(2, APR, Customers=["1,5%,2023-12-01", "2,,"], Products=["1,Drip,Beverage,2,75", "2,,Pastry,1.00", "3,Mug,,"]),
        lines_of(3, JUL, Customers=[], Orders=None, Products=["1,Drip,Beverage,3.00"]),
    )
    store = TableStore(spark, str(tmp_path))
    status = {(r["export_id"], r["file_name"]): tuple(r)[2:] for r in till_exports.load_till_exports(exports, store).collect()}
    done, skipped = ("loaded", 0, 0), ("skipped", 0, 0)
    assert status == {
        (1, "Customers.csv"): ("loaded", 1, 0), (1, "Orders.csv"): done, (1, "Products.csv"): ("loaded", 1, 0),
        (1, "OrderDetails.csv"): done, (1, "Stores.csv"): ("loaded", 1, 0),
        (2, "Customers.csv"): ("loaded", 2, 0), (2, "Orders.csv"): done, (2, "Products.csv"): ("failed", 0, 2),
        (2, "OrderDetails.csv"): skipped, (2, "Stores.csv"): skipped,
        (3, "Customers.csv"): done, (3, "Orders.csv"): ("failed", 0, 0), (3, "Products.csv"): skipped,
        (3, "OrderDetails.csv"): skipped, (3, "Stores.csv"): skipped,
    }
    assert store.read("shop_customers").count() == 0
    assert [tuple(r) for r in store.read("shop_products").collect()] == [(1, "Drip", "Beverage", D("2.50"))]
    assert [tuple(r) for r in store.read("shop_stores").collect()] == [
        (1, "Drip & Dough", None, "Northvale", '84 Linden St, "B"', 51.2, -6.75)
    ]


def test_product_versions(spark):
    exports = exports_of(
        spark,
        lines_of(1, JAN, Products=["1,Drip,Beverage,2.50", "2,Scone,,3.00", "3,Mug,Merch,9.00"]),
        lines_of(2, APR, Products=["1,Drip,Beverage,9.99", "1,Drip,Beverage,2.75", "2,Scone,,3.00"]),
        lines_of(3, APR, Products=["1,Drip,Beverage,broken"]),
        lines_of(4, JUL, Products=["1,Drip,Beverage,2.50", "2,Scone,,3.00", "3,Mug,Merch,9.00"]),
        lines_of(5, OCT, Products=["1,Drip,Beverage,2.50", "3,Mug,Merch,9.00"]),
    )
    found = {tuple(r)[:3] + (r["price"],) for r in till_exports.product_history(exports).collect()}
    assert found == {
        (1, JAN, APR, D("2.50")), (1, APR, JUL, D("2.75")), (1, JUL, None, D("2.50")),
        (2, JAN, OCT, D("3.00")), (3, JAN, APR, D("9.00")), (3, JUL, None, D("9.00")),
    }


def test_lines_keep_the_price_and_level_of_their_day(spark):
    heads = [(1, JAN, 7), (1, JAN, 7), (2, APR, 7), (3, JUL, None), (4, JUL, 8)]
    raw_orders = spark.createDataFrame(
        [(i, day, None, who, None, None, None, None, None) for i, day, who in heads], RAW_SCHEMAS["shop_orders"]
    )
    raw_lines = spark.createDataFrame(
        [(1, 1, 1, 2), (1, 1, 1, 2), (2, 2, 1, 2), (3, 3, 1, None), (4, 4, 5, 1), (5, 99, 1, 1)], RAW_SCHEMAS["shop_order_details"]
    )
    prices = spark.createDataFrame([(1, APR, D("3.00")), (1, OCT, D("4.00"))], "product_id bigint, valid_from date, price decimal(10,2)")
    levels = spark.createDataFrame(
        [(7, None, D("0.05")), (7, APR, D("0.10")), (8, JAN, None)],
        "customer_id bigint, valid_from date, level_of_discount decimal(5,4)",
    )
    sold = orders.as_sold_order_details(raw_orders, raw_lines, prices, levels)
    assert {(r["order_detail_id"], r["price"], r["discount_rate"], r["total_amount"]) for r in sold.collect()} == {
        (1, D("3.00"), D("0.05"), D("5.70")), (2, D("3.00"), D("0.10"), D("5.40")),
        (3, D("3.00"), D("0"), None), (4, None, D("0"), None),
    }
    assert sold.count() == 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_history_equals_plain_python(spark, data_root, folder):
    files = defaultdict(dict)
    for r in read_table(spark, str(data_root / folder), "till_exports").where("file_name = 'Products.csv'").collect():
        files[r["export_date"], r["export_id"]][r["line_no"]] = re.sub("\r$", "", r["line"])
    lists = {}
    for (day, _), lines in sorted(files.items()):
        fields = [next(csv.reader([text])) for no, text in sorted(lines.items()) if no > 1 and text]
        good = (r"-?\d+", r".+", r".*", r"(-?\d+(\.\d\d?)?)?")
        if all(len(f) == 4 and all(re.fullmatch(p, v) for p, v in zip(good, f)) for f in fields):
            lists[day] = {int(f[0]): (f[1], f[2] or None, D(f[3]) if f[3] else None) for f in fields}
    expected, current = [], {}
    for day, listed in lists.items():
        for product in set(current) | set(listed):
            since, version = current.get(product, (None, None))
            if version != listed.get(product):
                if version:
                    expected.append((product, since, day, *version))
                current.pop(product, None)
                if product in listed:
                    current[product] = (day, listed[product])
    expected += [(product, since, None, *version) for product, (since, version) in current.items()]
    assert Counter(map(tuple, jobs.product_history(spark, str(data_root / folder)).collect())) == Counter(expected)


@pytest.mark.parametrize("cutoff", [dt.date(2024, 12, 4), dt.date(2024, 3, 1)])
def test_forecast_beats_the_mean_of_the_last_four_weekdays(spark, data_root, cutoff):
    raw_orders = read_table(spark, str(data_root / "sf0.01"), "shop_orders")
    rows = forecast.store_demand_forecast(raw_orders, cutoff).collect()
    placed = Counter(
        (r["StoreId"], r["OrderDate"]) for r in raw_orders.select("StoreId", "OrderDate", "OrderId").distinct().collect() if r["StoreId"]
    )
    days = [cutoff + dt.timedelta(days=i) for i in range(28)]
    stores = {store for store, day in placed if day < cutoff}
    assert {(r["store_id"], r["order_date"]) for r in rows} == {(s, day) for s in stores for day in days} and len(rows) == len(stores) * 28
    assert all(r["orders"] == placed[r["store_id"], r["order_date"]] and r["forecast"] >= 0 for r in rows)

    def plain(store, day):
        before = [day - dt.timedelta(weeks=w) for w in range(1, 9)]
        return sum(placed[store, b] for b in before if cutoff - dt.timedelta(days=28) <= b < cutoff) / 4

    error = sum((r["forecast"] - r["orders"]) ** 2 for r in rows)
    assert error < sum((plain(r["store_id"], r["order_date"]) - r["orders"]) ** 2 for r in rows)


def test_later_orders_never_change_a_forecast(spark, data_root):
    cutoff = dt.date(2024, 6, 1)
    raw_orders = read_table(spark, str(data_root / "sf0.001"), "shop_orders")
    whole = forecast.store_demand_forecast(raw_orders, cutoff).drop("orders")
    past = forecast.store_demand_forecast(raw_orders.where(raw_orders.OrderDate < cutoff), cutoff).drop("orders")
    assert Counter(map(tuple, whole.collect())) == Counter(map(tuple, past.collect()))
