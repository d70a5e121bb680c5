"""Price changes and build comparison, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from roastery.plans import promotions


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_price_changes_compare_the_days_before_and_after(spark):
    history = spark.createDataFrame(
        [
            (1, day("2024-01-01"), day("2024-06-01"), "Latte", "Coffee", D("3.00")),
            (1, day("2024-06-01"), day("2024-07-01"), "Latte", "Coffee", D("3.50")),
            (1, day("2024-07-01"), None, "Caffe Latte", "Coffee", D("3.50")),  # only the name changed
            (2, day("2024-01-01"), day("2024-02-01"), "Tea", "Tea", D("2.00")),
            (2, day("2024-03-01"), day("2024-08-01"), "Tea", "Tea", D("2.50")),  # off the list in between
            (2, day("2024-08-01"), day("2024-09-01"), "Tea", "Tea", None),
            (2, day("2024-09-01"), day("2030-01-01"), "Tea", "Tea", D("2.00")),
            (2, day("2030-01-01"), None, "Tea", "Tea", D("9.00")),  # no sales near this change
        ],
        "product_id bigint, valid_from date, valid_to date, product_name string, product_category string, price decimal(10,2)",
    )
    orders = spark.createDataFrame(
        [(1, day("2024-03-02")), (2, day("2024-03-03")), (3, day("2024-05-31")), (4, day("2024-06-01")), (5, day("2024-08-29")), (6, day("2024-08-30")), (4, day("2024-06-01"))],
        "OrderId bigint, OrderDate date",
    )
    lines = [(1, 1, 1, 100), (2, 2, 1, 4), (3, 3, 1, 2), (4, 3, 9, 6), (5, 4, 1, 5), (6, 4, None, 5), (7, 5, 2, 10), (8, 6, 1, 100), (9, 3, 1, None), (10, 77, 1, 50)]
    lines = spark.createDataFrame([*lines, lines[1]], "OrderDetailId bigint, OrderId bigint, ProductId bigint, Quantity int")
    found = promotions.price_change_effect(history, orders, lines)
    assert found.columns == ["product_id", "changed_on", "old_price", "new_price", "units_before", "units_after", "share_before", "share_after"]
    assert set(map(tuple, found.collect())) == {
        (1, day("2024-06-01"), D("3.00"), D("3.50"), 6, 5, 0.5, 0.25),
        (2, day("2030-01-01"), D("2.00"), D("9.00"), 0, 0, None, None),
    }
    assert promotions.price_change_effect(history, orders.limit(0), lines).count() == 2
