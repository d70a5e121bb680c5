"""Cleaned tables and restated revenue, over the hand-built shop and the odd tables."""

from __future__ import annotations

from decimal import Decimal as D
from roastery.plans import cleaning, marts, sales_reports
from roastery.sources.raw import RAW_SCHEMAS, RawTables
from roastery.sources.store import TableStore
from tests.test_edge_cases import built, d, raw


def test_every_row_is_accounted_for(spark, raw, tmp_path):
    extra = spark.createDataFrame([(1, "5%", d("2023-01-01")), (1, "7%", d("2023-01-01")), (2, "15%", None)], RAW_SCHEMAS["shop_customers"])
    dirty = RawTables(
        customers=raw.customers.unionByName(extra).unionByName(extra), products=raw.products, stores=raw.stores,
        orders=raw.orders.unionByName(raw.orders.where("OrderId < 4")).selectExpr(
            *[f"CASE WHEN OrderType = 'In-store' THEN ' IN store' ELSE OrderType END AS {c}" if c == "OrderType" else c for c in raw.orders.columns]
        ),
        order_details=raw.order_details.unionByName(raw.order_details.where("OrderDetailId = 3")),
    )
    store = TableStore(spark, str(tmp_path / "clean"))
    assert {tuple(r) for r in cleaning.stage_clean_tables(dirty, store).collect()} == {
        ("shop_customers", 14, 3, 3, 0, 8), ("shop_products", 5, 0, 0, 0, 5), ("shop_stores", 2, 0, 0, 0, 2),
        ("shop_orders", 16, 3, 0, 0, 13), ("shop_order_details", 21, 1, 0, 2, 18),
    }
    levels = {r["CustomerId"]: r["LevelOfDiscount"] for r in store.read("shop_customers").collect()}
    assert (levels[1], levels[2]) == ("7%", "5%")
    assert {r[0] for r in store.read("shop_orders").select("OrderType").collect()} == {"In-store", "Takeaway"}
    left_out = {(r["OrderDetailId"], r["reason"]) for r in store.read(cleaning.QUARANTINE_TABLE).collect()}
    assert left_out == {(17, "unknown product"), (20, "unknown order")}


def test_restated_revenue(built):
    sales = marts.flat_order_details(
        built["fact_order_details"], built["dim_customer"], built["dim_order"], built["dim_product"], built["dim_store"]
    )
    rows = sales_reports.revenue_restatement(sales.where("order_id <> 9"), sales.where("order_id <> 8")).collect()
    changed = {tuple(r) for r in rows if r["revenue_change"] or r["orders_before"] != r["orders_after"]}
    assert changed == {
        (d("2023-08-01"), None, 0, 1, D("0.00"), D("13.49"), D("13.49")),
        (d("2024-06-01"), "North", 3, 2, D("24.92"), D("21.52"), D("-3.40")),
    }
    assert len(rows) == 10
