"""What keeps the jobs in bounds on large tables: small broadcasts, short rows in shuffles, copies dropped after dealing."""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter
from decimal import Decimal

import pytest

from roastery import jobs, session
from roastery.operators.lookup import estimated_bytes, left_lookup
from roastery.operators.ranking import quantile_tiles
from roastery.plans import marts, orders, sales_reports, star
from roastery.sources.raw import RAW_SCHEMAS, RawTables
from roastery.sources.store import TableStore


@pytest.fixture
def raw(spark):
    """A few made-up sales: copies of a header, a line and a customer, an anonymous order, unknown ids."""
    day = dt.date(2024, 5, 1)
    rows = {
        "shop_customers": [(1, "5%", day), (1, "10%", day), (2, None, None)],
        "shop_products": [(1, "Tea", "Beverage", None), (2, "Bun", "Pastry", Decimal(3))],
        "shop_stores": [(1, "Corner", "Old Town", "Graz", "Main Square 1", 1.0, 2.0)],
        "shop_orders": [(i, day, "Takeaway", c, s, None, None, False, None) for i, c, s in [(1, 1, 1), (1, 1, 1), (2, None, 9), (3, 7, 1)]],
        "shop_order_details": [(1, 1, 2, 2), (2, 1, 1, 1), (3, 2, 2, 1), (3, 2, 2, 1), (4, 3, 8, 1), (5, 6, 2, 1)],
    }
    return RawTables(*(spark.createDataFrame(rows[name], schema) for name, schema in RAW_SCHEMAS.items()))


def plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_a_small_file_of_many_ids_is_not_broadcast(spark, tmp_path):
    spark.range(200_000).selectExpr("id AS k", "md5(string(id % 3)) AS v").write.parquet(f"{tmp_path}/dim")
    dim = spark.read.parquet(f"{tmp_path}/dim")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(2 * estimated_bytes(dim)))
        joined = left_lookup(spark.range(10).withColumnRenamed("id", "k"), dim, "k")
        assert not any("Broadcast" in line for line in plan(joined))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_keys_are_made_after_the_last_shuffle(raw):
    built = star.star_schema(raw)
    dims = [built[f"dim_{name}"] for name in ("customer", "order", "product", "store")]
    mart = marts.flat_order_details(built["sales_lines"], *dims)
    for df in (built["fact_order_details"], marts.product_mix(built["sales_lines"], built["dim_product"]), mart):
        lines = plan(df)
        exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        assert exchanges and not any("md5(" in line for line in lines[exchanges[0]:])


def test_the_mart_is_the_same_from_the_fact_and_from_its_lines(raw):
    built = star.star_schema(raw)
    dims = [built[f"dim_{name}"] for name in ("customer", "order", "product", "store")]
    from_lines, from_fact = (
        Counter(map(tuple, marts.flat_order_details(built[name], *dims).collect())) for name in ("sales_lines", "fact_order_details")
    )
    assert from_lines == from_fact
    # Two lines meet the doubled header three times and the doubled customer twice; one line comes twice, one once.
    assert sum(from_lines.values()) == 2 * 2**3 * 2**2 + 2 + 1


def test_copies_of_lines_are_dropped_after_orders_are_dealt_out(raw):
    built = [
        orders.basket_size_distribution(raw.orders, raw.order_details),
        orders.product_pair_affinity(raw.orders, raw.order_details),
        orders.order_totals(raw.orders, raw.order_details, raw.products, raw.customers),
    ]
    for df in built:
        lines = plan(df)
        for i in [i for i, line in enumerate(lines) if "Scan " in line and "OrderId#" in line]:
            above = next(k for k in range(i, 0, -1) if "Exchange" in lines[k])
            assert not any("Aggregate" in line for line in lines[above:i])


def test_shares_of_orders_are_not_merged(spark, raw):
    prices = spark.createDataFrame([(1, None, Decimal(2)), (2, None, Decimal(3))], "product_id long, valid_from date, price decimal(10,2)")
    levels = spark.createDataFrame([(1, None, Decimal("0.1"))], "customer_id long, valid_from date, level_of_discount decimal(5,4)")
    built = [
        (orders.basket_size_distribution(raw.orders, raw.order_details), 1),
        (orders.order_totals(raw.orders, raw.order_details, raw.products, raw.customers), 2),
        (orders.as_sold_order_details(raw.orders, raw.order_details, prices, levels), 2),
    ]
    for df, sides in built:
        assert sum("REPARTITION_BY_NUM" in line for line in plan(df)) == sides
    sold = {r["order_detail_id"]: (r["price"], r["total_amount"]) for r in built[2][0].collect()}
    assert sold == {1: (3, Decimal("5.4")), 2: (2, Decimal("1.8")), 3: (3, 3), 4: (None, None)}


def test_larger_tables_are_dealt_into_more_shares(spark, raw, tmp_path, monkeypatch):
    for name, df in raw.by_name().items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    stored = RawTables.read(spark, str(tmp_path))
    assert session.shares(stored.orders, stored.order_details) == session.shuffle_partitions(spark)
    monkeypatch.setattr(session, "SHARE_BYTES", 64)
    n = session.shares(stored.orders, stored.order_details)
    assert n > session.shuffle_partitions(spark)
    built = [
        star.star_schema(stored)["fact_order_details"],
        orders.basket_size_distribution(stored.orders, stored.order_details),
        orders.order_totals(stored.orders, stored.order_details, stored.products, stored.customers),
    ]
    for df in built:
        by_order = [line for line in plan(df) if "hashpartitioning(order" in line.lower()]
        assert len(by_order) >= 2 and all(f", {n})" in line for line in by_order)


def test_revenue_is_restated_from_one_mart_at_a_time(raw):
    built = star.star_schema(raw)
    dims = [built[f"dim_{name}"] for name in ("customer", "order", "product", "store")]
    mart = marts.flat_order_details(built["sales_lines"], *dims)
    changes = sales_reports.revenue_restatement(mart, mart.where("order_id <> 2"))
    assert not any("Join" in line for line in plan(changes))
    rows = {r["store_name"]: (r["orders_before"], r["orders_after"], r["revenue_change"]) for r in changes.collect()}
    assert rows == {"Corner": (2, 2, 0), None: (1, 0, -6)}


def test_shuffle_files_go_once_a_table_is_stored(spark, tmp_path):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}

    store, before = TableStore(spark, str(tmp_path)), shuffles()
    days = spark.range(1000).selectExpr("id", "cast(id % 3 AS string) AS part")
    store.write("counts", days.groupBy("part").count())
    store.write_parts("days", days, "part")
    for _ in range(50):
        if not shuffles() - before:
            break
        time.sleep(0.1)
    assert not shuffles() - before
    assert store.read("counts").count() == 3 and store.read("days").count() == 1000


def test_stored_keys_take_little_more_than_their_digits(spark, tmp_path):
    """A digest of 32 hexadecimal digits holds 16 bytes."""
    store, n = TableStore(spark, str(tmp_path)), 20_000
    keys = spark.range(n).selectExpr("md5(string(id)) AS k", "'all' AS part").coalesce(1)
    store.write("keys", keys)
    store.write_parts("keys_in_parts", keys, "part")
    store.append("keys_log", "1", keys)
    for name in ("keys", "keys_in_parts", "keys_log"):
        assert 16 * n < sum(f.stat().st_size for f in (tmp_path / name).rglob("*.parquet")) < 24 * n


def test_rankings_carry_only_what_is_asked_for(spark):
    values = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "k int, v int, note string")
    tiles = quantile_tiles(values, "k", {"t": ("v", False)}, tiles=2, carry=())
    assert sorted(map(tuple, tiles.collect())) == [(1, 1), (2, 2)] and tiles.columns == ["k", "t"]


def test_streams_read_a_landing_table_of_several_files(spark, tmp_path):
    """The deliveries are made up for the test."""
    at = dt.datetime(2024, 5, 2, 3)
    files = {
        "Orders.csv": ["OrderId,OrderDate,OrderType,CustomerId,StoreId,SubTotal,TotalAmount,DiscountApplied,DiscountAmount",
                       "1,2024-05-01,Takeaway,,1,3.00,3.00,false,0.00"],
        "OrderDetails.csv": ["OrderDetailId,OrderId,ProductId,Quantity", "1,1,1,2"],
    }
    rows = [(1, name, n, line, at) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    landing = spark.createDataFrame(rows, "batch_id long, file_name string, line_no int, line string, delivered_at timestamp")
    landing.repartition(2, "file_name").write.parquet(f"{tmp_path}/csv_landing.parquet")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    board = jobs.stream_daily_store_revenue(spark, str(tmp_path)).collect()
    assert [(r["store_id"], r["orders"], r["units"]) for r in board] == [(1, 1, 2)]
    assert [r["OrderId"] for r in jobs.stream_ingest_landing(spark, str(tmp_path)).collect()] == [1]
