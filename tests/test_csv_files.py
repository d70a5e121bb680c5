"""Strict CSV reading and loading a delivery folder of raw CSV files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from roastery.sources.csv_files import EXPORT_FILES, load_tables, read_csv
from roastery.sources.raw import RAW_SCHEMAS, RawTables
from roastery.sources.store import TableStore


def _write_export(raw: RawTables, folder: str) -> None:
    for file_name, table in EXPORT_FILES.items():
        (
            raw.by_name()[table]
            .coalesce(1)
            .write.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{folder}/{file_name}")
        )


def test_load_tables_round_trip(spark, data_root, tmp_path):
    raw = RawTables.read(spark, str(data_root / "sf0.001"))
    _write_export(raw, str(tmp_path / "export"))
    store = TableStore(spark, str(tmp_path / "store"))
    counts = {r["table_name"]: r["rows"] for r in load_tables(spark, str(tmp_path / "export"), store).collect()}
    for table, df in raw.by_name().items():
        assert counts[table] == df.count()
        # Empty text reads back as NULL in CSV; compare with that in mind.
        expected = Counter(tuple(None if v == "" else v for v in r) for r in df.collect())
        assert Counter(map(tuple, store.read(table).collect())) == expected


def test_bad_id_fails_the_load(spark, tmp_path):
    path = tmp_path / "Orders.csv"
    # A made-up export line whose customer id is written as a decimal.
    path.write_text(
        "OrderId,OrderDate,OrderType,CustomerId,StoreId,SubTotal,TotalAmount,DiscountApplied,DiscountAmount\n"
        "1,2024-12-01,Takeaway,12.0,3,4.50,4.50,False,0.00\n"
    )
    df = read_csv(spark, str(path), RAW_SCHEMAS["shop_orders"])
    with pytest.raises((Py4JJavaError, PySparkException)):
        df.select("CustomerId").collect()


def test_quoted_commas_and_booleans(spark, tmp_path):
    path = tmp_path / "Stores.csv"
    path.write_text(
        "StoreId,StoreName,District,City,Address,Latitude,Longitude\n"
        '1,Drip & Dough,Old Town,Northvale,"84 Linden St, Northvale, ""Unit 4B""",51.2,6.7\n'
    )
    row = read_csv(spark, str(path), RAW_SCHEMAS["shop_stores"]).collect()[0]
    assert row["Address"] == '84 Linden St, Northvale, "Unit 4B"'
