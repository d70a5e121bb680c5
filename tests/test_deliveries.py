"""Delivered CSV lines: validation, repeats and merges against plain-Python versions."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal

import pytest
from roastery.sources import landing as parser
from roastery.sources.raw import CSV_FILE_TABLES, LANDING_SCHEMA, RAW_SCHEMAS, read_table

KINDS = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1)}


def _check_field(text: str, type_name: str, required: bool):
    if text == "":
        return "missing" if required else None
    if type_name in KINDS:
        lo, hi = KINDS[type_name]
        return None if re.fullmatch(r"-?[0-9]+", text) and lo <= int(text) <= hi else "bad_integer"
    if type_name == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return "bad_date"
        try:
            dt.date.fromisoformat(text)
            return None
        except ValueError:
            return "bad_date"
    if type_name.startswith("decimal"):
        ok = re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", text) and abs(Decimal(text)) < Decimal(10) ** 16
        return None if ok else "bad_amount"
    if type_name == "boolean":
        return None if text.lower() in ("true", "false") else "bad_boolean"
    return None


def python_check(rows):
    """Plain-Python reading of landing rows: (batch, file, line_no) -> (reason, column)."""
    by_file = {}
    for r in rows:
        by_file.setdefault((r["batch_id"], r["file_name"]), []).append(r)
    out = {}
    for (batch, file_name), lines in by_file.items():
        lines.sort(key=lambda r: r["line_no"])
        texts = {r["line_no"]: re.sub("\r$", "", r["line"]) for r in lines}
        header = next(csv.reader([texts[1]])) if 1 in texts and texts[1] != "" else None
        schema = RAW_SCHEMAS[CSV_FILE_TABLES[file_name]]
        required = parser.REQUIRED_COLUMNS[file_name]
        for no, text in texts.items():
            if no == 1 or text == "":
                continue
            fields = next(csv.reader([text]))
            if header is None or len(fields) != len(header) or len(fields) != len(schema.fields):
                out[(batch, file_name, no)] = ("field_count", None)
                continue
            result = (None, None)
            for f, spec, name in zip(fields, schema.fields, header):
                reason = _check_field(f, spec.dataType.simpleString(), spec.name in required)
                if reason:
                    result = (reason, name)
                    break
            out[(batch, file_name, no)] = result
    return out


# Made-up delivery lines covering the dirt real deliveries carry.
ODD_LINES = [
    (7, "Customers.csv", 1, "CustomerId,LevelOfDiscount,RegistrationDate\r"),
    (7, "Customers.csv", 2, "70,3%,2024-12-01\r"),
    (7, "Customers.csv", 3, "71.0,5%,2024-12-01"),
    (7, "Customers.csv", 4, ""),
    (7, "Customers.csv", 5, "72,\" 10 %\",2024/12/01"),
    (7, "Customers.csv", 6, "73,none,2024-02-30"),
    (7, "Customers.csv", 7, ",5%,2024-12-01"),
    (7, "Customers.csv", 8, "74,\"7%, loyal\",2024-12-02"),
    (7, "Customers.csv", 9, "75,\"say \"\"hi\"\"\","),
    (7, "Orders.csv", 1, "OrderId,OrderDate,OrderType,CustomerId,StoreId,SubTotal,TotalAmount,DiscountApplied,DiscountAmount"),
    (7, "Orders.csv", 2, "700,2024-12-01,Takeaway,70,3,4.50,4.37,TRUE,0.13"),
    (7, "Orders.csv", 3, "701,2024-12-01,Takeaway,,3,4.5,4.5,false,0"),
    (7, "Orders.csv", 4, "702,2024-12-01,Takeaway,,3,4.505,4.5,false,0"),
    (7, "Orders.csv", 5, "703,2024-12-01,Takeaway,,3,4.50,4.50,yes,0.00"),
    (7, "Orders.csv", 6, "704,,In-store,,3,1.00,1.00,False,0.00"),
    (7, "Orders.csv", 7, "705,2024-12-01,In-store,,3,1.00"),
    (7, "Orders.csv", 8, "99999999999999999999,2024-12-01,In-store,,3,1.00,1.00,False,0.00"),
    (7, "OrderDetails.csv", 1, "OrderDetailId,OrderId,ProductId,Quantity"),
    (7, "OrderDetails.csv", 2, "7000,700,1,two"),
    (7, "OrderDetails.csv", 3, "7001,700,,1"),
    (7, "OrderDetails.csv", 4, "7002,700,1,3000000000"),
    (7, "OrderDetails.csv", 5, "7003,700,1,"),
    (7, "OrderDetails.csv", 6, "7004,700,1,-2"),
]


@pytest.fixture(scope="module")
def odd_landing(spark, data_root):
    made = spark.createDataFrame(
        [(b, f, n, t, dt.datetime(2024, 12, 5, 3, 0)) for b, f, n, t in ODD_LINES], LANDING_SCHEMA
    )
    return read_table(spark, str(data_root / "odd"), "csv_landing").unionByName(made)


def test_line_checks_match_python(odd_landing):
    checked = parser.check_lines(odd_landing)
    got = {
        (r["batch_id"], r["file_name"], r["line_no"]): (r["reason"], r["column_name"])
        for r in checked.where("NOT is_header").collect()
    }
    expected = python_check([r.asDict() for r in odd_landing.collect()])
    assert got == expected
    assert expected[(7, "Customers.csv", 3)] == ("bad_integer", "CustomerId")
    assert expected[(7, "Customers.csv", 8)] == (None, None)


def test_valid_rows_are_typed(odd_landing):
    rows = {r["CustomerId"]: r for r in parser.valid_rows(parser.check_lines(odd_landing), "Customers.csv").collect()}
    assert rows[74]["LevelOfDiscount"] == "7%, loyal"
    assert rows[75]["LevelOfDiscount"] == 'say "hi"' and rows[75]["RegistrationDate"] is None
    orders = {r["OrderId"]: r for r in parser.valid_rows(parser.check_lines(odd_landing), "Orders.csv").collect()}
    assert orders[700]["DiscountApplied"] is True and orders[700]["SubTotal"] == Decimal("4.50")
    assert orders[701]["CustomerId"] is None


def python_upsert(recorded, delivered, id_col):
    latest = {}
    for r in sorted(delivered, key=lambda r: (r["delivered_at"], r["batch_id"], r["line_no"])):
        latest[r[id_col]] = r
    kept = [r for r in recorded if r[id_col] not in latest]
    return kept + list(latest.values())
