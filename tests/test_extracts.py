"""Landed extract parsing, typing, quarantine and newest-delivery ingest."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.sources import extracts

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
T1 = dt.datetime(2023, 2, 16, 2, 11)
T2 = dt.datetime(2023, 2, 20, 2, 11)


@pytest.fixture(scope="module")
def landed(spark):
    # Made-up extract lines: two deliveries of one file and one file with a reordered header.
    rows = [
        ("a.csv", T1, 1, "\ufeff" + HEADER + "\r"),
        ("a.csv", T1, 2, '1,A1,"MUG, ""RED""",6.0,1/3/2022 11:27,2.5500000000000003,10012345.0,United Kingdom\r'),
        ("a.csv", T1, 3, "2,A1,MUG,x,1/3/2022 11:27,2.55,,France\r"),
        ("a.csv", T1, 4, "3,A1,MUG,1,#VALUE!,2.55,,France\r"),
        ("a.csv", T1, 5, "4,A1,MUG,1\r"),
        ("a.csv", T1, 6, "\r"),
        ("a.csv", T2, 1, HEADER),
        ("a.csv", T2, 2, "1,A1,MUG,-8.7,2022-01-03 11:27:00,2.6,,France"),
        ("a.csv", T2, 3, "5,A1,MUG, 1,2022-01-03 11:27:00,2.6,,France"),
        ("b.csv", T1, 1, "Country,Notes,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID"),
        ("b.csv", T1, 2, "Spain,note,7,B2,CUP,2,12/31/2023 23:59,1.00,99"),
        ("b.csv", T1, 3, "Spain,note,8,B2,CUP,2,2/30/2023 10:00,1.00,99"),
        ("b.csv", T1, 4, "Spain,note,9,B2,CUP,2,2023-01-01 10:00:00,abc,99"),
        ("b.csv", T1, 5, "Spain,note,10,B2,CUP,2,2023-01-01 10:00:00,1,99x"),
        ("b.csv", T1, 6, ""),
    ]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, line_no int, line string")


def test_parse_splits_quotes_and_maps_by_header(landed):
    got = {(r.file_path, r.landed_at, r.line_no): r for r in extracts.parse_csv_lines(landed).collect()}
    first = got[("a.csv", T1, 2)]
    assert first.description == 'MUG, "RED"'
    assert first.quantity == "6.0" and first.customer_id == "10012345.0"
    assert got[("b.csv", T1, 2)].country == "Spain" and got[("b.csv", T1, 2)].invoice_no == "7"
    assert ("a.csv", T1, 5) not in got and ("a.csv", T1, 6) not in got


def test_normalize_types_values(landed):
    got = {(r.file_path, r.landed_at, r.line_no): r for r in extracts.normalize_lines(landed).collect()}
    first = got[("a.csv", T1, 2)]
    assert (first.quantity, first.unit_price, first.customer_id) == (6, D("2.5500"), 10012345)
    assert first.invoice_ts == dt.datetime(2022, 1, 3, 11, 27)
    assert got[("a.csv", T2, 2)].quantity == -8
    assert got[("a.csv", T2, 3)].quantity is None  # a leading space makes the number invalid
    assert got[("b.csv", T1, 3)].invoice_ts is None  # February 30th


def test_quarantine_reasons(landed):
    got = {(r.file_path, r.line_no, r.landed_at): r.reason for r in extracts.quarantine_csv_rows(landed).collect()}
    assert got == {
        ("a.csv", 3, T1): "bad_quantity",
        ("a.csv", 4, T1): "bad_date",
        ("a.csv", 5, T1): "field_count",
        ("a.csv", 3, T2): "bad_quantity",
        ("b.csv", 3, T1): "bad_date",
        ("b.csv", 4, T1): "bad_price",
        ("b.csv", 5, T1): "bad_customer",
    }


def test_ingest_keeps_only_the_newest_delivery(landed):
    got = sorted((r.file_path, r.line_no, r.quantity) for r in extracts.ingest_csv_lines(landed).collect())
    assert got == [("a.csv", 2, -8), ("b.csv", 2, 2)]


def test_delivery_summary_balances(landed):
    got = {r.file_path: r for r in extracts.delivery_summary(landed).collect()}
    assert (got["a.csv"].deliveries, got["a.csv"].latest_landed_at) == (2, T2)
    assert (got["a.csv"].data_lines, got["a.csv"].good_lines, got["a.csv"].bad_lines) == (2, 1, 1)
    assert (got["b.csv"].data_lines, got["b.csv"].good_lines, got["b.csv"].bad_lines) == (4, 1, 3)


def test_late_lines(landed):
    got = {(r.file_path, r.landed_at, r.line_no): r.lag_hours for r in extracts.late_csv_lines(landed).collect()}
    # Landed 2023-02-16 02:11 against an invoice on 2022-01-03 11:27.
    assert got[("a.csv", T1, 2)] == (dt.datetime(2023, 2, 16, 2, 11) - dt.datetime(2022, 1, 3, 11, 27)).total_seconds() // 3600
    assert ("b.csv", T1, 2) not in got  # invoiced after it landed
