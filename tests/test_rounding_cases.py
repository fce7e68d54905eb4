"""Hand-worked rounding, tie and parsing cases; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillroll.plans import reports
from tillroll.sources.csv_files import lines_from_csv, read_csv
from tillroll.sources.tables import INVOICE_LINE_TYPES

SCHEMA = ", ".join(f"{n} {t}" for n, t in INVOICE_LINE_TYPES)
WHEN = dt.datetime(2023, 3, 1, 10, 0)


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_ticket_mean_rounds_totals_first(spark):
    # Totals 1.005 and 1.004 round to 1.01 and 1.00; their mean 1.005 rounds to 1.01.
    df = lines(
        spark,
        [("1", "A", "x", 1, WHEN, D("1.0050"), 1, "UK"), ("2", "A", "x", 1, WHEN, D("1.0040"), 2, "UK")],
    )
    assert [tuple(r) for r in reports.ticket_stats(df).collect()] == [(D("1.01"), D("1.00"), D("1.01"))]


def test_rounded_spend_ties_share_a_rank(spark):
    df = lines(
        spark,
        [("1", "A", "x", 1, WHEN, D("1.0010"), 7, "UK"), ("2", "A", "x", 1, WHEN, D("1.0040"), 3, "UK")],
    )
    got = [(r.customer_id, r.total_spend, r["rank"], r.row_number) for r in reports.customer_ranking(df).collect()]
    assert got == [(3, D("1.00"), 1, 1), (7, D("1.00"), 1, 2)]


def test_one_return_in_thirty_two_invoices(spark):
    rows = [(str(i), "A", "x", 1, WHEN, D("1"), 1, "UK") for i in range(31)]
    rows.append(("C99", "A", "x", -1, WHEN, D("1"), 1, "UK"))
    assert [tuple(r) for r in reports.return_rate(lines(spark, rows)).collect()] == [(32, 1, D("3.13"))]


def test_csv_text_stays_text_and_bad_values_become_null(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text(
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        "536365,85123,\"LINE\nBREAK\",x,junk,2.55,17850.0,United Kingdom\n",
        encoding="utf-8",
    )
    single = lines_from_csv(read_csv(spark, str(path), multiline=True)).collect()
    assert len(single) == 1
    row = single[0]
    assert row.invoice_no == "536365" and row.stock_code == "85123"
    assert row.description == "LINE\nBREAK"
    assert row.quantity is None and row.invoice_ts is None
    assert row.unit_price == D("2.5500") and row.customer_id == 17850
    schema = dict(lines_from_csv(read_csv(spark, str(path), infer=True, multiline=True)).dtypes)
    assert schema["invoice_no"] == "string"
