"""A hand-made fifteen-line file covering the tricky rules of the reports.

All rows are made up for the test.  The expected values were worked out by
hand from the report definitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.plans import analytics, reports
from tillroll.sources.csv_files import lines_from_csv, read_csv

EDGE_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,RED MUG,2,2020-12-01 08:26:00,2.50,1,Home
1001,A1,RED MUG,2,2020-12-01 08:26:00,2.50,1,Home
1001,,NO CODE,1,2020-12-01 08:26:00,5.00,1,Home
1002,A1,RED MUG ,6,12/2/2021 9:05,2.50,2,Aland
1003,B2,"FRAME 7"", OAK",1,2021-01-15 10:00:00,1.005,3,Borea
1004,C3,,4,2021-01-20 11:00:00,3.00,,Corda
1005,C3,LAMP,1,2021-02-01 12:00:00,7.00,4,
1006,D4,SAMPLE,5,2021-02-02 12:00:00,0,5,Home
1007,D4,DAMAGED,-3,2021-02-03 12:00:00,1.00,,Home
C1008,A1,RED MUG,-2,2021-02-04 12:00:00,2.50,1,Home
C1009,E5,FEE,1,2021-02-05 12:00:00,4.00,6,Dorn
c1010,E5,FEE,1,2021-02-06 12:00:00,3.00,7,Elba
,E5,FEE,1,2021-02-07 12:00:00,3.00,8,Faro
1011,,NO CODE,1,2021-03-01 12:00:00,6.00,9,Gala
1012,F6,NO QTY,,2021-03-02 12:00:00,2.00,10,Home
"""


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "lines.csv"
    path.write_text(EDGE_CSV, encoding="utf-8")
    cached = lines_from_csv(read_csv(spark, str(path))).cache()
    yield cached
    cached.unpersist()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_counts(edge):
    assert rows(reports.ingest_counts(edge)) == [(15, 11, 2)]
    assert rows(reports.invoice_count(edge)) == [(13,)]
    assert rows(reports.return_rate(edge)) == [(13, 2, D("15.38"))]
    assert rows(reports.customer_count(edge)) == [(8,)]
    assert rows(reports.total_revenue(edge)) == [(D("66.01"),)]


def test_product_quantity_keeps_exact_pairs_in_order(edge):
    assert rows(reports.product_quantity(edge)) == [
        ("A1", "RED MUG ", 6),
        ("A1", "RED MUG", 4),
        ("C3", None, 4),
        ("E5", "FEE", 3),
        (None, "NO CODE", 2),
        ("B2", 'FRAME 7", OAK', 1),
        ("C3", "LAMP", 1),
    ]


def test_top_foreign_countries_cut_ties_by_name(edge):
    assert rows(reports.top_foreign_countries(edge, home="Home")) == [
        ("Aland", D("15.00")),
        ("Corda", D("12.00")),
        ("Gala", D("6.00")),
        ("Dorn", D("4.00")),
        ("Elba", D("3.00")),
    ]


def test_ticket_and_basket_stats(edge):
    assert rows(reports.ticket_stats(edge)) == [(D("7.33"), D("1.01"), D("15.00"))]
    assert rows(reports.basket_stats(edge)) == [(0, 2, D("1.00"))]


def test_monthly_revenue_sorted_by_revenue(edge):
    assert rows(reports.monthly_revenue(edge)) == [
        (2021, 2, D("17.00")),
        (2020, 12, D("15.00")),
        (2021, 12, D("15.00")),
        (2021, 1, D("13.01")),
        (2021, 3, D("6.00")),
    ]


def test_enriched_sales_rows(edge):
    assert reports.enriched_sales(edge).count() == 10


def test_customer_ranking(edge):
    assert rows(reports.customer_ranking(edge)) == [
        (1, D("15.00"), 3, D("5.00"), 1, 1),
        (2, D("15.00"), 1, D("15.00"), 1, 2),
        (4, D("7.00"), 1, D("7.00"), 3, 3),
        (9, D("6.00"), 1, D("6.00"), 4, 4),
        (6, D("4.00"), 1, D("4.00"), 5, 5),
        (7, D("3.00"), 1, D("3.00"), 6, 6),
        (8, D("3.00"), 0, D("3.00"), 6, 7),
        (3, D("1.01"), 1, D("1.01"), 8, 8),
    ]


def test_kpi_summary(edge):
    row = reports.kpi_summary(edge).first()
    assert row.total_invoices == 13
    assert row.top_product_description == "RED MUG "
    assert row.top_customer_id == 1
    assert row.top_month == "2021-02"
    assert row.return_pct == D("15.38")


def test_empty_input_gives_zero_counts_and_null_measures(spark, edge):
    empty = edge.limit(0)
    row = reports.kpi_summary(empty).first()
    assert (row.total_invoices, row.unique_customers) == (0, 0)
    assert row.total_revenue is None and row.avg_ticket is None and row.return_pct is None
    assert rows(reports.ticket_stats(empty)) == [(None, None, None)]
    assert rows(reports.ingest_counts(empty)) == [(0, 0, 0)]


def test_country_periods(spark):
    # Made up for the test: customer 1 moves twice; at 10:00 two countries tie; customer 2 never moves.
    lines = spark.sql(
        """SELECT customer_id, CAST(invoice_ts AS TIMESTAMP_NTZ) AS invoice_ts, country FROM VALUES
        (1, '2023-01-01 09:00:00', 'Borea'), (1, '2023-01-01 10:00:00', 'Corda'), (1, '2023-01-01 10:00:00', ' borea '),
        (1, '2023-01-02 09:00:00', 'Corda'), (1, '2023-01-02 09:00:00', 'corda'), (1, '2023-01-02 09:00:00', 'Aland'),
        (1, '2023-01-03 09:00:00', 'Borea'), (1, '2023-01-04 09:00:00', NULL), (1, NULL, 'Dorn'),
        (2, '2023-01-01 09:00:00', 'Borea'), (2, '2023-02-01 09:00:00', 'BOREA'), (NULL, '2023-01-01 09:00:00', 'Elba')
        AS t(customer_id, invoice_ts, country)"""
    )
    day = lambda month, d: dt.datetime(2023, month, d, 9)
    assert sorted(rows(analytics.customer_country_history(lines)), key=lambda r: r[:2]) == [
        (1, day(1, 1), day(1, 2), "BOREA"),
        (1, day(1, 2), day(1, 3), "CORDA"),
        (1, day(1, 3), None, "BOREA"),
        (2, day(1, 1), None, "BOREA"),
    ]
    assert rows(analytics.customer_country_history(lines.limit(0))) == []
