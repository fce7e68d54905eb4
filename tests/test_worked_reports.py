"""Reports over a few made-up lines with results worked out by hand, and how hot keys are joined."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.plans import analytics, reports
from tillroll.sources.tables import INVOICE_LINE_TYPES, read_invoice_lines

from stored_tables import folder

# Made up for the test: invoice, code, day, quantity, price, customer.
LINES = [
    ("1", "A", (2022, 12, 10), 1, "10.00", 1),
    ("2", "A", (2023, 1, 5), 1, "10.00", 1),
    ("2", "A", (2023, 1, 5), 1, "10.00", 1),
    ("3", "A", (2023, 1, 20), 2, "40.00", 2),
    ("4", "B", (2023, 3, 1), 1, "5.00", 2),
    ("5", "B", (2023, 3, 2), 1, "1.00", 3),
    ("6", "B", (2023, 3, 3), 1, "5.00", 4),
    ("C7", "A", (2023, 3, 4), -1, "10.00", 1),
    (None, "B", (2023, 3, 5), 1, "4.00", 3),
    ("8", "D", (2023, 3, 6), 1, "1.00", None),
    ("8", "D", (2023, 3, 6), 1, "1.00", None),
    ("8", "D", (2023, 3, 6), 1, "3.00", None),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(no, code, "x", n, dt.datetime(*day), D(price), who, "Home") for no, code, day, n, price, who in LINES]
    return spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in INVOICE_LINE_TYPES))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ticket_percentiles(lines):
    # Totals in order: 1, 4, 5, 5, 5, 10, 20, 80.
    assert rows(analytics.ticket_percentiles(lines)) == [(D("4.00"), D("5.00"), D("10.00"), D("80.00"), D("80.00"))]
    assert rows(analytics.ticket_percentiles(lines.limit(0))) == [(None,) * 5]


def test_pareto_customers(lines):
    got = rows(analytics.pareto_customers(lines).orderBy("position"))
    assert [r[:3] for r in got] == [(1, D("30.00"), 2), (2, D("85.00"), 1), (3, D("5.00"), 3), (4, D("5.00"), 4)]
    assert [r[3] for r in got] == pytest.approx([0.92, 0.68, 0.96, 1.0])
    assert rows(analytics.pareto_customers(lines.limit(0))) == []


def test_growth_needs_the_month_right_before(lines):
    assert rows(analytics.month_over_month_growth(lines)) == [
        (2022, 12, D("10.00"), None, None),
        (2023, 1, D("100.00"), D("10.00"), D("900.00")),
        (2023, 3, D("20.00"), None, None),
    ]


def test_price_anomalies(lines):
    # Medians: A 10, B 4.5, D 1; three times the median is not yet far.
    got = [(r.invoice_no, r.unit_price, r.median_price) for r in analytics.price_anomalies(lines).orderBy("invoice_no").collect()]
    assert got == [("3", D("40"), D("10")), ("5", D("1"), D("4.5"))]


def test_first_purchase_cohorts(lines):
    assert rows(analytics.first_purchase_cohorts(lines)) == [
        ("2022-12", "2022-12", 0, 1),
        ("2022-12", "2023-01", 1, 1),
        ("2023-01", "2023-01", 0, 1),
        ("2023-01", "2023-03", 2, 1),
        ("2023-03", "2023-03", 0, 2),
    ]


@pytest.mark.parametrize("report", [reports.enriched_sales, analytics.price_anomalies])
def test_hot_keys_are_split_in_joins(spark, report):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = report(read_invoice_lines(spark, folder("sf0.1")).repartition(8))
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
