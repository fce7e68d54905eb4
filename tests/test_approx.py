"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from tillroll.plans import analytics, reports
from tillroll.sources.tables import read_invoice_lines

from stored_tables import folder


@pytest.fixture(scope="module")
def lines(spark):
    cached = read_invoice_lines(spark, folder("sf0.01")).cache()
    yield cached
    cached.unpersist()


def test_invoice_estimate_within_two_percent(lines):
    exact = lines.filter("invoice_no IS NOT NULL").select("invoice_no").distinct().count()
    estimate = analytics.approx_invoice_count(lines).first().invoices_estimate
    assert abs(estimate - exact) <= 0.02 * exact


def test_monthly_customer_estimates_within_five_percent(lines):
    sales = reports.known_customer_sales(lines).filter("invoice_ts IS NOT NULL")
    exact = {
        (r.y, r.m): r.n
        for r in sales.selectExpr("year(invoice_ts) y", "month(invoice_ts) m", "customer_id")
        .distinct()
        .groupBy("y", "m")
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    got = {(r.invoice_year, r.invoice_month): r.customers_estimate for r in analytics.approx_distinct_customers_by_month(lines).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_ticket_quantiles_rank_error(lines):
    totals = sorted(float(r.invoice_total) for r in reports.invoice_totals(lines).collect())
    n = len(totals)
    row = analytics.approx_ticket_quantiles(lines).first()
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, t in enumerate(totals) if t == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_top_products_cover_one_percent(lines):
    coded = reports.valid_sales(lines).filter("stock_code IS NOT NULL")
    total = coded.count()
    exact = {r.stock_code: r["count"] for r in coded.groupBy("stock_code").count().collect()}
    got = {r.stock_code: r.estimated_lines for r in analytics.approx_top_products(lines).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * total} <= set(got)
    for code, estimate in got.items():
        assert exact[code] >= 0.009 * total
        assert abs(estimate - exact[code]) <= 0.001 * total
