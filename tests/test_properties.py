"""Order and invariance properties of the reports on the table with odd rows."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from tillroll.plans import reports
from tillroll.sources.tables import read_invoice_lines

from stored_tables import folder


@pytest.fixture(scope="module")
def lines(spark):
    cached = read_invoice_lines(spark, folder("odd")).cache()
    yield cached
    cached.unpersist()


def test_invoice_list_ascending_with_null_first(lines):
    values = [r.invoice_no for r in reports.invoice_list(lines).collect()]
    assert values[0] is None
    rest = values[1:]
    assert rest == sorted(rest) and len(set(rest)) == len(rest)


def test_enriched_sales_sorted_by_customer(lines):
    ids = [r.customer_id for r in reports.enriched_sales(lines).select("customer_id").collect()]
    assert ids == sorted(ids)
    assert len(ids) == reports.known_customer_sales(lines).count()


def test_ranking_positions(lines):
    ranked = reports.customer_ranking(lines).collect()
    assert sorted(r.row_number for r in ranked) == list(range(1, len(ranked) + 1))
    assert all(r["rank"] <= r.row_number for r in ranked)
    by_row = sorted(ranked, key=lambda r: r.row_number)
    assert all(a.total_spend >= b.total_spend for a, b in zip(by_row, by_row[1:]))


def test_results_do_not_depend_on_partitioning(lines):
    shuffled = lines.repartition(7)
    for report in (reports.customer_ranking, reports.kpi_summary, reports.monthly_revenue, reports.ticket_stats):
        assert sorted(map(tuple, report(lines).collect()), key=repr) == sorted(
            map(tuple, report(shuffled).collect()), key=repr
        )


def test_monthly_totals_add_up_to_total_revenue(lines):
    months = reports.monthly_revenue(lines).collect()
    total = reports.total_revenue(lines).first().total_revenue
    assert abs(sum(r.total_revenue for r in months) - total) <= D("0.005") * (len(months) + 1)
