"""Physical plans: JVM-only expressions, pushed filters, distributed ordering."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tillroll.operators import baskets
from tillroll.plans import analytics, invoices, jobs, products, reports
from tillroll.sources.tables import read_invoice_lines

from stored_tables import folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")

LINE_REPORTS = [
    "invoice_list",
    "invoice_count",
    "customer_count",
    "total_revenue",
    "product_quantity",
    "customer_spend",
    "top_foreign_countries",
    "ticket_stats",
    "basket_stats",
    "monthly_revenue",
    "return_rate",
    "enriched_sales",
    "customer_summary",
    "kpi_summary",
    "country_month_revenue",
    "price_anomalies",
    "inter_purchase_gaps",
    "match_returns_to_sales",
]


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    spark.catalog.clearCache()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LINE_REPORTS)
def test_reports_stay_in_the_jvm(spark, name):
    text = formatted(getattr(jobs, name)(spark, folder("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_top_countries_is_a_top_k_with_pushed_filters(spark):
    df = jobs.top_foreign_countries(spark, folder("sf0.001"))
    details = formatted(df)
    assert "TakeOrderedAndProject" in details
    pushed = next(line for line in details.splitlines() if line.startswith("PushedFilters"))
    schema = next(line for line in details.splitlines() if line.startswith("ReadSchema"))
    assert "GreaterThan(quantity,0)" in pushed and "GreaterThan(unit_price" in pushed
    assert "Not(EqualTo(country,United Kingdom))" in pushed
    assert schema == "ReadSchema: struct<quantity:int,unit_price:decimal(18,4),country:string>"


def test_ranking_numbers_rows_per_bucket(spark):
    text = formatted(jobs.customer_ranking(spark, folder("sf0.001")))
    numbering = [line for line in text.splitlines() if "row_number() windowspecdefinition(" in line]
    assert numbering
    for line in numbering:
        spec = re.search(r"row_number\(\) windowspecdefinition\(([^,]+),", line).group(1)
        assert spec.startswith("_bucket")


def test_copies_are_counted_only_where_they_meet(spark):
    """Lines are mostly different, so combining them before the shuffle would hold nearly all of them in memory."""
    for job in (jobs.duplicate_lines, analytics.dedupe_lines):
        found = job(spark, folder("odd")) if job is jobs.duplicate_lines else job(read_invoice_lines(spark, folder("odd")))
        tree = formatted(found).split("\n\n")[0]
        assert "HashAggregate" in tree and "Aggregate" not in tree.split("Exchange")[-1]


@pytest.mark.parametrize("repair", [products.standardize_lines, invoices.fill_missing_values])
def test_lines_stay_where_they_are_when_few_values_are_joined(spark, repair):
    plan = formatted(repair(read_invoice_lines(spark, folder("odd"))))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_sales_are_moved_once_to_attach_summaries(spark):
    plan = formatted(reports.enriched_sales(read_invoice_lines(spark, folder("odd")))).split("\n\n")[0]
    assert plan.count("Exchange") == 2 and "BroadcastExchange" in plan


def test_baskets_are_brought_together_once(spark):
    plan = formatted(baskets.baskets(read_invoice_lines(spark, folder("odd")))).split("\n\n")[0]
    assert plan.count("Exchange") == 1
