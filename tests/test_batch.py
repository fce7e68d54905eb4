"""The report job writes thirteen headed CSV folders with their row counts."""

from __future__ import annotations

import glob
import os

from tillroll.plans import batch, jobs
from tillroll.sources.tables import read_invoice_lines

from stored_tables import folder


def test_report_batch_writes_every_report(spark, scratch_dir, capsys):
    lines = read_invoice_lines(spark, folder("sf0.001"))
    result = {r.report: r.rows for r in batch.run_reports(lines, scratch_dir).collect()}
    assert len(result) == 13
    for name, _, _ in batch.report_specs():
        parts = glob.glob(os.path.join(scratch_dir, name, "part-*.csv"))
        assert parts, name
    for one_row in ("invoice_count", "customer_count", "total_revenue", "ticket_stats", "basket_stats", "return_rate"):
        assert result[one_row] == 1
        assert len(glob.glob(os.path.join(scratch_dir, one_row, "part-*.csv"))) == 1
    assert result["top_foreign_countries"] == 5
    assert result["invoice_list"] == jobs.invoice_count(spark, folder("sf0.001")).first().total_invoices
    assert "return share" in capsys.readouterr().out
    total = open(glob.glob(os.path.join(scratch_dir, "total_revenue", "part-*.csv"))[0]).read().splitlines()
    assert total[0] == "total_revenue" and "E" not in total[1]


def test_counts_keep_a_null_invoice(spark, scratch_dir):
    import datetime as dt
    from decimal import Decimal as D

    from tillroll.sources.tables import INVOICE_LINE_TYPES

    schema = ", ".join(f"{n} {t}" for n, t in INVOICE_LINE_TYPES)
    when = dt.datetime(2023, 1, 2, 10, 0)
    # Made-up lines: one without an invoice number.
    lines = spark.createDataFrame(
        [("1", "A", "x", 1, when, D("2"), 5, "UK"), (None, "A", "x", 1, when, D("2"), 5, "UK")], schema
    )
    result = {r.report: r.rows for r in batch.run_reports(lines, scratch_dir, show_headline=False).collect()}
    assert result["invoice_list"] == 2


def test_report_batch_job_over_landed_extract_lines(spark, scratch_dir):
    from tillroll.sources.extracts import ingest_csv_lines
    from tillroll.sources.tables import read_csv_lines

    result = {r.report: r.rows for r in jobs.report_batch(spark, folder("sf0.001"), scratch_dir).collect()}
    typed = ingest_csv_lines(read_csv_lines(spark, folder("sf0.001")))
    assert len(result) == 13
    assert result["invoice_list"] == typed.select("invoice_no").distinct().count()
    assert all(result[n] == 1 for n in ("invoice_count", "customer_count", "total_revenue", "return_rate"))


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    # Made-up extracts whose columns stand in different orders.
    (tmp_path / "a.csv").write_text(
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        '1,A,"MUG, BLUE",2,1/5/2023 9:05,1.50,7,France\n'
    )
    (tmp_path / "b.csv").write_text(
        "Country,CustomerID,StockCode,InvoiceNo,Quantity,UnitPrice,InvoiceDate,Description\nSpain,8,B,2,3,2.25,1/6/2023 10:00,CUP\n"
    )
    got = batch.load_lines(spark, str(tmp_path)).select("invoice_no", "stock_code", "description", "quantity", "customer_id", "country")
    assert sorted(map(tuple, got.collect())) == [("1", "A", "MUG, BLUE", 2, 7, "France"), ("2", "B", "CUP", 3, 8, "Spain")]


def test_jobs_write_what_they_return(spark, scratch_dir):
    from tillroll.sources.csv_files import read_report

    small = folder("sf0.001")
    for job in (jobs.invoice_list, jobs.enriched_sales):
        target = os.path.join(scratch_dir, job.__name__)
        found = job(spark, small, target)
        written = read_report(spark, target)
        assert written.columns == found.columns
        assert written.where("invoice_no is not null").count() == found.where("invoice_no is not null").count() > 0
    target = os.path.join(scratch_dir, "lines")
    found = jobs.dedupe_lines(spark, small, target)
    assert spark.read.parquet(target).count() == found.count() == read_invoice_lines(spark, small).distinct().count()
