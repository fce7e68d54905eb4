"""Gaps within invoices and between invoice numbers; all lines are made up unless stored tables are named."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tillroll.plans import jobs
from tillroll.plans.invoices import fill_missing_values, invoice_documents, missing_invoice_numbers
from tillroll.sources.tables import INVOICE_LINE_TYPES, read_invoice_lines

from stored_tables import folder, normalize

SCHEMA = ", ".join(f"{n} {t}" for n, t in INVOICE_LINE_TYPES)
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
CSV_SCHEMA = "file_path string, landed_at timestamp, line_no int, line string"


def line(invoice, customer, country, day=None):
    return (invoice, "A", "cup", 1, day and dt.datetime(2023, 1, day), None, customer, country)


def test_gaps_take_the_most_frequent_value_of_the_invoice(spark):
    lines = [
        line("1", 7, "b"), line("1", 7, "a", 2), line("1", 3, None, 1), line("1", None, None),
        line("2", None, "a"), line("2", None, None), line(None, None, "a"), line(None, 5, "a", 1),
    ]
    found = fill_missing_values(spark.createDataFrame(lines, SCHEMA)).collect()
    want = [
        ("1", 7, "b", 1, 1), ("1", 7, "a", 2, 0), ("1", 3, "a", 1, 1), ("1", 7, "a", 1, 3),
        ("2", None, "a", None, 0), ("2", None, "a", None, 1), (None, None, "a", None, 0), (None, 5, "a", 1, 0),
    ]
    rows = [(r.invoice_no, r.customer_id, r.country, r.invoice_ts and r.invoice_ts.day, r.filled) for r in found]
    assert sorted(rows, key=repr) == sorted(want, key=repr)


def test_filling_again_changes_nothing(spark):
    once = fill_missing_values(read_invoice_lines(spark, folder("odd")))
    again = fill_missing_values(once.drop("filled")).collect()
    assert {r.filled for r in again} == {0}
    assert normalize(r[:-1] for r in again) == normalize(r[:-1] for r in once.collect())


def deliveries(spark, *files):
    """Extract lines of (path, day landed, invoice numbers)."""
    rows = []
    for path, day, numbers in files:
        texts = [HEADER] + [f"{n},A,cup,1,1/5/2023 9:05,1.0,1,Home" for n in numbers]
        rows += [(path, dt.datetime(2023, 1, day), i + 1, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, CSV_SCHEMA)


def test_runs_of_missing_numbers(spark):
    lines = deliveries(
        spark, ("a", 1, [12, 13]), ("a", 2, [10, "C14", "a15", 10]), ("b", 1, ["", "CC16", "9" * 19, "17.0", "0020", "c21", 30])
    )
    found = missing_invoice_numbers(lines).collect()
    assert sorted(map(tuple, found)) == [(11, 13, 3), (16, 19, 4), (22, 29, 8)]


def test_no_numbers_have_no_gaps(spark):
    assert missing_invoice_numbers(deliveries(spark, ("a", 1, []))).collect() == []
    assert missing_invoice_numbers(deliveries(spark, ("a", 1, [5]))).collect() == []


def most_frequent(values):
    found = Counter(v for v in values if v is not None)
    return min(found, key=lambda v: (-found[v], v)) if found else None


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_documents_hold_every_line_of_their_invoice(spark, scratch_dir, tables):
    invoices = defaultdict(list)
    for r in read_invoice_lines(spark, folder(tables)).collect():
        invoices[r.invoice_no].append(r)
    want = []
    for number, rows in invoices.items():
        entries = [(r.stock_code, r.description, r.quantity, r.unit_price) for r in rows]
        entries.sort(key=lambda entry: [(v is not None, v) for v in entry])
        amounts = [None if q is None or p is None else q * p for _, _, q, p in entries]
        total = sum(a for a in amounts if a is not None) if any(a is not None for a in amounts) else None
        rounded = total if total is None else total.quantize(Decimal("0.01"), ROUND_HALF_UP)
        shared = [most_frequent(getattr(r, c) for r in rows) for c in ("customer_id", "country", "invoice_ts")]
        want.append((number, *shared, [(*e, a) for e, a in zip(entries, amounts)], len(rows), rounded))
    found = jobs.invoice_documents(spark, folder(tables), scratch_dir).collect()
    assert {r.invoice_no: r for r in found} == {w[0]: w for w in want} and len(found) == len(want)


def test_document_of_lines_without_a_number(spark):
    found = invoice_documents(spark.createDataFrame([line(None, 2, "b"), line(None, 1, "a"), line(None, None, None)], SCHEMA)).first()
    assert (found.invoice_no, found.customer_id, found.country, found.invoice_ts) == (None, 1, "a", None)
    assert (found.line_count, found.invoice_total) == (3, None)


def test_documents_are_written_compressed(spark, scratch_dir, tmp_path):
    spark.createDataFrame([line("1", 7, "b"), line("2", 7, "a", 2)], SCHEMA).write.parquet(f"{scratch_dir}/invoice_lines.parquet")
    found = jobs.invoice_documents(spark, scratch_dir, str(tmp_path / "documents"))
    assert sorted(r.invoice_no for r in found.collect()) == ["1", "2"]
    assert {f.suffix for f in (tmp_path / "documents").glob("part-*")} == {".gz"}
