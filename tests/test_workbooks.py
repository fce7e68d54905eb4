"""Archive extraction, sheet reading, CSV landing and the landing log.

Archives and workbooks are built in the test; their content is made up.
"""

from __future__ import annotations

import datetime as dt
import glob
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tillroll.sources import extracts, landing

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_workbook() -> bytes:
    """Two sheets, the second active: a date, a cached formula, inline text, a gap."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {NS} {RNS}><bookViews><workbookView activeTab="1"/></bookViews>'
            '<sheets><sheet name="Notes" sheetId="1" r:id="rId1"/><sheet name="Lines" sheetId="2" r:id="rId2"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/>'
            "</Relationships>",
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
            '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        )
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}><si><t>InvoiceNo</t></si><si><t xml:space="preserve"> MUG, "RED" </t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row></sheetData></worksheet>')
        z.writestr(
            "xl/worksheets/sheet2.xml",
            f'<worksheet {NS}><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>When</t></is></c>'
            '<c r="C1" t="inlineStr"><is><t>Price</t></is></c><c r="D1" t="inlineStr"><is><t>Text</t></is></c></row>'
            '<row r="2"><c r="A2"><v>3000000665</v></c><c r="B2" s="1"><v>44567.55</v></c>'
            '<c r="C2"><f>1.1+1.45</f><v>2.5500000000000003</v></c><c r="D2" t="s"><v>1</v></c></row>'
            '<row r="3"><c r="A3"><v>6</v></c><c r="C3"><v>0.85</v></c></row>'
            "</sheetData></worksheet>",
        )
    return buf.getvalue()


def make_archive(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


@pytest.fixture(scope="module")
def archives(spark):
    wb = make_workbook()
    when = dt.datetime(2023, 5, 1)
    rows = [
        ("drop/one.zip", when, make_archive([("notes.txt", b"x"), ("d/B.XLSX", wb), ("c.xlsx", b"not a workbook")])),
        ("drop/none.zip", when, make_archive([("old.xls", b"x"), ("readme.txt", b"y")])),
        ("drop/broken.zip", when, make_archive([("d/B.xlsx", wb)])[:40]),
    ]
    return spark.createDataFrame(
        [(p, m, len(c), bytearray(c)) for p, m, c in rows],
        "path string, modified_at timestamp, size_bytes bigint, content binary",
    )


def test_landing_skips_committed_and_reruns_cleanly(spark, archives, scratch_dir):
    log = spark.createDataFrame(
        [
            ("drop/none.zip", "convert", "started", dt.datetime(2023, 1, 1), None, "r0"),
            ("drop/gone.zip", "convert", "committed", dt.datetime(2023, 1, 1), "x.csv", "r0"),
        ],
        landing.LOG_SCHEMA,
    )
    assert {r.path for r in landing.pending_archives(archives, log).collect()} == {
        "drop/one.zip",
        "drop/none.zip",
        "drop/broken.zip",
    }
    out, log_dir = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "log")
    first = {r.path: (r.outcome, r.data_rows) for r in landing.land_archives(spark, archives, log, out, log_dir).collect()}
    assert first == {
        "drop/one.zip": ("landed", 2),
        "drop/none.zip": ("no_workbook", None),
        "drop/broken.zip": ("unreadable", None),
    }
    again = {r.path: r.outcome for r in landing.land_archives(spark, archives, log, out, log_dir).collect()}
    assert again["drop/one.zip"] == "skipped"
    statuses = {(r.path, r.stage, r.status) for r in spark.read.parquet(log_dir).collect()}
    assert ("drop/one.zip", "convert", "committed") in statuses
    assert ("drop/broken.zip", "extract", "failed") in statuses


def make_lines_workbook() -> bytes:
    """A made-up 'Lines' sheet in the extract layout: numbers as numbers, a date cell, a formula price."""
    header = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    cells = "".join(f'<c r="{chr(65 + i)}1" t="inlineStr"><is><t>{h}</t></is></c>' for i, h in enumerate(header))
    rows = [f'<row r="1">{cells}</row>']
    data = [
        (3000000001, 57209, "MUG, RED", 4, 44927.5, "2.5", 1000042, "Netherlands"),
        (3000000001, "48695A", "FROST CUP", 2, 44927.5, "1.25", 1000042, "Netherlands"),
        ("C3000000002", 57209, "MUG, RED", -1, 44930.25, "2.5", None, "United Kingdom"),
    ]
    for r, (inv, code, desc, qty, when, price, cust, country) in enumerate(data, start=2):
        def text(col, value):
            return f'<c r="{col}{r}" t="inlineStr"><is><t>{value}</t></is></c>'

        def num(col, value, style=""):
            return f'<c r="{col}{r}"{style}><v>{value}</v></c>'

        parts = [
            text("A", inv) if isinstance(inv, str) else num("A", inv),
            text("B", code) if isinstance(code, str) else num("B", code),
            text("C", desc),
            num("D", qty),
            num("E", when, ' s="1"'),
            f'<c r="F{r}"><f>1*{price}</f><v>{price}</v></c>',
            num("G", cust) if cust is not None else "",
            text("H", country),
        ]
        rows.append(f'<row r="{r}">{"".join(parts)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets><sheet name="Lines" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {NS}><sheetData>{"".join(rows)}</sheetData></worksheet>')
    return buf.getvalue()


def test_landed_extracts_feed_the_reports(spark, scratch_dir):
    from decimal import Decimal as D

    from tillroll.plans import batch, reports

    archive = make_archive([("export/lines.xlsx", make_lines_workbook())])
    archives = spark.createDataFrame(
        [("drop/lines.zip", dt.datetime(2023, 1, 9), len(archive), bytearray(archive))],
        "path string, modified_at timestamp, size_bytes bigint, content binary",
    )
    out = os.path.join(scratch_dir, "landed")
    landed = landing.land_archives(spark, archives, None, out, os.path.join(scratch_dir, "log")).collect()
    assert [(r.outcome, r.data_rows) for r in landed] == [("landed", 3)]
    lines = batch.load_lines(spark, out)
    got = sorted((r.invoice_no, r.stock_code, r.quantity, r.invoice_ts, r.unit_price, r.customer_id) for r in lines.collect())
    assert got == [
        ("3000000001", "48695A", 2, dt.datetime(2023, 1, 1, 12, 0), D("1.2500"), 1000042),
        ("3000000001", "57209", 4, dt.datetime(2023, 1, 1, 12, 0), D("2.5000"), 1000042),
        ("C3000000002", "57209", -1, dt.datetime(2023, 1, 4, 6, 0), D("2.5000"), None),
    ]
    assert reports.total_revenue(lines).first().total_revenue == D("12.50")
    assert reports.return_rate(lines).first().return_pct == D("50.00")


def test_landed_lines_numbered_across_splits(spark, scratch_dir):
    from tillroll.sources import extracts

    folder = os.path.join(scratch_dir, "extract=big")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000.txt"), "w", encoding="utf-8") as out:
        out.write("".join(f"{i},{'x' * 40}\n" for i in range(1, 2001)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = extracts.read_landed_lines(spark, scratch_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r.line_no, int(r.line.split(",")[0])) for r in rows) == [(i, i) for i in range(1, 2001)]
