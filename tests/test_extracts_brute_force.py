"""Extract parsing, typing, quarantine and ingest against a plain-Python reading of the stored lines."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from tillroll.sources import extracts
from tillroll.sources.tables import read_csv_lines, table_path

from stored_tables import folder

HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
SLASH = re.compile(r"^(?!0)([0-9]{1,2})/(?!0)([0-9]{1,2})/([0-9]{4}) (?!0[0-9])([0-9]{1,2}):([0-9]{2})$")
ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$")


def split(line: str) -> list[str]:
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def as_int(text, bits):
    if text is None or not NUMBER.match(text):
        return None
    value = int(Decimal(text))
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def as_price(text):
    if text is None or not NUMBER.match(text):
        return None
    value = Decimal(text).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 14 else None


def as_time(text):
    if text is None:
        return None
    try:
        m = SLASH.match(text)
        if m:
            return dt.datetime(int(m[3]), int(m[1]), int(m[2]), int(m[4]), int(m[5]))
        m = ISO.match(text)
        if m:
            return dt.datetime(*(int(m[i]) for i in range(1, 7)))
    except ValueError:
        return None
    return None


def expected(tables: str):
    rows = duckdb.sql(f"SELECT file_path, landed_at, line_no, line FROM '{table_path(tables, 'csv_lines')}'").fetchall()
    deliveries: dict = {}
    for path, landed, no, line in rows:
        deliveries.setdefault((path, landed.replace(tzinfo=None)), {})[no] = line
    newest: dict = {}
    for path, landed in deliveries:
        newest[path] = max(newest.get(path, landed), landed)
    normalized, quarantined, ingested = [], [], []
    for (path, landed), lines in deliveries.items():
        if 1 not in lines:
            continue
        head = lines[1][:-1] if lines[1].endswith("\r") else lines[1]
        head = head[1:] if head.startswith("\ufeff") else head
        names = split(head)
        where = {n: names.index(n) if n in names else None for n in HEADER}
        for no, raw in lines.items():
            text = raw[:-1] if raw.endswith("\r") else raw
            if no == 1 or text == "":
                continue
            fields = split(text)
            if len(fields) != len(names):
                quarantined.append((path, landed, no, "field_count", raw))
                continue
            values = [fields[where[n]] if where[n] is not None else None for n in HEADER]
            values = [v if v != "" else None for v in values]
            typed = (values[0], values[1], values[2], as_int(values[3], 32), as_time(values[4]),
                     as_price(values[5]), as_int(values[6], 64), values[7])
            normalized.append((path, landed, no) + typed)
            reason = next(
                (label for i, label in ((3, "bad_quantity"), (4, "bad_date"), (5, "bad_price"), (6, "bad_customer"))
                 if values[i] is not None and typed[i] is None),
                None,
            )
            if reason:
                quarantined.append((path, landed, no, reason, raw))
            elif landed == newest[path]:
                ingested.append((path, no) + typed)
    return normalized, quarantined, ingested


def _rows(df) -> list:
    def plain(v):
        return v.replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v

    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_extract_jobs_match_python(spark, name):
    tables = folder(name)
    lines = read_csv_lines(spark, tables)
    normalized, quarantined, ingested = expected(tables)
    assert _rows(extracts.normalize_lines(lines)) == sorted(normalized, key=repr)
    assert _rows(extracts.quarantine_csv_rows(lines)) == sorted(quarantined, key=repr)
    assert _rows(extracts.ingest_csv_lines(lines)) == sorted(ingested, key=repr)
    late = []
    for path, landed, no, *typed in normalized:
        invoice_ts = typed[4]
        if invoice_ts is not None:
            lag = landed - invoice_ts
            if lag.total_seconds() > 3 * 86400:
                late.append((path, landed, no, invoice_ts, int(lag.total_seconds() // 3600)))
    assert _rows(extracts.late_csv_lines(lines)) == sorted(late, key=repr)
    per_file: dict = {}
    for path, landed in {(r[0], r[1]) for r in normalized + quarantined}:
        per_file.setdefault(path, set()).add(landed)
    summary = []
    for path, landings in per_file.items():
        newest = max(landings)
        bad = sum(1 for q in quarantined if q[0] == path and q[1] == newest)
        good = sum(1 for g in ingested if g[0] == path)
        summary.append((path, len(landings), newest, good + bad, good, bad))
    assert _rows(extracts.delivery_summary(lines)) == sorted(summary, key=repr)
