"""Streaming jobs converge to the batch reports and survive a restart."""

from __future__ import annotations

import os

import pytest

from tillroll.plans import analytics, reports
from tillroll.sources.tables import read_invoice_lines
from tillroll.streaming import lines as streams

from stored_tables import folder, normalize


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """The small table split into three files that arrive one after another."""
    lines = read_invoice_lines(spark, folder("sf0.001"))
    a, b, c = lines.randomSplit([0.4, 0.3, 0.3], seed=7)
    # The same rows again in the last file, so duplicates span batches.
    c = c.unionByName(a.limit(50))
    root = tmp_path_factory.mktemp("arrivals")
    for i, part in enumerate((a, b, c)):
        part.coalesce(1).write.parquet(str(root / f"staging{i}"))
    return lines, a.unionByName(b).unionByName(c), str(root)


def _land(root: str, i: int, inbox: str) -> None:
    src = os.path.join(root, f"staging{i}")
    name = next(n for n in os.listdir(src) if n.endswith(".parquet"))
    os.makedirs(inbox, exist_ok=True)
    os.link(os.path.join(src, name), os.path.join(inbox, f"part{i}.parquet"))


def test_monthly_revenue_restarts_without_double_counting(spark, parts, scratch_dir):
    _, everything, root = parts
    inbox, table, ckpt = (os.path.join(scratch_dir, n) for n in ("inbox", "table", "ckpt"))
    keys = ["invoice_year", "invoice_month"]
    for i in (0, 1):
        _land(root, i, inbox)
    streams.run_aggregate(spark, streams.read_line_stream(spark, inbox, 1), streams.monthly_revenue_stream, keys, table, ckpt)
    _land(root, 2, inbox)
    got = streams.run_aggregate(
        spark, streams.read_line_stream(spark, inbox, 1), streams.monthly_revenue_stream, keys, table, ckpt
    )
    expected = reports.monthly_revenue(everything)
    assert normalize(got.select(*keys, "total_revenue").collect()) == normalize(expected.collect())


def test_dedup_drops_copies_across_batches(spark, parts, scratch_dir):
    _, everything, root = parts
    inbox = os.path.join(scratch_dir, "inbox")
    for i in (0, 1, 2):
        _land(root, i, inbox)
    got = streams.run_append(
        spark,
        streams.dedup_lines_stream(streams.read_line_stream(spark, inbox, 1)),
        os.path.join(scratch_dir, "table"),
        os.path.join(scratch_dir, "ckpt"),
    )
    assert normalize(got.collect()) == normalize(analytics.dedupe_lines(everything).collect())
    with open(os.path.join(scratch_dir, "ckpt", "offsets", "0")) as settings:
        assert "RocksDBStateStoreProvider" in settings.read()
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def _delivery(spark, inbox: str, name: str, landed, body: list[str]) -> None:
    # Made-up extract lines of one delivery, dropped as one Parquet file.
    rows = [("x.csv", landed, 1, HEADER)] + [("x.csv", landed, i + 2, line) for i, line in enumerate(body)]
    df = spark.createDataFrame(rows, streams.CSV_LINE_SCHEMA).coalesce(1)
    staging = os.path.join(inbox + "_staging", name)
    df.write.parquet(staging)
    part = next(n for n in os.listdir(staging) if n.endswith(".parquet"))
    os.makedirs(inbox, exist_ok=True)
    os.link(os.path.join(staging, part), os.path.join(inbox, f"{name}.parquet"))


def test_stream_ingest_keeps_newest_delivery_across_restarts(spark, scratch_dir):
    import datetime as dt

    from tillroll.streaming import ingest

    inbox = os.path.join(scratch_dir, "inbox")
    dirs = [os.path.join(scratch_dir, n) for n in ("table", "quarantine", "staging", "ckpt")]

    def run():
        stream = streams.read_csv_line_stream(spark, inbox, files_per_batch=1)
        return {(r.line_no, r.quantity) for r in ingest.run_ingest(spark, stream, *dirs).collect()}

    new = dt.datetime(2023, 5, 2)
    old = dt.datetime(2023, 5, 1)
    _delivery(spark, inbox, "a", new, ["1,A,MUG,5,1/3/2023 10:00,1.00,7,UK", "2,A,MUG,x,1/3/2023 10:00,1.00,7,UK"])
    assert run() == {(2, 5)}
    _delivery(spark, inbox, "b", old, ["1,A,MUG,9,1/3/2023 10:00,1.00,7,UK"])
    assert run() == {(2, 5)}
    _delivery(spark, inbox, "c", dt.datetime(2023, 5, 3), ["1,A,MUG,6,1/3/2023 10:00,1.00,7,UK"])
    assert run() == {(2, 6)}
    bad = spark.read.parquet(dirs[1]).filter("line_no > 0").collect()
    assert bad == []


def test_stream_ingest_takes_a_delivery_in_several_parts(spark, scratch_dir):
    import datetime as dt

    from tillroll.sources.extracts import ingest_csv_lines
    from tillroll.streaming import ingest

    landed = dt.datetime(2023, 5, 2)
    rows = [("x.csv", landed, 1, HEADER)] + [("x.csv", landed, i, f"{i},A,MUG,{i},1/3/2023 10:00,4.4e-1,7,UK") for i in range(2, 12)]
    whole = spark.createDataFrame(rows, streams.CSV_LINE_SCHEMA)
    expected = sorted((r.line_no, r.quantity) for r in ingest_csv_lines(whole).collect())
    assert len(expected) == 10
    for name, cuts in {"two": [rows[:6], rows[6:]], "header-last": [rows[4:8], rows[8:], rows[:4]]}.items():
        table = os.path.join(scratch_dir, name, "csv_lines.parquet")
        dirs = [os.path.join(scratch_dir, name, n) for n in ("table", "quarantine", "staging", "ckpt")]
        for part in cuts:
            spark.createDataFrame(part, streams.CSV_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(table)
            stream = streams.read_csv_line_stream(spark, os.path.join(scratch_dir, name), table="csv_lines")
            got = ingest.run_ingest(spark, stream, *dirs)
        assert sorted((r.line_no, r.quantity) for r in got.collect()) == expected


def test_late_windows_drop_lines_behind_the_watermark(spark, scratch_dir):
    import datetime as dt
    from decimal import Decimal as D

    from tillroll.sources.tables import INVOICE_LINE_TYPES

    schema = ", ".join(f"{n} {t}" for n, t in INVOICE_LINE_TYPES)
    inbox = os.path.join(scratch_dir, "inbox")

    arrival = [1_700_000_000]

    def drop(name, hours):
        base = dt.datetime(2023, 6, 1)
        rows = [(name, "A", "x", 1, base + dt.timedelta(hours=h), D("2"), 1, "UK") for h in hours]
        staging = os.path.join(scratch_dir, "staging", name)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
        part = next(n for n in os.listdir(staging) if n.endswith(".parquet"))
        os.makedirs(inbox, exist_ok=True)
        target = os.path.join(inbox, f"{name}.parquet")
        os.link(os.path.join(staging, part), target)
        arrival[0] += 60  # files are taken in order of modification time
        os.utime(target, (arrival[0], arrival[0]))

    drop("a", [240, 241])  # day 10: the watermark moves to day 9
    drop("x", [242])  # late lines are judged against the previous batch's watermark
    drop("b", [1, 230])  # hour 1 is more than a day late and is dropped; hour 230 is kept
    drop("c", [300])  # moves the watermark past the windows above so they are emitted
    stream = streams.late_windows_stream(streams.read_line_stream(spark, inbox, files_per_batch=1))
    got = streams.run_append(spark, stream, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "k"))
    starts = {(r.window_start - dt.datetime(2023, 6, 1)).total_seconds() // 3600 for r in got.collect()}
    assert 1 not in starts
    assert {230, 240, 241, 242} <= starts


def test_streams_read_tables_stored_as_folders(spark, scratch_dir):
    from tillroll.plans import jobs

    source = folder("sf0.001")
    for name in ("invoice_lines", "csv_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for stream, batch in (
        (jobs.stream_monthly_revenue, jobs.monthly_revenue),
        (jobs.stream_dedup_lines, jobs.dedupe_lines),
        (jobs.stream_ingest_csv_lines, jobs.ingest_csv_lines),
    ):
        got, expected = stream(spark, scratch_dir), batch(spark, scratch_dir)
        assert normalize(got.select(expected.columns).collect()) == normalize(expected.collect())
    for stream in (jobs.stream_country_revenue, jobs.stream_hourly_windows, jobs.stream_late_windows):
        assert stream(spark, scratch_dir).count() > 0
