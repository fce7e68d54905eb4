"""The stored table folders that tests read, and comparison of results with SQL over them."""

from __future__ import annotations

import os

import duckdb

TABLES = [
    "invoice_lines",
    "csv_lines",
    "workbook_archives",
    "landing_log",
    "daily_archives",
    "daily_landing_log",
    "daily_csv_lines",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck(table_folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(table_folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def normalize(rows) -> list[tuple]:
    def value(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, list):
            return tuple(value(x) for x in v)
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v

    return sorted((tuple(value(x) for x in r) for r in rows), key=repr)
