"""Groups of stock codes, standard names and the star schema; all lines are made up unless stored tables are named."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from tillroll.plans.products import product_categories, product_groups, standardize_lines
from tillroll.plans.reports import valid_sales
from tillroll.plans.star_schema import build_star_schema
from tillroll.sources.tables import INVOICE_LINE_TYPES, read_invoice_lines

from stored_tables import folder, normalize

SCHEMA = ", ".join(f"{n} {t}" for n, t in INVOICE_LINE_TYPES)


def sale(code, description, units=1, country="Home"):
    return ("1", code, description, units, dt.datetime(2023, 1, 1), D("1.00"), 1, country)


def test_long_chain_is_one_group(spark):
    codes = [f"{i:04}" for i in range(300)]
    random.Random(3).shuffle(codes)
    chain = [sale(code, f" Cup {i + j} ") if j else sale(code, f"CUP {i + j}") for i, code in enumerate(codes) for j in (0, 1)]
    others = [sale("x", "alone", 7), sale("y", None), sale(None, "cup 1"), sale("z", "cup 2", -1)]
    found = {r.stock_code: tuple(r)[1:] for r in product_groups(spark.createDataFrame(chain + others, SCHEMA)).collect()}
    assert found == {c: ("0000", 300, 600) for c in codes} | {"x": ("x", 1, 7)}


def test_standard_names_by_hand(spark):
    lines = [
        sale("A", "mug ", country="france"), sale("A", "MUG", country="France "), sale("A", "MUG", country="France"),
        sale("B", "tin", country=" Eire"), sale("B", "Tin", country="EIRE"), sale("B", "damaged", -1, None), sale(None, "x", country=""),
    ]
    once = standardize_lines(spark.createDataFrame(lines, SCHEMA))
    found = [(r.stock_code, r.country, r.product_name) for r in once.collect()]
    want = 3 * [("A", "France", "MUG")] + 2 * [("B", "EIRE", "Tin")] + [("B", None, "Tin"), (None, "", None)]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_standardizing_again_changes_nothing(spark):
    once = standardize_lines(read_invoice_lines(spark, folder("odd")))
    assert normalize(standardize_lines(once.drop("product_name")).collect()) == normalize(once.collect())


def test_star_schema_gives_every_line_back(spark, scratch_dir):
    lines = read_invoice_lines(spark, folder("odd"))
    build_star_schema(lines, scratch_dir)
    table = lambda name: spark.read.parquet(f"{scratch_dir}/{name}")
    back = table("lines")
    for name in ("customer", "product", "country", "calendar"):
        key = "day_key" if name == "calendar" else f"{name}_key"
        assert table(name).filter(F.col(key).isNull()).isEmpty()
        assert table(name).select(key).distinct().count() == table(name).count()
        back = back.join(table(name), key)
    assert back.filter(~F.col("day").eqNullSafe(F.to_date("invoice_ts"))).isEmpty()
    assert normalize(back.select(*lines.columns).collect()) == normalize(lines.collect())


def test_star_schema_of_nothing(spark, scratch_dir):
    assert {r.rows for r in build_star_schema(spark.createDataFrame([], SCHEMA), scratch_dir).collect()} == {0}


def test_categories_are_endings_that_codes_share(spark):
    names = {
        "1": "RED STORAGE JAR", "2": "BLUE STORAGE JAR", "3": "old storage jar ", "4": "RED MUG", "5": "BLUE MUG - a gift, boxed",
        "6": "GREEN MUG", "7": "RED LAMP", "8": "SET/3 MUG, GLASS", "9": "4\"", "10": None,
    }  # made up for the test
    rows = [("i", code, name, 2, None, D("1.5"), None, None) for code, name in names.items()]
    rows += [("i", None, "RED MUG", 1, None, D(1), None, None), ("i", "11", "RED MUG", -1, None, D(1), None, None)]
    found = {r.stock_code: r for r in product_categories(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {code: r.category for code, r in found.items()} == {
        "1": "STORAGE JAR", "2": "STORAGE JAR", "3": "STORAGE JAR", "4": "MUG", "5": "MUG", "6": "MUG", "7": "OTHER", "8": "MUG", "9": "OTHER", "10": "OTHER",
    }
    assert {(r.sale_lines, r.revenue) for r in found.values()} == {(1, D("3.00"))}


def test_every_coded_sale_line_has_one_category(spark):
    lines = read_invoice_lines(spark, folder("sf0.1"))
    found = product_categories(lines).collect()
    assert sum(r.sale_lines for r in found) == valid_sales(lines).filter("stock_code is not null").count()
    assert len({r.stock_code for r in found}) == len(found)
    assert sum(r.category == "OTHER" for r in found) < 0.01 * len(found)
    assert len({r.category for r in found}) < 0.02 * len(found)
