"""Similar products against a plain comparison of all customer sets; all lines are made up."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random
from decimal import Decimal as D

import pytest

from tillroll.operators import similarity
from tillroll.operators.similarity import similar_products
from tillroll.sources.tables import INVOICE_LINE_TYPES

SCHEMA = ", ".join(f"{n} {t}" for n, t in INVOICE_LINE_TYPES)


def sale(customer, code, units=1):
    return ("1", code, "cup", units, dt.datetime(2023, 1, 1), D("1.00"), customer, "Home")


def by_sets(lines, k):
    buyers = {}
    for _, code, _, units, _, _, customer, _ in lines:
        if units > 0 and code is not None and customer is not None:
            buyers.setdefault(code, set()).add(customer)
    found = []
    for a, of_a in buyers.items():
        scored = [(-len(of_a & of_b) / math.sqrt(len(of_a) * len(of_b)), b) for b, of_b in buyers.items() if a != b and of_a & of_b]
        found += [(a, i + 1, b, -s) for i, (s, b) in enumerate(sorted(scored)[:k])]
    return sorted(found)


@pytest.mark.parametrize("wide", [1, 7, 1000])
def test_all_ways_of_counting_agree_with_sets(spark, wide):
    rng = random.Random(5)
    codes = [f"{i:02}" for i in range(40)]
    lines = [sale(c, rng.choice(codes[: 4 + c % 30])) for c in range(60) for _ in range(rng.randrange(12))]
    lines += [sale(customer, code) for customer in (900, 901) for code in codes if rng.random() < 0.9]
    lines += [sale(None, "00"), sale(1, None), sale(2, "unsold", -1), sale(3000, "alone"), lines[0]]
    found = similar_products(spark.createDataFrame(lines, SCHEMA), k=3, wide=wide).collect()
    assert sorted(map(tuple, found)) == by_sets(lines, 3)


def test_nothing_sold(spark):
    assert similar_products(spark.createDataFrame([sale(1, "a", 0)], SCHEMA)).collect() == []


@pytest.mark.parametrize("table_codes", [0, 4096])
@pytest.mark.parametrize("wide", [1, 4, 500])
def test_pairs_are_counted_within_groups(spark, monkeypatch, wide, table_codes):
    monkeypatch.setattr(similarity, "TABLE_CODES", table_codes)
    monkeypatch.setattr(similarity, "PAIRS_AT_ONCE", 10)
    groups = {g: {f"c{i:02}" for i in range(20) if (i * i + g) % 7 < g % 6} for g in range(30)}
    items = spark.createDataFrame([(g, c) for g, codes in groups.items() for c in codes], "invoice_no long, stock_code string")
    codes = items.select("stock_code").distinct().filter("stock_code <> 'c03'")
    expected = collections.Counter(p for held in groups.values() for p in itertools.combinations(sorted(held - {"c03"}), 2))
    assert {(r.code_a, r.code_b): r.n for r in similarity.pair_counts(items, codes, "invoice_no", wide).collect()} == expected
