"""Hits of past recommendations, recomputed customer by customer in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillroll.operators.baskets import QUARTERS, product_recommendations, recommendation_backtest
from tillroll.sources.tables import read_invoice_lines

from stored_tables import folder

ENDS = [*list(QUARTERS.values())[1:], dt.date(2024, 1, 1)]


def codes_by_customer(sales, start, end):
    found = defaultdict(set)
    for r in sales:
        if start <= r.invoice_ts.date() < end:
            found[r.customer_id].add(r.stock_code)
    return found


def test_hits_match_a_plain_count(spark):
    lines = read_invoice_lines(spark, folder("sf0.001"))
    known = lines.filter("quantity > 0 and unit_price > 0").dropna(subset=["customer_id", "stock_code", "invoice_ts"])
    sales = known.collect()
    found = {r.quarter: r for r in recommendation_backtest(lines).collect()}
    assert list(sorted(found)) == list(QUARTERS)
    for (quarter, start), end in zip(QUARTERS.items(), ENDS):
        past = codes_by_customer(sales, dt.date.min, start)
        bought = codes_by_customer(sales, start, end)
        new = {c: codes - past[c] for c, codes in bought.items() if c in past and codes - past[c]}
        buyers = Counter(code for codes in past.values() for code in codes)
        best = sorted(buyers, key=lambda code: (-buyers[code], code))
        naive = sum(len(set([code for code in best if code not in past[c]][:10]) & codes) for c, codes in new.items())
        model = product_recommendations(known.filter(F.col("invoice_ts") < F.lit(start))).collect()
        hits = sum(r.stock_code in new.get(r.customer_id, ()) for r in model)
        assert tuple(found[quarter]) == (quarter, len(new), sum(map(len, new.values())), naive, hits)


def test_no_lines_give_zeros(spark):
    nothing = read_invoice_lines(spark, folder("sf0.001")).filter("false")
    found = recommendation_backtest(nothing, {"2023-Q1": QUARTERS["2023-Q1"]}).collect()
    assert [tuple(r) for r in found] == [("2023-Q1", 0, 0, 0, 0)]


def test_lines_are_read_twice_for_all_quarters(spark):
    lines = read_invoice_lines(spark, folder("sf0.001"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    recommendation_backtest(lines.mapInArrow(counted, lines.schema)).collect()
    assert read.value == 2 * lines.count()
