"""Basket pairs, FP-Growth sets and FIFO return matching against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
from decimal import Decimal as D

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators import baskets, fifo
from tillroll.sources.tables import INVOICE_LINE_TYPES, read_invoice_lines, table_path

from stored_tables import folder

SCHEMA = ", ".join(f"{n} {t}" for n, t in INVOICE_LINE_TYPES)


@pytest.fixture(scope="module")
def small(spark):
    cached = read_invoice_lines(spark, folder("odd")).cache()
    yield cached
    cached.unpersist()


def _baskets(tables: str) -> dict:
    rows = duckdb.sql(
        f"SELECT DISTINCT invoice_no, stock_code FROM '{table_path(tables, 'invoice_lines')}' "
        "WHERE quantity > 0 AND unit_price > 0 AND invoice_no IS NOT NULL AND stock_code IS NOT NULL"
    ).fetchall()
    out = collections.defaultdict(set)
    for invoice, code in rows:
        out[invoice].add(code)
    return out


@pytest.mark.parametrize("first_codes", [2, 16, 64])
def test_top_pairs_exact(small, first_codes):
    counts = collections.Counter()
    for items in _baskets(folder("odd")).values():
        counts.update(itertools.combinations(sorted(items), 2))
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = baskets.top_pairs(small, first_codes=first_codes).orderBy("position").collect()
    assert [(r.code_a, r.code_b, r.invoices) for r in got] == [(a, b, n) for (a, b), n in expected]
    assert [r.position for r in got] == list(range(1, len(got) + 1))


def test_frequent_sets_and_rules(small):
    bs = _baskets(folder("odd"))
    need = -(-len(bs) // 100)
    singles = collections.Counter(c for items in bs.values() for c in items)
    got = {tuple(r.items): r.freq for r in baskets.frequent_itemsets(small).collect()}
    assert {k: v for k, v in got.items() if len(k) == 1} == {(c,): n for c, n in singles.items() if n >= need}
    for items, freq in got.items():
        assert list(items) == sorted(items)
        assert freq == sum(1 for b in bs.values() if set(items) <= b)
    for rule in baskets.association_rules(small).collect():
        both = tuple(sorted(rule.antecedent + [rule.consequent]))
        assert rule.confidence == pytest.approx(got[both] / got[tuple(rule.antecedent)])
        assert rule.confidence >= 0.5
        assert rule.support == pytest.approx(got[both] / len(bs))


def _fifo_brute(rows):
    """Unit-by-unit matching, oldest sale first, returns in time order."""
    out = {}
    by_pair = collections.defaultdict(list)
    for cust, code, ts, qty, kind in rows:
        by_pair[(cust, code)].append((ts, 0 if kind == "sale" else 1, qty))
    for pair, events in by_pair.items():
        events.sort()
        open_sales, returned, matched, any_return = [], 0, 0, False
        for ts, kind, qty in events:
            if kind == 0:
                open_sales.append([ts, qty])
                continue
            any_return = True
            need = qty
            returned += qty
            for sale in open_sales:
                take = min(sale[1], need)
                sale[1] -= take
                need -= take
                matched += take
            open_sales = [s for s in open_sales if s[1] > 0]
        if any_return:
            out[pair] = (returned, matched, returned - matched)
    return out


def test_fifo_matches_unit_simulation(small):
    rows = duckdb.sql(
        f"SELECT customer_id, stock_code, invoice_ts, "
        "CASE WHEN quantity > 0 THEN quantity ELSE -quantity END, "
        "CASE WHEN quantity > 0 AND unit_price > 0 THEN 'sale' ELSE 'return' END "
        f"FROM '{table_path(folder('odd'), 'invoice_lines')}' "
        "WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_ts IS NOT NULL AND "
        "((quantity > 0 AND unit_price > 0) OR (starts_with(invoice_no, 'C') AND quantity < 0))"
    ).fetchall()
    expected = _fifo_brute(rows)
    got = {
        (r.customer_id, r.stock_code): (r.returned_units, r.matched_units, r.unmatched_units)
        for r in fifo.match_returns_to_sales(small).collect()
    }
    assert got == expected


event = st.tuples(
    st.integers(min_value=1, max_value=2),  # customer
    st.sampled_from(["P1", "P2"]),  # product
    st.integers(min_value=0, max_value=5),  # day offset: spans a month boundary
    st.integers(min_value=1, max_value=9),  # units
    st.booleans(),  # a return?
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25))
def test_fifo_property(spark, events):
    start = dt.datetime(2023, 1, 29, 12, 0)
    rows, brute = [], []
    for i, (cust, code, day, units, is_ret) in enumerate(events):
        ts = start + dt.timedelta(days=day)
        invoice = f"C{i}" if is_ret else str(i)
        qty = -units if is_ret else units
        rows.append((invoice, code, "x", qty, ts, D("1.5"), cust, "UK"))
        brute.append((cust, code, ts, units, "return" if is_ret else "sale"))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {
        (r.customer_id, r.stock_code): (r.returned_units, r.matched_units, r.unmatched_units)
        for r in fifo.match_returns_to_sales(df).collect()
    }
    assert got == _fifo_brute(brute)


def test_recommendations_match_rule_brute_force(small):
    rules_df = baskets.pairwise_rules(small)
    items_df = baskets.customer_items(small)
    got = {}
    for r in baskets.recommendations_from_rules(items_df, rules_df, k=10).collect():
        got.setdefault(r.customer_id, []).append((r.position, r.stock_code))
    rules = [(r.antecedent, r.consequent, r.confidence, r.lift) for r in rules_df.collect()]
    assert rules
    owned = collections.defaultdict(set)
    for r in items_df.collect():
        owned[r.customer_id].add(r.stock_code)
    expected = {}
    for customer, codes in owned.items():
        best = {}
        for antecedent, consequent, confidence, lift in rules:
            if antecedent in codes and consequent not in codes:
                conf, lf = best.get(consequent, (-1.0, -1.0))
                best[consequent] = (max(conf, confidence), max(lf, lift))
        ranked = sorted(best.items(), key=lambda kv: (-kv[1][0], -kv[1][1], kv[0]))[:10]
        if ranked:
            expected[customer] = [(i + 1, code) for i, (code, _) in enumerate(ranked)]
    assert {c: sorted(v) for c, v in got.items()} == expected


def test_every_known_customer_gets_ten_recommendations(small):
    owned, buyers = collections.defaultdict(set), collections.Counter()
    for r in baskets.customer_items(small).collect():
        owned[r.customer_id].add(r.stock_code)
        buyers[r.stock_code] += 1
    best_sellers = sorted(buyers, key=lambda code: (-buyers[code], code))
    got = collections.defaultdict(list)
    for r in baskets.product_recommendations(small).orderBy("customer_id", "position").collect():
        got[r.customer_id].append(r)
    assert set(got) == set(owned)
    for customer, rows in got.items():
        by_rule = [r.stock_code for r in rows if r.score is not None]
        others = [c for c in best_sellers if c not in owned[customer] and c not in by_rule]
        assert [r.stock_code for r in rows] == by_rule + others[: 10 - len(by_rule)]
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_a_customer_with_nearly_every_code_gets_the_rest(spark):
    ts = dt.datetime(2023, 1, 1)
    # Made up for the test: customer 1 bought all codes but two, customer 2 only one of them.
    bought = [(1, f"A{i}") for i in range(12)] + [(2, "B0"), (3, "B0"), (3, "B1")]
    df = spark.createDataFrame([(str(c), code, "x", 1, ts, D("1.5"), c, "UK") for c, code in bought], SCHEMA)
    got = collections.defaultdict(list)
    for r in baskets.product_recommendations(df, min_support=1.0).orderBy("customer_id", "position").collect():
        got[r.customer_id].append(r.stock_code)
    assert got[1] == ["B0", "B1"]
    assert got[2] == sorted(f"A{i}" for i in range(12))[:10]
    assert baskets.product_recommendations(df.limit(0)).collect() == []


def test_pairwise_rules_equal_fp_growth_single_antecedents(small):
    from pyspark.ml.fpm import FPGrowth
    from pyspark.sql import functions as F

    model = FPGrowth(itemsCol="items", minSupport=0.01, minConfidence=0.1).fit(baskets.baskets(small))
    expected = {
        (r.a, r.c): (round(r.confidence, 12), round(r.lift, 9))
        for r in model.associationRules.filter(F.size("antecedent") == 1)
        .select(F.col("antecedent")[0].alias("a"), F.col("consequent")[0].alias("c"), "confidence", "lift")
        .collect()
    }
    got = {(r.antecedent, r.consequent): (round(r.confidence, 12), round(r.lift, 9)) for r in baskets.pairwise_rules(small).collect()}
    assert got == expected


def test_larger_sets_have_no_infrequent_part(spark):
    assert baskets._larger_sets([(0, 1), (0, 2), (1, 2), (1, 3), (2, 3), (0, 4)]) == [(0, 1, 2), (1, 2, 3)]
    held = spark.createDataFrame([([0, 1, 2],), ([2, 1, 3, 0],), ([1, 2, 3],), ([0],)], "held array<int>").repartition(3)
    assert {tuple(r) for r in baskets._set_counts(held, [(0, 1, 2), (1, 2, 3)], 4).collect()} == {(0, 2), (1, 2)}
