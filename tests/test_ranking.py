"""Distributed global ordering against plain Python on generated rows."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators.ranking import ntile_of, with_global_rank, with_global_row_number
from pyspark.sql import functions as F


def brute_rank(rows):
    """Competition rank by value descending and row number with id ascending."""
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    out = {}
    for pos, (key, value) in enumerate(ordered, start=1):
        rank = 1 + sum(1 for _, v in rows if v > value)
        out[key] = (rank, pos)
    return out


values = st.lists(st.integers(min_value=0, max_value=6), min_size=0, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_rank_and_row_number_match_brute_force(spark, vals):
    rows = [(i + 1, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(3)
    got = {r.id: (r["rank"], r.row_number) for r in with_global_rank(df, "v", ["id"], buckets=4).collect()}
    assert got == brute_rank(rows)


def test_one_hot_value_is_spread_and_exact(spark):
    # A third of the rows share one value, as with a very common line count.
    rows = [(i, 1 if i % 3 == 0 else i) for i in range(1, 601)]
    df = spark.createDataFrame(rows, "id bigint, v bigint")
    ranked = with_global_rank(df, "v", ["id"], buckets=8)
    assert {r.id: (r["rank"], r.row_number) for r in ranked.collect()} == brute_rank(rows)
    numbered = with_global_row_number(df, [("v", False), ("id", True)], buckets=8)
    assert sorted(r.row_number for r in numbered.collect()) == list(range(1, 601))


def test_running_sum_and_total(spark):
    rows = [(i, Decimal(i) / 4) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "id bigint, v decimal(10,2)")
    out = with_global_row_number(
        df, [("v", False), ("id", True)], running_sum="v", running_output="run", total_output="all", buckets=5
    ).orderBy("row_number").collect()
    expected_run, acc = [], Decimal(0)
    for _, v in sorted(rows, key=lambda r: -r[1]):
        acc += v
        expected_run.append(acc)
    assert [r.run for r in out] == expected_run
    assert {r.all for r in out} == {acc}


def test_ntile_matches_sql_ntile(spark):
    for n in (1, 4, 5, 7, 23):
        df = spark.range(1, n + 1).withColumn("total", F.lit(n))
        got = [r.g for r in df.select(ntile_of("id", "total", 5).alias("g")).orderBy("id").collect()]
        q, r = divmod(n, 5)
        sizes = [q + 1 if i < r else q for i in range(5)]
        expected = [g + 1 for g, size in enumerate(sizes) for _ in range(size)]
        assert got == expected
