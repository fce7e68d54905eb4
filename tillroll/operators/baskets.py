"""Market-basket mining over sale invoices.

A basket is the set of distinct stock codes on one invoice's sale lines.

* :func:`top_pairs` finds the most frequent pairs exactly without counting
  every pair: a pair never occurs on more baskets than its rarer code.  The
  k-th best pair count among a few popular codes is a lower bound for the
  answer, so only codes on at least that many baskets can be part of it.
* :func:`frequent_itemsets` and :func:`association_rules` count sets of growing
  size.  Only sets whose smaller sets are all frequent are counted, each by the bits
  of the baskets that hold its codes.
* :func:`product_recommendations` turns pairwise rules into per-customer
  recommendations by looking up each customer's codes in a table of the rules,
  and fills places left free from the best sellers.
"""

from __future__ import annotations

import datetime as dt
import sys
from calendar import monthrange
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.lines import is_sale
from tillroll.storage import Workspace, stored

# Tasks get these functions with the job, so executors do not need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (invoice_no, stock_code) over sale lines with both present."""
    return (
        lines.filter(is_sale() & F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
        .select("invoice_no", "stock_code")
        .distinct()
    )


def baskets(lines: DataFrame) -> DataFrame:
    """One row per non-empty basket: ``items`` is its set of codes."""
    sales = lines.filter(is_sale() & F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
    return sales.groupBy("invoice_no").agg(F.collect_set("stock_code").alias("items"))


def min_count(total, share: float):
    """Smallest count reaching ``share`` of ``total``: ceil(share * total), exactly.

    ``total`` is an int or a Column; the share is taken as the decimal it is
    written as, so 0.01 of 700 baskets is 7, not the 8 a float product gives.
    """
    ratio = Fraction(str(share))
    num, den = ratio.numerator, ratio.denominator
    if isinstance(total, int):
        return -((-total * num) // den)
    return F.call_function("div", total * num + (den - 1), F.lit(den))


def _larger_sets(found: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """All sets with one code more of which no smaller set is missing in ``found``."""
    known, ends = set(found), defaultdict(list)
    for codes in sorted(found):
        ends[codes[:-1]].append(codes[-1])
    return [
        (*start, *pair)
        for start, last in ends.items()
        for pair in combinations(last, 2)
        if all((*start[:i], *start[i + 1 :], *pair) in known for i in range(len(start)))
    ]


def _set_counts(held: DataFrame, sets: list[tuple[int, ...]], codes: int) -> DataFrame:
    """How many of the baskets ``held`` (lists of code numbers) contain each of ``sets``: place, freq."""
    shared = held.sparkSession.sparkContext.broadcast(np.array(sets))

    def count(batches):
        wanted = shared.value
        freq = np.zeros(len(wanted), np.int64)
        for batch in batches:
            lists = batch.column(0)
            holds = np.zeros((codes, len(lists)), bool)
            holds[np.asarray(lists.flatten()), np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))] = True
            bits = np.packbits(holds, axis=1)
            for i in range(0, len(wanted), 1024):
                common = np.bitwise_and.reduce([bits[numbers] for numbers in wanted[i : i + 1024].T])
                freq[i : i + 1024] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(freq)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(freq[found])], names=["place", "freq"])

    return held.mapInArrow(count, "place long, freq long").groupBy("place").agg(F.sum("freq").alias("freq"))


def _numbered(held: DataFrame, codes: list[str]) -> DataFrame:
    """The baskets' ``items`` as places in ``codes``, without all other codes."""
    shared = held.sparkSession.sparkContext.broadcast(codes)

    def number(batches):
        known = pa.array(shared.value, pa.string())
        for batch in batches:
            lists = batch.column(0)
            places = pc.index_in(lists.flatten().cast(pa.string()), value_set=known)
            kept = np.concatenate([[0], np.cumsum(np.asarray(places.is_valid()))])
            ends = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(kept[ends], pa.int32()), places.drop_null())], names=["held"])

    return held.select("items").mapInArrow(number, "held array<int>")


def _frequent_sets(held: DataFrame, min_support: float, largest: int | None = None) -> tuple[dict[tuple[str, ...], int], int]:
    """The frequent sets of up to ``largest`` codes with their numbers of baskets, and the number of all baskets.

    ``held`` has each basket's ``items``.  They are brought together once; every count is then made inside tasks.
    """
    work = Workspace(held.sparkSession, "itemsets")
    held = work.stored(held.select("items"), "baskets")
    total = held.count()
    need = min_count(total, min_support)
    counts = held.select(F.explode("items").alias("code")).groupBy("code").agg(F.count("*").alias("freq"))
    single = {r.code: r.freq for r in counts.filter(F.col("freq") >= need).collect()}
    codes = sorted(single)
    found = {}
    level = {(i,): single[code] for i, code in enumerate(codes)}
    numbered = work.stored(_numbered(held, codes), "numbers") if codes else None
    while level:
        found |= level
        size = len(next(iter(level))) + 1
        if largest and size > largest:
            break
        sets = list(combinations(range(len(codes)), 2)) if size == 2 else _larger_sets(list(level))
        if not sets:
            break
        level = {sets[r.place]: r.freq for r in _set_counts(numbered, sets, len(codes)).filter(F.col("freq") >= need).collect()}
    work.delete()
    return {tuple(codes[i] for i in places): freq for places, freq in found.items()}, total


def _as_table(spark: SparkSession, sets: dict[tuple[str, ...], int]) -> DataFrame:
    return spark.createDataFrame([(list(codes), freq) for codes, freq in sets.items()], "items array<string>, freq bigint")


def _pair_counts(items: DataFrame, codes: DataFrame) -> DataFrame:
    kept = items.join(codes.select("stock_code"), "stock_code")
    a = kept.select("invoice_no", F.col("stock_code").alias("code_a"))
    b = kept.select("invoice_no", F.col("stock_code").alias("code_b"))
    return (
        a.join(b, "invoice_no")
        .filter(F.col("code_a") < F.col("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )


def top_pairs(lines: DataFrame, k: int = 100, first_codes: int = 64) -> DataFrame:
    """The ``k`` code pairs on the most baskets, ties by code_a then code_b.

    Exact, in two passes.  The first counts pairs among the ``first_codes`` most
    popular codes; its k-th count bounds the answer from below.  The second counts
    pairs among all codes on at least that many baskets.  ``first_codes``
    affects only how tight the bound is.
    """
    items = basket_items(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        codes = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("_baskets"))
        popular = codes.orderBy(F.col("_baskets").desc(), F.col("stock_code").asc()).limit(first_codes)
        counts = _pair_counts(items, popular).orderBy(F.col("invoices").desc()).limit(k)
        least, found = counts.agg(F.min("invoices"), F.count(F.lit(1))).first()
        bound = least if found == k else 1
        best = (
            _pair_counts(items, codes.filter(F.col("_baskets") >= bound))
            .orderBy(F.col("invoices").desc(), F.col("code_a").asc(), F.col("code_b").asc())
            .limit(k)
            .collect()
        )
        rows = [(i + 1, r.code_a, r.code_b, r.invoices) for i, r in enumerate(best)]
        return items.sparkSession.createDataFrame(rows, "position int, code_a string, code_b string, invoices bigint")
    finally:
        items.unpersist()


def frequent_itemsets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """All code sets on at least ``min_support`` of the non-empty baskets."""
    return _as_table(lines.sparkSession, _frequent_sets(baskets(lines), min_support)[0])


def association_rules(lines: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """Rules A -> c from the frequent itemsets with confidence >= ``min_confidence``."""
    found, total = _frequent_sets(baskets(lines), min_support)
    sets = _as_table(lines.sparkSession, found)
    whole = sets.filter(F.size("items") > 1).select("items", F.col("freq").alias("_both"), F.explode("items").alias("consequent"))
    rules = whole.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "_both")
    left = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_na"))
    right = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_nc"))
    confidence = F.col("_both") / F.col("_na")
    return rules.join(left, "antecedent").join(right, "consequent").filter(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        confidence.alias("confidence"),
        (confidence / (F.col("_nc") / F.lit(total))).alias("lift"),
        (F.col("_both") / F.lit(total)).alias("support"),
    )


def customer_sales(lines: DataFrame) -> DataFrame:
    """Known customers' sale lines with a stock code."""
    return lines.filter(is_sale() & F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull())


def customer_items(lines: DataFrame) -> DataFrame:
    """Distinct (customer_id, stock_code) over known customers' sale lines."""
    return customer_sales(lines).select("customer_id", "stock_code").distinct()


def _owned(items: DataFrame) -> DataFrame:
    """One row per customer: ``owned`` is the set of codes they bought."""
    return items.groupBy("customer_id").agg(F.collect_set("stock_code").alias("owned"))


def _best_by_rules(owned: np.ndarray, confidence: np.ndarray, lift: np.ndarray, k: int) -> list[tuple[int, float, float]]:
    """The ``k`` best codes (as places in the tables of rules) for a customer who has ``owned``, with score and lift."""
    if not len(owned):
        return []
    score = confidence[owned].max(axis=0)
    score[owned] = 0
    fresh = np.flatnonzero(score)
    lifts = lift[owned].max(axis=0)[fresh]
    best = np.lexsort((fresh, -lifts, -score[fresh]))[:k]
    return [(int(i), float(score[i]), float(x)) for i, x in zip(fresh[best], lifts[best])]


def _with_recommended(customers: DataFrame, rules: list[Row], sellers: list[str], k: int, output: str) -> DataFrame:
    """``customers`` with up to ``k`` codes that are not among their ``owned`` ones: by the rules, then from ``sellers``.

    Each customer's codes are looked up in one table of the rules, so nothing is moved and no candidates are
    stored.  That table has the square of the codes with rules, each of which is on a minimum share of the baskets.
    """
    known = sorted({code for r in rules for code in (r.antecedent, r.consequent)})
    place = {code: i for i, code in enumerate(known)}
    confidence, lift = np.zeros((2, len(known), len(known)))
    for r in rules:
        at = place[r.antecedent], place[r.consequent]
        confidence[at], lift[at] = r.confidence, r.lift
    shared = customers.sparkSession.sparkContext.broadcast((known, confidence, lift, sellers))
    column = customers.columns.index("owned")

    def recommend(batches):
        known, confidence, lift, sellers = shared.value
        selling = {code: i for i, code in enumerate(sellers)}
        for batch in batches:
            lists = batch.column(column)
            codes = lists.flatten().cast(pa.string())
            ruled, sold = (
                np.asarray(pc.fill_null(pc.index_in(codes, value_set=pa.array(names, pa.string())), -1)) for names in (known, sellers)
            )
            chosen, ends, end = [], [0], 0
            for size in np.asarray(lists.value_lengths()).tolist():
                start, end = end, end + size
                owned = ruled[start:end]
                best = [(known[i], *scores) for i, *scores in _best_by_rules(owned[owned >= 0], confidence, lift, k)]
                # Of the first size + k best sellers, a customer with that many codes lacks at least k.
                free = np.ones(min(size + k, len(sellers)) + 1, bool)
                taken = sold[start:end]
                free[taken[taken < len(free)]] = False
                for code, *_ in best:
                    if selling.get(code, len(free)) < len(free):
                        free[selling[code]] = False
                free[-1] = False
                chosen += best
                chosen += [(sellers[i], None, None) for i in np.flatnonzero(free)[: k - len(best)].tolist()]
                ends.append(len(chosen))
            fields = {"stock_code": pa.string(), "score": pa.float64(), "lift": pa.float64()}
            values = [pa.array([c[i] for c in chosen], kind) for i, kind in enumerate(fields.values())]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(values, names=list(fields)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, output])

    added = StructType.fromDDL(f"{output} array<struct<stock_code: string, score: double, lift: double>>")
    return customers.mapInArrow(recommend, StructType(customers.schema.fields + added.fields))


def _one_by_one(customers: DataFrame) -> DataFrame:
    """A row for each of the customers' ``recommended`` codes."""
    rows = customers.select("customer_id", F.posexplode("recommended").alias("place", "code"))
    return rows.select("customer_id", (F.col("place") + 1).alias("position"), "code.*")


def recommendations_from_rules(items: DataFrame, rules: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` codes per customer from pairwise rules "bought X, also bought Y".

    ``rules`` holds ``antecedent`` (one code), ``consequent``, ``confidence``
    and ``lift``.  A candidate's score is the best confidence of a rule
    recommending it (ties by lift, then code); codes the customer already
    bought are left out.
    """
    return _one_by_one(_with_recommended(_owned(items), rules.collect(), [], k, "recommended"))


def pairwise_rules(lines: DataFrame, min_support: float = 0.01, min_confidence: float = 0.1) -> DataFrame:
    """Rules "baskets with X also hold Y" with support and confidence thresholds.

    The same rules :func:`association_rules` yields with a one-code antecedent, from sets of up to two codes.
    """
    return _pairwise_rules(baskets(lines), min_support, min_confidence)


def _pairwise_rules(held: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    sets, total = _frequent_sets(held, min_support, largest=2)
    both = [(*order, n) for codes, n in sets.items() if len(codes) == 2 for order in (codes, codes[::-1])]
    rules = [(a, c, n / sets[a,], n / sets[a,] * total / sets[c,]) for a, c, n in both if n / sets[a,] >= min_confidence]
    return held.sparkSession.createDataFrame(rules, "antecedent string, consequent string, confidence double, lift double")


def best_sellers(customers: DataFrame, k: int = 10) -> list[str]:
    """The codes that most customers ``owned``, ties by code: ``k`` more than any customer has, as no one needs others."""
    most = customers.agg(F.max(F.size("owned"))).first()[0] or 0
    buyers = customers.select(F.explode("owned").alias("code")).groupBy("code").agg(F.count("*").alias("buyers"))
    return [r.code for r in buyers.orderBy(F.col("buyers").desc(), "code").limit(most + k).collect()]


def product_recommendations(
    lines: DataFrame, k: int = 10, min_support: float = 0.01, min_confidence: float = 0.1
) -> DataFrame:
    """``k`` recommended stock codes per known customer: from co-purchase rules first, then best sellers.

    A customer gets fewer only if fewer codes remain that they have not bought.  Codes from the best sellers have no
    ``score`` and no ``lift``.
    """
    customers = stored(_owned(customer_sales(lines)), "customer-codes")
    rules = pairwise_rules(lines, min_support, min_confidence).collect()
    return _one_by_one(_with_recommended(customers, rules, best_sellers(customers, k), k, "recommended"))


QUARTERS = {
    "2023-Q1": dt.date(2023, 1, 1),
    "2023-Q2": dt.date(2023, 4, 1),
    "2023-Q3": dt.date(2023, 7, 1),
    "2023-Q4": dt.date(2023, 10, 1),
}


def _codes_by_period(sales: DataFrame, key: str, starts: list[Column]) -> DataFrame:
    """Per ``key``, the set of codes on lines dated before the first of ``starts`` (``_0``), from there to the second (``_1``) and so on."""
    period = sum(((F.col("invoice_ts") >= start).cast("int") for start in starts), F.lit(0))
    sets = [F.collect_set(F.when(F.col("_period") == i, F.col("stock_code"))).alias(f"_{i}") for i in range(len(starts))]
    return sales.filter(F.col("invoice_ts") < starts[-1]).withColumn("_period", period).groupBy(key).agg(*sets)


def _codes(first: int, end: int) -> Column:
    """The different codes of the periods from ``first`` to before ``end``."""
    return F.array_distinct(F.concat(*(F.col(f"_{i}") for i in range(first, end))))


def recommendation_backtest(lines: DataFrame, quarters: dict[str, dt.date] = QUARTERS, k: int = 10) -> DataFrame:
    """Per quarter, how many of the codes that customers newly bought had been recommended to them.

    ``quarters`` maps names to first days.  Recommendations come from the sale lines dated before the quarter.  ``model_hits`` counts those of
    the model behind :func:`product_recommendations`, ``naive_hits`` those of the best sellers a customer had not bought yet.
    Customers count if they bought before the quarter and bought a code new to them in it.

    The codes of each customer and each basket are brought together once, by period, for all quarters.
    """
    spark, sales = lines.sparkSession, customer_sales(lines)
    ends = {name: (day, _three_months_after(day)) for name, day in quarters.items()}
    days = sorted({day for pair in ends.values() for day in pair})
    starts = [F.lit(day).cast("timestamp_ntz") for day in days]
    work = Workspace(spark, "backtest")
    customers = work.stored(_codes_by_period(sales, "customer_id", starts), "customers")
    held = work.stored(_codes_by_period(sales.filter(F.col("invoice_no").isNotNull()), "invoice_no", starts), "baskets")
    results = []
    for quarter, (start, end) in ends.items():
        first, last = days.index(start) + 1, days.index(end) + 1
        past = customers.select("customer_id", _codes(0, first).alias("owned"), _codes(first, last).alias("bought")).filter(F.size("owned") > 0)
        rules = _pairwise_rules(held.select(_codes(0, first).alias("items")).filter(F.size("items") > 0), 0.01, 0.1).collect()
        sellers = best_sellers(past, k)
        new = past.select("owned", F.array_except("bought", "owned").alias("new")).filter(F.size("new") > 0)
        naive = _with_recommended(new, [], sellers, k, "naive")
        model = _with_recommended(naive, rules, sellers, k, "model")
        hits = (F.size(F.array_intersect("new", F.col(name)["stock_code"])) for name in ("naive", "model"))
        sums = (F.coalesce(F.sum(n), F.lit(0)) for n in (F.size("new"), *hits))
        results.append((quarter, *model.agg(F.count("*"), *sums).first()))
    work.delete()
    return spark.createDataFrame(results, "quarter string, customers bigint, new_codes bigint, naive_hits bigint, model_hits bigint")


def _three_months_after(day: dt.date) -> dt.date:
    year, month = divmod(day.year * 12 + day.month + 2, 12)
    return dt.date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))
