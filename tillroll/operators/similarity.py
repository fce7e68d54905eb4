"""Stock codes bought by similar sets of customers.

The similarity of two codes is the cosine of their customer sets: customers in
common over the root of the product of both set sizes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.baskets import customer_items
from tillroll.operators.ranking import materialize, with_global_row_number

# Tasks get these functions with the job, so executors do not need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Up to so many codes, a task counts pairs in a table of all possible ones.
TABLE_CODES = 4096
PAIRS_AT_ONCE = 8_000_000
LISTED_AT_ONCE = 1_000_000

PAIR = ["code_a", "code_b"]


def _pairs_held(lists: pa.ListArray, part: np.ndarray, parts: np.ndarray, codes: int) -> Iterator[np.ndarray]:
    """All pairs a < b of each ascending list as a * codes + b; of a list in ``parts``, those whose a belongs to ``part``."""
    held, sizes = np.asarray(lists.flatten()).astype(np.int64), np.asarray(lists.value_lengths())
    owner = np.repeat(np.arange(len(sizes)), sizes)
    later = np.cumsum(sizes)[owner] - np.arange(len(held)) - 1  # codes that follow in the same list
    first = np.flatnonzero((later > 0) & (later % parts[owner] == part[owner]))
    first = first[np.argsort(-later[first], kind="stable")]
    reach = np.cumsum(np.bincount(later[first])[::-1])[::-1] if len(first) else np.zeros(1, int)
    for step in range(1, len(reach)):
        at = first[: reach[step]]
        yield held[at] * codes + held[at + step]


def _counted(pairs: Iterator[np.ndarray], codes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different pairs and how often each came: once each if all possible pairs fit into a table, else now and then again."""
    table = np.zeros(codes * codes, np.int64) if codes <= TABLE_CODES else None
    waiting, n = [], 0
    for more in chain(pairs, [None]):
        if more is not None:
            waiting.append(more)
            n += len(more)
        if n and (more is None or n >= PAIRS_AT_ONCE):
            if table is None:
                yield np.unique(np.concatenate(waiting), return_counts=True)
            else:
                table += np.bincount(np.concatenate(waiting), minlength=len(table))
            waiting, n = [], 0
    if table is not None:
        found = np.flatnonzero(table)
        yield found, table[found]


def pair_counts(items: DataFrame, codes: DataFrame, group: str, wide: int = 500) -> DataFrame:
    """How many groups hold each pair of ``codes``: code_a, code_b (the larger code), n.

    ``items`` has each stock code of a ``group`` once.  Tasks count the pairs of whole groups, so that
    only their sums are moved.  A group of more than ``wide`` codes is dealt over several tasks.
    """
    numbers = materialize(with_global_row_number(codes.select("stock_code"), [("stock_code", True)], output="number"))
    total = numbers.count() + 1
    parts = F.ceil(F.size("held") / wide).cast("int")
    held = (
        items.join(numbers, "stock_code")
        .groupBy(group)
        .agg(F.sort_array(F.collect_list("number")).alias("held"))
        .filter(F.size("held") > 1)
        .select(group, "held", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
        .repartition(group, "part")
        .select("held", "part", "parts")
    )

    def count(batches):
        def pairs():
            for batch in batches:
                step = 1 + LISTED_AT_ONCE * batch.num_rows // (1 + len(batch.column(0).flatten()))
                for i in range(0, batch.num_rows, step):
                    lists, part, parts = batch.slice(i, step).columns
                    yield from _pairs_held(lists, np.asarray(part), np.asarray(parts), total)

        for found, n in _counted(pairs(), total):
            yield pa.RecordBatch.from_arrays([pa.array(found // total), pa.array(found % total), pa.array(n)], names=["a", "b", "n"])

    counts = held.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return counts.join(numbers.toDF("code_a", "a"), "a").join(numbers.toDF("code_b", "b"), "b").select("code_a", "code_b", "n")


def _best(common: DataFrame, buyers: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar codes of each code by the given counts, ties to the smaller code."""
    size_a = buyers.select(F.col("stock_code").alias("code_a"), F.col("buyers").alias("_a"))
    size_b = buyers.select(F.col("stock_code").alias("code_b"), F.col("buyers").alias("_b"))
    scored = common.join(size_a, "code_a").join(size_b, "code_b").withColumn(
        "similarity", F.col("common") / F.sqrt((F.col("_a") * F.col("_b")).cast("double"))
    )
    directions = F.array(*(F.struct(F.col(x).alias("stock_code"), F.col(y).alias("similar_code")) for x, y in (PAIR, PAIR[::-1])))
    rows = scored.select(F.explode(directions).alias("_pair"), "similarity").select("_pair.*", "similarity")
    order = Window.partitionBy("stock_code").orderBy(F.col("similarity").desc(), "similar_code")
    return rows.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)


def similar_products(lines: DataFrame, k: int = 5, wide: int = 500) -> DataFrame:
    """Up to ``k`` codes for each stock code whose sets of known buyers are most similar.

    Exact at every value of ``wide``, the number of codes from which on a customer is dealt over several tasks.
    Codes that share no customer with any other have no rows.
    """
    items = materialize(customer_items(lines))
    buyers = materialize(items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers")))
    common = pair_counts(items, buyers, "customer_id", wide).withColumnRenamed("n", "common")
    return _best(common, buyers, k).select("stock_code", "position", "similar_code", "similarity")
