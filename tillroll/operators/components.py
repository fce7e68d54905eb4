"""Groups of things that are linked by what they have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.storage import Workspace


def linked_groups(shares: DataFrame, item: str, common: str, output: str) -> DataFrame:
    """``item`` and ``output``, the smallest item that a chain of shared ``common`` values leads to.

    ``shares`` lists which item has which value, without nulls.  In each pass an item takes the smallest group
    found among the items it shares a value with, and then that group's own group, so the way
    to the smallest item is halved and even long chains need few passes.  Only the
    smallest group of each value travels, never pairs of items.
    """
    work = Workspace(shares.sparkSession, "linked-groups")
    pairs = work.stored(shares.select(item, common).distinct(), "shares")
    groups = pairs.groupBy(item).agg(F.min(item).alias(output))
    while True:
        least = pairs.join(groups, item).groupBy(common).agg(F.min(output).alias("_near"))
        near = pairs.join(least, common).groupBy(item).agg(F.min("_near").alias("_near"))
        lower = groups.join(near, item).select(item, F.col(output).alias("_old"), F.least(output, "_near").alias("_new"))
        jump = lower.select(F.col(item).alias("_new"), F.col("_new").alias("_next"))
        moved = work.stored(lower.join(jump, "_new").select(item, "_old", F.least("_new", "_next").alias(output)), "groups")
        groups = moved.select(item, output)
        if moved.filter(F.col("_old") != F.col(output)).isEmpty():
            return work.result(groups)
