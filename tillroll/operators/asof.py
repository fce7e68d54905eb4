"""The latest known value at each point in time, for each key.

A plain window over all of a key's history would hold a busy key in one task.
Here each day is a window of its own, and takes over what the days before end
with; those closing values are one row for each key and day.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_value(moments: DataFrame, keys: Sequence[str], time: str, value: str, output: str) -> DataFrame:
    """``moments`` with ``output``: the non-null ``value`` with the greatest ``time`` not after the row's, or null.

    ``moments`` has at most one row for each key and time, and no null keys or times.
    """
    dated = moments.withColumn("_day", F.to_date(time))
    known = F.col(value).isNotNull()
    closing = dated.groupBy(*keys, "_day").agg(F.max_by(F.when(known, F.col(value)), F.when(known, F.col(time))).alias("_closing"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = closing.select(*keys, "_day", F.last("_closing", ignorenulls=True).over(earlier).alias("_opening"))
    today = Window.partitionBy(*keys, "_day").orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.coalesce(F.last(value, ignorenulls=True).over(today), F.col("_opening"))
    return dated.join(opening, [*keys, "_day"]).withColumn(output, found).drop("_day", "_opening")
