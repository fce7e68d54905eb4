"""Global ordering without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.
Here the rows are range-partitioned on the full sort key
(``repartitionByRange``, which samples the key and binary-searches its cut
points inside the JVM) and each row keeps its partition number as a bucket.
That bucketed copy is checkpointed, so the assignment is fixed: it is the
same when the frame is read twice in one plan, on re-execution and after an
executor loss.  Per-bucket counts (one row per bucket, a proven small size)
become offsets, and a window partitioned by bucket numbers the rows inside.

The sort key must be unique (for example measure plus an id), so one very
common measure value is still spread over many buckets.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import runtime

SortKey = tuple[str, bool]  # (column name, ascending)


def _default_buckets(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there.

    The inputs ordered here are aggregates (one row per customer, value or
    code); storing them once is far cheaper than recomputing them from the
    lines for every pass.
    """
    runtime.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _order_columns(order: Sequence[SortKey]) -> list[Column]:
    return [F.col(n).asc_nulls_last() if asc else F.col(n).desc_nulls_last() for n, asc in order]


def bucketed(df: DataFrame, order: Sequence[SortKey], buckets: int | None = None, column: str = "_bucket") -> DataFrame:
    """Stored copy of ``df`` with a bucket number increasing along ``order``."""
    n = buckets or _default_buckets(df)
    ranged = df.repartitionByRange(n, *_order_columns(order)).withColumn(column, F.spark_partition_id())
    return materialize(ranged)


def with_global_row_number(
    df: DataFrame,
    order: Sequence[SortKey],
    *,
    output: str = "row_number",
    running_sum: str | None = None,
    running_output: str = "running_total",
    total_output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in a total order.

    ``order`` must make rows unique (add an id as the last key).  With
    ``running_sum`` also add the cumulative sum of that column in the same
    order; with ``total_output`` also add the grand total of ``running_sum``
    (or the row count when there is no ``running_sum``).
    """
    b = "_bucket"
    d = bucketed(df, order, buckets, b)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if running_sum:
        aggs.append(F.sum(running_sum).alias("_s"))
    stats = d.groupBy(b).agg(*aggs)
    before = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offs = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_row_offset")]
    if running_sum:
        offs.append(F.sum("_s").over(before).alias("_sum_offset"))
    if total_output:
        everything = Window.partitionBy(F.lit(0))
        offs.append(F.sum("_s" if running_sum else "_n").over(everything).alias(total_output))
    # One row per bucket: its size is bounded by the bucket count.
    offsets = stats.select(b, *offs)
    d = d.join(F.broadcast(offsets), b)
    local = Window.partitionBy(b).orderBy(*_order_columns(order))
    d = d.withColumn(output, (F.col("_row_offset") + F.row_number().over(local)).cast("bigint"))
    if running_sum:
        cum = F.sum(running_sum).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        d = d.withColumn(
            running_output,
            F.when(F.col("_sum_offset").isNull(), cum).otherwise(F.col("_sum_offset") + cum),
        )
    return d.drop(b, "_row_offset", "_sum_offset")


def with_neighbour(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], output: str, *, following: bool = False
) -> DataFrame:
    """Add a struct of ``columns`` of the row before (or after) each row, in ascending order of ``keys``.

    ``keys`` must be unique and not null; the first (last) row gets null.  Unlike a
    window over one key, a key with very many rows is split over buckets: each
    bucket also gets the row that lies just beyond it.
    """
    b = "_bucket"
    shift, edge_of = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    d = bucketed(df, [(k, True) for k in keys], column=b)
    edges = d.groupBy(b).agg(edge_of(F.struct(*columns), F.struct(*keys)).alias("_edge"))
    # One row per bucket: its size is bounded by the bucket count.
    beyond = edges.select(b, shift("_edge").over(Window.orderBy(b)).alias("_beyond"))
    near = shift(F.struct(*columns)).over(Window.partitionBy(b).orderBy(*keys))
    return d.join(F.broadcast(beyond), b).withColumn(output, F.coalesce(near, "_beyond")).drop(b, "_beyond")


def with_global_rank(
    df: DataFrame,
    measure: str,
    tiebreak: Sequence[str],
    *,
    ascending: bool = False,
    rank_output: str = "rank",
    row_number_output: str = "row_number",
    buckets: int | None = None,
) -> DataFrame:
    """Competition rank and unique row number over one measure.

    ``rank`` = 1 + number of rows strictly before in measure order (ties
    share a rank and leave a gap); ``row_number`` breaks ties by ``tiebreak``
    ascending.  The rank of a value is the smallest row number holding it,
    found by a grouped ``min`` (partial aggregation keeps hot values cheap)
    and joined back on the measure.
    """
    order = [(measure, ascending)] + [(t, True) for t in tiebreak]
    numbered = with_global_row_number(df, order, output=row_number_output, buckets=buckets)
    firsts = numbered.groupBy(F.col(measure).alias("_rank_value")).agg(
        F.min(row_number_output).alias(rank_output)
    )
    return numbered.join(firsts, F.col(measure).eqNullSafe(F.col("_rank_value"))).drop("_rank_value")


def ntile_of(position: str | Column, total: str | Column, groups: int) -> Column:
    """SQL NTILE: group 1..groups of a 1-based position among ``total`` rows.

    Groups are consecutive, sizes differ by at most one and larger groups
    come first.
    """
    p = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    q = F.call_function("div", n, F.lit(groups))
    r = n - q * groups
    big = r * (q + 1)
    first = F.call_function("div", p - 1, q + 1) + 1
    rest = r + F.call_function("div", p - big - 1, F.greatest(q, F.lit(1))) + 1
    return F.when(p <= big, first).otherwise(rest).cast("int")


