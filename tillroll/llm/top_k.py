"""Exact nearest vectors by inner product, found by histogram selection.

Every vector is scored against a block of queries.  Score histograms, summed over
all partitions, narrow down the range that holds each query's k-th best score until
it is one value.  A last pass keeps what lies above it, and breaks ties by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries that are scored together; more are taken in further blocks.
BLOCK = 2048
BINS = 1024
_ROWS = 4096


def _matrix(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.empty((0, 0), np.int64)
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point while every partial sum is exact there."""
    if not vectors.size:
        return np.zeros((len(vectors), len(queries)), np.int64)
    most = float(np.abs(vectors).max()) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    if most < 2**53:
        return (vectors.astype(np.float64) @ queries.T.astype(np.float64)).astype(np.int64)
    return vectors @ queries.T


def _block(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``vectors`` (id, vector) for each of a block's queries."""
    known = queries.toPandas().sort_values("id")
    ids = known["id"].to_numpy(dtype=np.int64)
    wanted = np.stack(known["vector"].to_list()).astype(np.int64)
    spark = vectors.sparkSession
    width = wanted.shape[1]
    mine = vectors.where(F.size("vector") == width)
    largest = mine.agg(F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * x)"))).first()[0] or 0.0
    reach = np.ceil(np.sqrt((wanted.astype(np.float64) ** 2).sum(axis=1) * largest)).astype(np.int64) + 1
    low, high = -reach, reach + 1  # the k-th best score lies in [low, high), if there is one
    above = np.zeros(len(ids), dtype=np.int64)

    def each_part(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(a, _ROWS)
                own = np.asarray(rows.column("id"))
                scores = _scores(_matrix(rows.column("vector")), wanted)
                yield own, scores, own[:, None] != ids[None, :]

    while (high - low > 1).any():
        step = np.maximum(-(-(high - low) // BINS), 1)
        sent = spark.sparkContext.broadcast((low, high, step))

        def count(batches, sent=sent):
            low, high, step = sent.value
            total = np.zeros((len(low), BINS), dtype=np.int64)
            for _, scores, other in each_part(batches):
                inside = other & (scores >= low) & (scores < high)
                cell = np.arange(len(low)) * BINS + (scores - low) // step
                total += np.bincount(cell[inside], minlength=total.size).reshape(total.shape)
            from_top = np.cumsum(total[:, ::-1], axis=1)[:, ::-1] - total
            query, cell = np.nonzero((total > 0) & (from_top < k))  # what lies below k better ones can't matter
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(cell), pa.array(total[query, cell])], names=["query", "bin", "n"])

        found = mine.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros((len(ids), BINS), dtype=np.int64)
        total[found["query"], found["bin"]] = found["n"]
        from_top = above[:, None] + np.cumsum(total[:, ::-1], axis=1)[:, ::-1]
        enough = from_top >= k
        holds = np.where(enough.any(axis=1), BINS - 1 - enough[:, ::-1].argmax(axis=1), 0)
        short = ~enough.any(axis=1)  # fewer than k vectors: all of them count
        above = np.where(short, above, from_top[np.arange(len(ids)), holds] - total[np.arange(len(ids)), holds])
        low = low + holds * step
        high = np.where(short, low + 1, np.minimum(low + step, high))
    sent = spark.sparkContext.broadcast(low)

    def select(batches):
        least = sent.value
        for own, scores, other in each_part(batches):
            keep = other & (scores >= least)
            level = keep & (scores == least)
            order = np.argsort(own, kind="stable")
            rank = np.empty(scores.shape, dtype=np.int64)
            rank[order] = np.cumsum(level[order], axis=0)
            keep &= ~level | (rank <= k)  # of a batch's ties only the k smallest ids can be chosen
            row, query = np.nonzero(keep)
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(own[row]), pa.array(scores[row, query])], names=["query_id", "id", "score"])

    return mine.mapInArrow(select, "query_id long, id long, score long")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_column``, ``score``: the ``k`` best others for every query.

    Components are taken as floor(256 * x); the score is their inner product, and of equal
    scores the smaller id comes first.  ``is_query`` tells which rows are queries.  Rows with
    a null id or vector, or with a null or non-finite component, take no part, and vectors are only compared with
    those of their length.  Rows that repeat a query's id are not candidates for it.
    """
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks")).where(
        "id is not null and vector is not null and size(vector) > 0"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    whole = usable.select("id", F.expr("transform(vector, x -> cast(floor(256 * x) as bigint))").alias("vector"), "asks")
    asked = whole.where("asks").select("id", "vector")
    parts = None
    for size, n in sorted((r.size, r.n) for r in asked.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).collect()):
        blocks = -(-n // BLOCK)
        for b in range(blocks):
            mine = asked.where((F.size("vector") == size) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == b)).dropDuplicates(["id"])
            if mine.isEmpty():
                continue
            found = _block(whole.select("id", "vector"), mine, k)
            parts = found if parts is None else parts.unionByName(found)
    if parts is None:
        parts = vectors.sparkSession.createDataFrame([], "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return parts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_report(spark, folder: str) -> DataFrame:
    """The five best matches of every fiftieth stored embedding."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
