"""Whiten embeddings: project them on the main directions of their spread and scale each to variance one.

The covariance comes from sums over all partitions.  It is small (one number for each pair of
dimensions), and is taken apart by spectral divide and conquer: the orthogonal polar factor of the
shifted matrix tells which directions lie above the shift, the space is split there, and both parts
are split again until each is a single direction.  The directions are broadcast to all rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.storage import Workspace

COMPONENTS = 16
#: Entries are compared and summed as whole numbers, floor(SCALE * entry) + SHIFT.
SCALE = 64
SHIFT = 1_000_000
_LARGEST = 2.0**40
_NUMBERS = 1 << 20


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by dynamically weighted Halley steps on QR factors.

    Its eigenvalues are the signs of those of ``matrix``.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    low = np.finfo(float).eps  # below the smallest singular value that counts
    while low < 1 - 1e-15:
        spread = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + spread) + np.sqrt(8 - 4 * spread + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + spread))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.concatenate([np.sqrt(c) * factor, np.eye(size)]))[0]
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        factor = (factor + factor.T) / 2
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
    return factor


def _split(block: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns (as many as told) span the directions above a shift.

    The shift is the mean eigenvalue, so both parts have directions; if an eigenvalue lies just there,
    a shift beside it parts them better.
    """
    size = len(block)
    centre = np.trace(block) / size
    width = np.linalg.norm(block - centre * np.eye(size)) / np.sqrt(size)
    start = np.random.default_rng(0).standard_normal((size, size))
    best = None
    for aside in (0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1):
        projector = (polar_factor(block - (centre + aside * width) * np.eye(size)) + np.eye(size)) / 2
        above = round(float(np.trace(projector)))
        if not 0 < above < size:
            continue
        span = np.linalg.qr(projector @ start[:, :above])[0]
        basis = np.linalg.qr(projector @ span, mode="complete")[0]
        left = np.linalg.norm(basis[:, above:].T @ block @ basis[:, :above])
        if best is None or left < best[0]:
            best = left, basis, above
        if left < 1e-13 * np.linalg.norm(block):
            break
    return best[1], best[2]


def principal_directions(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    covariance = (covariance + covariance.T) / 2
    least = 1e-15 * np.linalg.norm(covariance)
    open_parts, found = [np.eye(len(covariance))], []
    while open_parts:
        basis = open_parts.pop()
        block = basis.T @ covariance @ basis
        block = (block + block.T) / 2
        size = len(block)
        if size == 1 or np.linalg.norm(block - np.trace(block) / size * np.eye(size)) <= least * size:
            found.append(basis)
            continue
        turned, above = _split(block)
        open_parts += [basis @ turned[:, :above], basis @ turned[:, above:]]
    vectors = np.concatenate(found, axis=1) if found else np.eye(0)
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


class Centre(NamedTuple):
    """Number of different vectors and the sum of each dimension."""

    n: int
    sums: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        whole = self.sums // self.n
        return (vectors - whole) - (self.sums - whole * self.n) / self.n


def _matrices(batches, *columns: str):
    """Batches with their vectors as a matrix, a bounded number of rows at once."""
    for batch in batches:
        if batch.num_rows:
            width = max(len(batch.column("x")[0]), 1)
            for a in range(0, batch.num_rows, max(_NUMBERS // width, 1)):
                rows = batch.slice(a, max(_NUMBERS // width, 1))
                yield np.asarray(rows.column("x").flatten()).reshape(rows.num_rows, -1), *(rows.column(c) for c in columns)


def _centre(vectors: DataFrame, width: int) -> Centre:
    def add(batches):
        n, sums = 0, np.zeros(width, dtype=np.int64)
        for (x,) in _matrices(batches):
            n, sums = n + len(x), sums + x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(sums), pa.array(np.full(width, n))], names=["place", "total", "n"])

    found = vectors.mapInArrow(add, "place long, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    rows = found.orderBy("place").toPandas()
    return Centre(int(rows["n"].iloc[0]), rows["total"].to_numpy(dtype=np.int64))


def _covariance(vectors: DataFrame, centre: Centre, directions: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' projections on ``directions`` (columns)."""
    shared = vectors.sparkSession.sparkContext.broadcast((centre, directions))
    size = directions.shape[1]

    def add(batches):
        centre, directions = shared.value
        sums = np.zeros((size, size))
        for (x,) in _matrices(batches):
            projected = centre.centred(x) @ directions
            sums += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(sums.ravel())], names=["place", "total"])

    found = vectors.mapInArrow(add, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    return found.orderBy("place").toPandas()["total"].to_numpy().reshape(size, size) / centre.n


OUTPUT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector's place along the ``components`` main directions, one row for each.

    Entries count as floor(64 * entry) + 1000000.  Mean and covariance take each different vector once;
    ``n`` is their number, ``deviation`` the sum over dimensions of (n * entry - sum)^2 (null if a long
    can't hold it), ``explained`` the direction's share of all variance, and ``identity_error`` how far the covariance
    of the whitened vectors is from the identity at most, measured on them.

    Vectors that are null or empty or hold null, non-finite or huge (2^40) entries give no rows, nor do those
    whose length is not the most common one.  Repeated rows are each returned.  Directions
    without any variance are left out, so a single vector, or equal ones, give none.
    """
    kind = rows.schema[id_column].dataType.simpleString()
    usable = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(
        f"size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < {_LARGEST})"
    )
    whole = usable.select("id", F.expr(f"transform(vector, x -> floor({SCALE} * x) + {SHIFT}L)").alias("x"))
    spark = rows.sparkSession
    lengths = whole.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("width")).first()
    schema = f"id {kind}, {OUTPUT}"
    if most is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_column)
    whole = whole.where(F.size("x") == most.width)
    work = Workspace(spark, "whitening")
    different = work.stored(whole.select("x").distinct(), "different")
    centre = _centre(different, most.width)
    covariance = _covariance(different, centre, np.eye(most.width))
    values, vectors = principal_directions(covariance)
    kept = int((values[:components] > 1e-13 * np.trace(covariance)).sum())
    scaled = vectors[:, :kept] / np.sqrt(values[:kept])
    error = float(np.abs(_covariance(different, centre, scaled) - np.eye(kept)).max()) if kept else 0.0
    shared = spark.sparkContext.broadcast((centre, scaled, values[:kept] / np.trace(covariance), error))

    def project(batches):
        centre, scaled, explained, error = shared.value
        for x, ids in _matrices(batches, "id"):
            apart = centre.n * x - centre.sums
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            n, k = len(x), len(explained)
            row = pa.array(np.repeat(np.arange(n), k))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(row),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)),
                    pa.array(np.full(n * k, centre.n)),
                    deviation.take(row),
                    pa.array((centre.centred(x) @ scaled).ravel()),
                    pa.array(np.tile(explained, n)),
                    pa.array(np.full(n * k, error)),
                ],
                names=[f.split()[0] for f in schema.split(", ")],
            )

    return work.result(whole.mapInArrow(project, schema).withColumnRenamed("id", id_column))


def whitening_report(spark, folder: str) -> DataFrame:
    """The stored embeddings along their sixteen main directions."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
