"""Whitening of embeddings: projections on the leading eigenvectors of the covariance, each scaled to variance 1.

Entries are counted in steps of 1/64, so sums over any number of vectors are exact. The covariance is summed on the executors from
centred vectors. Only its square matrix and the eigenvectors, whose size depends on the dimension alone, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.eigenpairs import leading_eigenpairs
from paylake.llm.worktables import work_table

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _covariance(fit: DataFrame, centre: np.ndarray, directions: np.ndarray, count: int) -> np.ndarray:
    """Covariance of the centred and projected vectors ``x`` of ``fit``."""
    size = directions.shape[1]
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            projected = (_matrix(batch.column("x"), len(centre)) - centre) @ directions
            total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], ["i", "j", "product"])

    sums = fit.select("x").mapInArrow(products, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product")).toArrow()
    i, j, values = (sums.column(name).to_numpy() for name in ("i", "j", "product"))
    covariance = np.zeros((size, size))
    covariance[i, j] = covariance[j, i] = values / count
    return covariance


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vectors`` needs vec_id and embedding (an array of numbers); other columns are ignored. An entry c counts as x = floor(64 c) + 1,000,000.
    Each distinct x vector counts once in the fit: n of them, their covariance V, its eigenvalues e falling from component 1.
    deviation is the exact squared distance from the mean, times n squared. whitened is the projection of x, less the mean, over the
    square root of e; explained is e's share of the variance; identity_error is the largest difference between the measured
    covariance of all whitened vectors in the fit and the identity matrix.

    Vectors that are null or hold a null or non-finite entry are left out; so are vectors whose length isn't the commonest one (of
    equally common lengths the longest counts). Rows that repeat a vec_id each get their own answer. Components without variance
    are left out, so a table without two different vectors, or an empty one, gives no rows. A deviation beyond 64 bits stops the job with an error.
    """
    kept = vectors.where("embedding is not null").where(
        F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) != float("inf")))
    )
    lengths = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length = (lengths.first() or {"length": 0})["length"]
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    rows = kept.where((F.size("embedding") == length) & (F.size("embedding") > 0)).select("vec_id", steps.alias("x"))
    fit = work_table(rows.select("x").distinct(), "distinct-vectors")

    count = fit.count()
    sums = fit.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("total")).collect()
    total = np.zeros(length, dtype=np.int64)
    for row in sums:
        total[row["place"]] = row["total"]
    centre = total / max(count, 1)
    covariance = _covariance(fit, centre, np.eye(length), max(count, 1))
    values, directions = leading_eigenpairs(covariance, components)
    directions = directions / np.sqrt(values)
    error = float(np.abs(_covariance(fit, centre, directions, count) - np.eye(len(values))).max(initial=0.0))
    explained = values / np.trace(covariance) if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), length)
            repeated = pa.array(np.repeat(np.arange(len(x)), len(values)))
            number = np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))
            columns = [batch.column("vec_id").take(repeated), pa.array(number), batch.column("deviation").take(repeated), pa.array(((x - centre) @ directions).ravel()), pa.array(np.tile(explained, len(x)))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened", "explained"])

    # Exact 64-bit arithmetic; an overflow is an error, not a wrong number.
    sums = F.array(*[F.lit(int(value)) for value in total])
    apart = F.zip_with("x", sums, lambda value, own: value * F.lit(count) - own)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda sofar, one: sofar + one * one)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    answer = rows.withColumn("deviation", deviation).mapInArrow(project, f"vec_id {id_type}, component int, deviation long, whitened double, explained double")
    return answer.select("vec_id", "component", F.lit(count).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
