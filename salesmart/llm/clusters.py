"""Clusters of vectors around centroids, in whole numbers and therefore exactly repeatable.

Components are scaled to whole numbers.  A batch of vectors has few different
values, so each round tabulates the squared difference of every occurring value
to every centroid, per dimension; a distance is then a sum of looked-up entries.
Tasks return only sums per centroid, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.storage import stored

#: Whole numbers are held within this magnitude, so that squared distances of up to 128 components fit 64 bits.
LARGEST = 1 << 27
#: Vectors looked up together.
ROWS_AT_ONCE = 8192


def whole_vector(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down and held within ``LARGEST``."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))


def usable(vector: Column, dimensions: int) -> Column:
    """True for a vector of ``dimensions`` components, none null, NaN or infinite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & ~bad, F.lit(False))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector and its squared distance; ties go to the smaller number."""
    values, places = np.unique(vectors, return_inverse=True)
    places = places.reshape(vectors.shape)
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for dimension in range(vectors.shape[1]):
        table = (values[:, None].astype(np.int64) - centroids[None, :, dimension]) ** 2
        total += table[places[:, dimension]]
    best = total.argmin(axis=1)
    return best, total[np.arange(len(vectors)), best]


def _batches(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(first, ROWS_AT_ONCE)
            yield part, part.column(part.num_columns - 1).flatten().to_numpy().reshape(-1, dimensions)


def _sums(centroids: np.ndarray):
    """Per task: how many vectors each centroid has, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, vectors in _batches(batches, centroids.shape[1]):
            best, _ = nearest(vectors, centroids)
            counts += np.bincount(best, minlength=len(centroids))
            np.add.at(sums, best, vectors)
        some = np.flatnonzero(counts)
        if len(some):
            yield pa.RecordBatch.from_pydict({"cluster": some.astype(np.int32), "n": counts[some], "sums": sums[some].tolist()})

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _batches(batches, centroids.shape[1]):
            best, distance = nearest(vectors, centroids)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(best.astype(np.int32)), pa.array(distance)], names=["row", "cluster", "distance"])

    return run


def cluster_vectors(
    rows: DataFrame, start_order: Column, vector_column: str = "embedding", dimensions: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3
) -> tuple[DataFrame, list[list[int]]]:
    """Assign every usable vector to a centroid; return (rows, centroids).

    The first centroids are the ``clusters`` vectors smallest by ``start_order``
    (null last, ties by the vector itself), or all where there are fewer.  Each of ``rounds`` rounds
    assigns every vector to the nearest centroid and moves each centroid to the
    mean of its vectors, rounded down; one without vectors stays.  Then all are
    assigned once more.  The result has the other columns of the input, ``cluster`` (the
    centroid's place in the list) and ``distance`` (squared, in whole numbers);
    such columns of the input are replaced.  Vectors that are not :func:`usable`
    are left out; repeated rows count each time.  At most ``clusters`` vectors
    and as many sums reach the driver.
    """
    kept = F.struct(*[F.col(f"`{name}`") for name in rows.columns if name not in (vector_column, "cluster", "distance")])
    vector = F.col(vector_column)
    whole = rows.where(usable(vector, dimensions)).select(kept.alias("row"), start_order.alias("start"), whole_vector(vector, scale).alias("vector"))
    whole = stored(whole, "whole-vectors")
    first = whole.orderBy(F.col("start").asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return whole.select("row.*", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        parts = whole.select("vector").mapInArrow(_sums(centroids), "cluster int, n long, sums array<long>")
        sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(dimensions)])
        for moved in parts.groupBy("cluster").agg(F.sum("n").alias("n"), sums.alias("sums")).collect():
            centroids[moved["cluster"]] = np.array(moved["sums"]) // moved["n"]
    placed = whole.select("row", "vector").mapInArrow(_assigned(centroids), StructType([whole.schema["row"]]).add("cluster", "integer").add("distance", "long"))
    return placed.select("row.*", "cluster", "distance"), centroids.tolist()
