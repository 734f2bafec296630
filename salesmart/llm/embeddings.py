"""Near-duplicate embeddings by binary codes with exact confirmation.

Every vector is rotated by one random rotation and reduced to the signs of its
coordinates, with the correction factor that makes the inner product with the
code an unbiased estimate of the true cosine.  The factor also gives the width
of the confidence interval.  Pairs whose interval reaches the threshold are
computed again in double precision; all others are settled by the estimate.

Vectors of a label are dealt into blocks, and each pair of blocks is one task's
work.  A task returns link counts and a spanning forest of what it linked, at
most one row per vector, however large a group of near copies is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import smallest_members
from salesmart.llm.storage import stored

BLOCK_ROWS = 2_000
#: Half width of the confidence interval in standard errors; a miss is rarer than one in 10,000.
CONFIDENCE = 4.0
EXACT_AT_ONCE = 50_000

_FOUND = "key long, links long, root long"


def rotation(size: int, seed: int = 17) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def binary_codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated unit vectors, and the cosine between each vector and its code."""
    turned = unit @ rotation(unit.shape[1])
    signs = np.where(turned >= 0, 1.0, -1.0)
    return signs.astype(np.float32), np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two unit matrices (double precision) with a cosine of ``threshold`` or more."""
    size = left.shape[1]
    codes, factors = binary_codes(right)
    estimate = (left @ rotation(size)).astype(np.float32) @ codes.T / (np.sqrt(size) * factors).astype(np.float32)
    error = CONFIDENCE * np.sqrt((1 - np.minimum(factors, 1) ** 2) / factors**2 / max(1, size - 1))
    rows, columns = np.nonzero(estimate >= (threshold - error).astype(np.float32) - 1e-5)
    sure = np.zeros(len(rows), bool)
    for at in range(0, len(rows), EXACT_AT_ONCE):
        part = slice(at, at + EXACT_AT_ONCE)
        sure[part] = np.einsum("ij,ij->i", left[rows[part]], right[columns[part]]) >= threshold
    return rows[sure], columns[sure]


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``count`` nodes is connected with."""
    root = np.arange(count)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def _compared(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        copies = table["copies"].to_numpy()
        second = table["second"].to_numpy(zero_copy_only=False)
        vectors = table["vector"].combine_chunks()
        unit = vectors.flatten().to_numpy().astype(np.float64).reshape(len(keys), -1)
        unit /= np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]
        within = table["i"][0].as_py() == table["j"][0].as_py()
        left, right = (np.arange(len(keys)),) * 2 if within else (np.flatnonzero(~second), np.flatnonzero(second))
        if not len(left) or not len(right):
            return _found_rows(keys[:0], copies[:0], keys[:0])
        a, b = close_pairs(unit[left], unit[right], threshold)
        a, b = left[a], right[b]
        if within:
            a, b = a[a != b], b[a != b]
        links = np.bincount(a, copies[b], len(keys)).astype(np.int64)
        if not within:
            links += np.bincount(b, copies[a], len(keys)).astype(np.int64)
        hit = np.flatnonzero(links)
        return _found_rows(keys[hit], links[hit], keys[_roots(len(keys), a, b)][hit])

    return run


def _found_rows(keys: np.ndarray, links: np.ndarray, roots: np.ndarray) -> pa.Table:
    return pa.table({"key": pa.array(keys, pa.int64()), "links": pa.array(links, pa.int64()), "root": pa.array(roots, pa.int64())})


def link_close_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", threshold: float = 0.93
) -> DataFrame:
    """Link vectors of equal label whose cosine is ``threshold`` or more.

    Returns per row the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether it is that
    one).  Rows link with nothing if their label is null or their vector is
    null, empty, zero, or holds null or non-finite components.  Vectors of
    different length never link.  Equal vectors are compared once.
    """
    vector, label = F.col(vector_column).cast("array<double>"), F.col(label_column)
    usable = label.isNotNull() & F.coalesce(
        F.exists(vector, lambda x: x != 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False)
    )
    rows = stored(
        vectors.select(
            F.col(id_column).alias("id"), F.when(usable, F.xxhash64(label, vector)).alias("key"), F.xxhash64(label).alias("label"),
            F.size(vector).alias("length"), F.when(usable, vector).alias("vector"),
        ),
        "vectors",
    )
    distinct = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.first("label").alias("label"), F.first("length").alias("length"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies")
    )
    distinct = stored(distinct, "distinct-vectors")
    blocks = distinct.groupBy("label", "length").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = distinct.join(blocks, ["label", "length"]).withColumn("block", F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks")).cast("int"))
    partner = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = partner.select(
        "label", "length", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        (F.col("block") > F.col("other")).alias("second"), "key", "copies", "vector",
    )
    found = stored(pairs.groupBy("label", "length", "i", "j").applyInArrow(_compared(threshold), _FOUND), "vector-links")

    lookup = smallest_members(rows.where("key IS NOT NULL").select("key", "id"), found.select(F.col("key").alias("u"), F.col("root").alias("v")))
    direct = found.groupBy("key").agg(F.sum("links").alias("links"))
    lookup = lookup.join(distinct.select("key", "copies"), "key").join(direct, "key", "left")
    component = F.coalesce("component_id", "id")
    return rows.select("id", "key").join(lookup, "key", "left").select(
        F.col("id").alias(id_column), (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    )
