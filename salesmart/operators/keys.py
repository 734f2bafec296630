"""Dense surrogate keys that follow the sort order of natural keys.

Keys are numbered 1..n in ascending order of the natural key (string order is
code-point order, which is Spark's byte order for UTF-8), then formatted with a
prefix and zero padding.  A new member renumbers the members after it, so the
fact and its dimensions must always be published together.

The keys are split into ordered buckets by boundaries drawn from a bounded
sample; each bucket is numbered by its own window (in parallel) and shifted by
the number of keys in all earlier buckets.  Bucket ids are a pure function of the
key, so re-running any task gives the same numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

KEYS_PER_BUCKET = 500_000
SAMPLES_PER_BUCKET = 20


def _bucket_of(key: Column, bounds: list[tuple]) -> Column:
    """Index of the first bound >= key (0..len(bounds)), by binary search as nested CASE."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        bound = F.struct(*[F.lit(v) for v in bounds[mid]])
        return F.when(key <= bound, build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def _numbered_in_buckets(distinct: DataFrame, keys: list[str], n: int, seed: int) -> DataFrame:
    buckets = max(2, math.ceil(n / KEYS_PER_BUCKET))
    fraction = min(1.0, buckets * SAMPLES_PER_BUCKET / max(n, 1))
    sample = sorted(
        tuple(r) for r in distinct.sample(fraction=fraction, seed=seed).select(*keys).collect()
    )
    step = max(1, len(sample) // buckets)
    bounds = sorted(set(sample[step - 1 :: step]))
    key = F.struct(*[F.col(k) for k in keys])
    bucketed = distinct.withColumn("_bucket", _bucket_of(key, bounds))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: a bounded table, numbered in one task and broadcast.
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
    return (
        bucketed.withColumn("_local", local)
        .join(F.broadcast(offsets), "_bucket")
        .select(*keys, (F.col("_offset") + F.col("_local")).alias("_n"))
    )


def dense_keys(
    df: DataFrame,
    keys: list[str],
    key_name: str,
    pattern: str,
    seed: int = 7,
    taken: int = 0,
) -> tuple[DataFrame, int]:
    """Number the distinct ``keys`` of ``df`` in ascending order from ``taken`` + 1; return (dimension, row count).

    ``pattern`` formats the number, e.g. ``'STR_%03d'``.  The row count comes
    from the size check and lets callers decide whether to broadcast the result.
    """
    # Counted, sampled and numbered: written once, so that ``df`` is computed once.
    distinct = reliable_checkpoint(df.select(*keys).distinct())
    n = distinct.count()
    numbered = _numbered_in_buckets(distinct, keys, n, seed)
    dim = numbered.select(F.format_string(pattern, F.col("_n") + taken).alias(key_name), *keys)
    return dim, n
