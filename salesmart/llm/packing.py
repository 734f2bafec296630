"""Pack documents into fixed-size training sequences: best fit under conflicts.

Documents are dealt at random into shards of bounded size, each packed by one
task.  Within a shard, pieces go from large to small into the open bin that they
fill best.  A bin carries bitmaps of the sources and duplicate clusters it
holds: at most two documents of one source and one of a cluster may share a
bin.  If the tightest bin conflicts, the search goes on to the next tighter one,
and opens a new bin only when none is compatible.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.mixing import word_count
from salesmart.llm.storage import stored

SHARD_SEQUENCES = 2_000
SHARD_ROWS = 20_000

_PLACED = "bin_id long, position int, id long, piece int, first_word long, n_words long"


class _Bins:
    """Open bins ordered by what is left in them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.left = 0  # bit r: some bin has r words left
        self.by_left: dict[int, list[int]] = defaultdict(list)
        self.once: list[int] = []  # bitmaps of sources with one document, with two, and of clusters
        self.twice: list[int] = []
        self.clusters: list[int] = []
        self.count: list[int] = []

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a piece into the tightest compatible bin; return the bin and the position in it."""
        levels = self.left >> size
        while levels:
            room = size + (levels & -levels).bit_length() - 1
            here = self.by_left[room]
            for at in range(len(here) - 1, -1, -1):
                number = here[at]
                if not (self.twice[number] & source or self.clusters[number] & cluster):
                    here[at] = here[-1]
                    here.pop()
                    if not here:
                        self.left ^= 1 << room
                    return self._fill(number, room - size, source, cluster)
            levels &= levels - 1
        for column in (self.once, self.twice, self.clusters, self.count):
            column.append(0)
        return self._fill(len(self.count) - 1, self.capacity - size, source, cluster)

    def _fill(self, number: int, room: int, source: int, cluster: int) -> tuple[int, int]:
        self.twice[number] |= self.once[number] & source
        self.once[number] |= source
        self.clusters[number] |= cluster
        self.count[number] += 1
        if room:
            self.by_left[room].append(number)
            self.left |= 1 << room
        return number, self.count[number] - 1


def _packed(capacity: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        sources = pd.factorize(shard["source"], use_na_sentinel=False)[0].tolist()
        clusters = pd.factorize(shard["cluster"])[0].tolist()
        pieces = []
        for doc, size, source, cluster in zip(shard["id"], shard["size"].tolist(), sources, clusters):
            whole, rest = divmod(size, capacity)
            bits = (1 << source, 1 << cluster)
            pieces += [(capacity, doc, k, *bits) for k in range(whole)]
            if rest:
                pieces.append((rest, doc, whole, *bits))
        pieces.sort(key=lambda p: -p[0])
        base, bins, out = int(shard["shard"].iloc[0]) << 32, _Bins(capacity), []
        for size, doc, piece, source, cluster in pieces:
            number, position = bins.place(size, source, cluster)
            out.append((base + number, position, doc, piece, piece * capacity, size))
        return pd.DataFrame(out, columns=["bin_id", "position", "id", "piece", "first_word", "n_words"])

    return run


def pack_documents(
    docs: DataFrame, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """Place every word of every document in a sequence of at most ``capacity`` words.

    Returns one row per piece: ``bin_id``, ``position`` in the bin, the id,
    ``piece`` and the words it covers (``first_word`` from 0, ``n_words``).  A
    longer document is cut into full sequences and a rest.  Documents with equal
    text (A-Z as a-z) form a duplicate cluster; rows that repeat an id count as
    copies.  A null source is one source.  Documents without words take no
    space and have no row.
    """
    sized = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(source_column).alias("source"),
        F.xxhash64(F.lower(text_column)).alias("cluster"), word_count(F.col(text_column)).alias("size"),
    ).where("size > 0")
    sized = stored(sized, "packing-sizes")
    total = sized.agg(F.sum("size"), F.count(F.lit(1))).first()
    shards = 1 + max((total[0] or 0) // (capacity * SHARD_SEQUENCES), total[1] // SHARD_ROWS)
    # Random numbers over a stored table are the same when a task runs again.
    dealt = sized.withColumn("shard", F.floor(F.rand(3) * shards))
    placed = dealt.groupBy("shard").applyInPandas(_packed(capacity), _PLACED)
    return placed.withColumnRenamed("id", id_column)
