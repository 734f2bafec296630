"""Exact Jaccard self-join of texts on word shingles, grouped into linked classes.

Candidates come from token-combination prefixes.  The shingles of a text are
ordered from rare to frequent.  Two texts that are similar enough must share a
shingle near the front of that order, so only the front is indexed:

* a rare shingle is indexed alone, within the first ``n - overlap + k`` places.
  Similar texts share ``k`` of these, so a text that meets others in fewer keys
  has no partner; ``k`` grows with the text, by one per 20 shingles;
* a frequent shingle is indexed only together with the next one.  If fewer than
  ``k`` rare shingles are shared, the shared frequent ones outnumber the unshared
  so far that two of them must be neighbours in both texts, within a prefix
  extended by another ``spread + 2`` places.

Frequencies come from a table of hashed counters of fixed size over the whole
corpus.  They only decide the order, so an overestimate costs work, not links.

Every candidate is verified on the full shingle sets.  Large groups of near
copies are first tied together through a few central texts each, and texts
already known to be connected are not compared again; what remains between
different classes is compared pair by pair.  No link that joins two classes is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components, smallest_members
from salesmart.llm.storage import stored
from salesmart.llm.words import mix, shingle_sets

COUNTER_BITS = 20
BLOCK = 1 << 12
FILTER_BITS = 23
PARITY_BITS = 512
#: Turns in which sets are compared with central ones, and central sets that a group of copies has in each.
STAR_TURNS, CENTRES = 2, 16
#: Shingles per shared key that is asked for beyond the first.
KEY_STEP = 20
#: Keys before each one in which two texts are looked up for an earlier meeting.
KEYS_BEFORE = 16

_PROFILE = "id long, n int, set_id long, block int, counts binary"
_INDEX = "token long, set_id long, n int"
_SETS = "set_id long, shingles array<long>, parity array<long>"


def _set_id(shingles: np.ndarray) -> int:
    """Identity of a set: equal sets have equal ids."""
    return int(mix(mix(shingles + np.uint64(len(shingles))).sum(keepdims=True)).view(np.int64)[0])


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << COUNTER_BITS) - 1)).astype(np.int64)


def _profile(width: int):
    """Per text its id, set size and set id; per task one counter table, cut into blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            sizes, ids = [], []
            for shingles in shingle_sets(batch.column(1), width):
                np.add.at(counts, _slots(shingles), 1)
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int32()), pa.array(ids, pa.int64()),
                    pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()),
                ],
                names=["id", "n", "set_id", "block", "counts"],
            )
        yield _counter_rows(counts)

    return run


def _counter_rows(counts: np.ndarray) -> pa.RecordBatch:
    blocks = np.minimum(counts, 2**32 - 1).astype(np.uint32).reshape(-1, BLOCK)
    used = np.flatnonzero(blocks.any(axis=1))
    none = len(used)
    return pa.RecordBatch.from_arrays(
        [
            pa.nulls(none, pa.int64()), pa.nulls(none, pa.int32()), pa.nulls(none, pa.int64()),
            pa.array(used, pa.int32()), pa.array([blocks[b].tobytes() for b in used], pa.binary()),
        ],
        names=["id", "n", "set_id", "block", "counts"],
    )


def _add_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counter blocks that reach this task; memory stays at one counter table."""
    total = np.zeros(1 << COUNTER_BITS, np.int64).reshape(-1, BLOCK)
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
            total[block] += np.frombuffer(counts, np.uint32)
    yield _counter_rows(total.reshape(-1))


def _index_keys(shingles: np.ndarray, counts: np.ndarray, frequent: int, percent: int) -> np.ndarray:
    """Index keys of one set: rare shingles of the prefix (even), and neighbours among frequent ones (odd)."""
    n = len(shingles)
    unshared = n - -(-percent * n // 100)
    spread = (100 - percent) * n // percent
    seen = np.minimum(counts[_slots(shingles)], 65535).astype(np.uint16)
    prefix = unshared + 1 + n // KEY_STEP
    order = np.argsort(seen, kind="stable")[: prefix + spread + 2]
    ordered, common = shingles[order], seen[order] > frequent
    rare = ordered[:prefix][~common[:prefix]]
    pairs = ordered[common]
    one = np.uint64(1)
    return np.concatenate([rare & ~one, mix(pairs[:-1] + mix(pairs[1:])) | one])


def _index(width: int, percent: int, frequent_over: int, counters):
    """Index rows of every distinct set, once per task however many copies the task reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.frombuffer(counters.value, np.uint32)
        frequent = min(65534, int(counts.mean()) + frequent_over)
        done: set[int] = set()
        for batch in batches:
            keys, ids, sizes = [], [], []
            for shingles in shingle_sets(batch.column(0), width):
                if len(shingles) < 2 or (set_id := _set_id(shingles)) in done:
                    continue  # a set of one shingle is similar to equal sets only
                done.add(set_id)
                keys.append(_index_keys(shingles, counts, frequent, percent))
                ids.append(set_id)
                sizes.append(len(shingles))
            if keys:
                rows = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(keys).view(np.int64)),
                        pa.array(np.repeat(np.array(ids, np.int64), rows)),
                        pa.array(np.repeat(np.array(sizes, np.int32), rows)),
                    ],
                    names=["token", "set_id", "n"],
                )

    return run


def _wanted_sets(width: int, wanted):
    """Full sets that may be candidates, with the parity of their shingles in 512 hash cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted.value, np.uint8)
        done: set[int] = set()
        for batch in batches:
            ids, sets, parities = [], [], []
            for shingles in shingle_sets(batch.column(0), width):
                if len(shingles) < 2:
                    continue
                set_id = _set_id(shingles)
                place = set_id & ((1 << FILTER_BITS) - 1)
                if set_id in done or not bits[place >> 3] >> (place & 7) & 1:
                    continue
                done.add(set_id)
                cells = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS)
                ids.append(set_id)
                sets.append(shingles.view(np.int64))
                parities.append(np.packbits((cells & 1).astype(np.uint8)).view(np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64())), pa.array(parities, pa.list_(pa.int64()))],
                    names=["set_id", "shingles", "parity"],
                )

    return run


def _filter_bits(candidates: DataFrame) -> bytes:
    """One bit per hashed candidate id: 1 MB at every size; false hits only cost a row."""
    place = F.col("set_id").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = (
        candidates.select(F.shiftright(place, 15).alias("block"), place.bitwiseAND(32767).alias("bit"))
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    )
    bits = bytearray(1 << (FILTER_BITS - 3))
    for row in rows:
        bits[row["block"] * 4096 : (row["block"] + 1) * 4096] = row["bits"]
    return bytes(bits)


def _shared_keys(index: DataFrame) -> DataFrame:
    """Index rows of the keys that two sets or more share.

    Few texts hold a rare shingle, so one task can look through a key's rows.  A
    key of frequent shingles may stand in a third of all texts: it is dealt out
    by set, and its smallest and largest set are found by an aggregate.
    """
    frequent = F.col("token").bitwiseAND(1) == 1
    met = Window.partitionBy("token", F.when(frequent, F.col("set_id")))
    rows = index.withColumn("lo", F.min("set_id").over(met)).withColumn("hi", F.max("set_id").over(met))
    rows = stored(rows.where(frequent | (F.col("lo") != F.col("hi"))).select("token", "set_id", "n").distinct(), "shingle-index")
    shared = rows.where(frequent).groupBy("token").agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi")).where("lo <> hi")
    return rows.where(~frequent).union(rows.where(frequent).join(shared.select("token"), "token", "left_semi"))


def _with_partners(index: DataFrame, percent: int) -> DataFrame:
    """Drop the sets that meet others in too few keys to be similar to any."""
    n, odd = F.first("n"), F.max(F.col("token").bitwiseAND(1))
    met = index.groupBy("set_id").agg(F.count(F.lit(1)).alias("keys"), n.alias("n"), odd.alias("odd"))
    possible = met.where((F.col("odd") == 1) | (F.col("keys") > F.floor(F.floor(F.col("n") * percent / 100) / KEY_STEP)))
    return index.join(possible.select("set_id"), "set_id", "left_semi")


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return (a * percent <= b * 100) & (b * percent <= a * 100)


def _unshared(a: str, b: str) -> Column:
    """Least number of unshared shingles: each cell of different parity holds one."""
    return reduce(Column.__add__, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PARITY_BITS // 64)])


def _parity_fits(a: str, b: str, n: Column, m: Column, percent: int) -> Column:
    """Whether two sets can be similar."""
    return _unshared(a, b) * (100 + percent) <= (n + m) * (100 - percent)


def _closest(pairs: DataFrame, parities: DataFrame, percent: int, turn: int) -> DataFrame:
    """Of the plausible pairs keep the closest: one per text at first, then one per two classes.

    So each turn moves a full set about once, however many central ones it met.
    """
    both = pairs.join(parities.toDF("u", "nu", "pu"), "u").join(parities.toDF("v", "nv", "pv"), "v")
    plausible = both.where(_parity_fits("pu", "pv", F.col("nu"), F.col("nv"), percent))
    group = [F.least("cu", "cv").alias("a"), F.greatest("cu", "cv").alias("b")] if turn else ["u"]
    closest = F.min(F.struct(_unshared("pu", "pv").alias("unshared"), F.col("u").alias("x"), F.col("v").alias("y"))).alias("best")
    return plausible.groupBy(*group).agg(closest).select(F.least("best.x", "best.y").alias("u"), F.greatest("best.x", "best.y").alias("v")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs (u, v) whose full sets are similar; only sets in pairs are moved."""
    pairs = stored(pairs, "shingle-pairs")
    first, second = sets.select(F.col("set_id").alias("u"), F.col("shingles").alias("su")), sets.select(F.col("set_id").alias("v"), F.col("shingles").alias("sv"))
    full = pairs.join(first, "u").join(second.join(stored(pairs.select("v").distinct(), "shingle-pairs"), "v", "left_semi"), "v")
    both = F.size(F.array_intersect("su", "sv"))
    return full.where(both * 100 >= (F.size("su") + F.size("sv") - both) * percent).select("u", "v")


def _still_mixed(index: DataFrame, classes: DataFrame, alike: int) -> DataFrame:
    """Index rows of the keys that still meet different classes, with the new classes.

    Texts with a common passage meet in hundreds of keys.  Keys that exactly the
    same sets share say the same, so only ``alike`` of them or fewer are kept.
    """
    known = index.drop("class").join(classes.toDF("set_id", "component"), "set_id", "left").select(
        "token", "set_id", "n", F.coalesce("component", "set_id").alias("class")
    )
    # Two exclusive sums of hashes, 128 bits together, stand for the sets that share a key.
    members = [F.bit_xor(F.xxhash64("set_id", F.lit(i))).alias(f"members{i}") for i in range(2)]
    mixed = known.groupBy("token").agg(F.min("class").alias("lo"), F.max("class").alias("hi"), *members).where("lo <> hi")
    mixed = mixed.groupBy("members0", "members1", F.pmod(F.shiftright("token", 1), F.lit(alike))).agg(F.min("token").alias("token"))
    return stored(known.join(mixed.select("token"), "token", "left_semi"), "shingle-index")


def _star_pairs(rows: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each set with the central sets of its keys.

    Keys that a group of near copies shares agree on a few centres, however many
    keys and copies there are.
    """
    luck = F.xxhash64("set_id", F.lit(turn), F.pmod(F.shiftright("token", 1), F.lit(CENTRES)))
    order = F.struct(luck.alias("h"), F.col("set_id").alias("v"), F.col("n").alias("m"), F.col("class").alias("c"))
    centres = rows.groupBy("token").agg(F.min(order).alias("centre")).select("token", "centre.v", "centre.m", "centre.c")
    met = rows.join(centres, "token").where((F.col("class") != F.col("c")) & _sizes_fit(F.col("n"), F.col("m"), percent))
    return met.select(F.col("set_id").alias("u"), "v", F.col("class").alias("cu"), F.col("c").alias("cv")).distinct()


def _remaining_pairs(rows: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """All plausible pairs of different classes that share a key.

    Texts with a long common passage meet in very many keys.  A pair is passed
    over where a key shortly before, in the order of each text's keys, is
    shared too.  Nothing precedes the first key that two texts share, so no pair is lost.
    """
    before = Window.partitionBy("set_id").orderBy("token").rowsBetween(-KEYS_BEFORE, -1)
    rows = rows.join(parities.select("set_id", "parity"), "set_id").select(
        "token", "set_id", "n", "class", "parity", F.collect_list("token").over(before).alias("earlier")
    )
    fits = _sizes_fit(F.col("n"), F.col("m"), percent) & _parity_fits("parity", "q", F.col("n"), F.col("m"), percent)
    other = rows.toDF("token", "v", "m", "c", "q", "e")
    met = rows.join(other, "token").where((F.col("class") < F.col("c")) & fits & ~F.arrays_overlap("earlier", "e"))
    return met.select(F.col("set_id").alias("u"), "v").distinct()


def link_similar_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80, frequent_over: int = 256
) -> DataFrame:
    """Group the texts whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id it is linked with over any number of
    links, itself included.  A text without words (null, empty, blank) is
    linked with nothing; one of fewer than ``width`` words is one shingle.
    Rows that repeat an id are separate texts with that id.  Other columns of
    ``docs`` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    only_text = texts.select("text")

    profile = stored(texts.mapInArrow(_profile(width), _PROFILE), "shingle-profile")
    tables = profile.where("block IS NOT NULL").select("id", "n", "set_id", "block", "counts")
    counters = bytearray(4 << COUNTER_BITS)
    for row in tables.repartition(8, "block").mapInArrow(_add_counters, _PROFILE).select("block", "counts").collect():
        counters[row["block"] * BLOCK * 4 : (row["block"] + 1) * BLOCK * 4] = row["counts"]
    profile = profile.where("block IS NULL").select("id", "n", "set_id")

    index = only_text.mapInArrow(_index(width, percent, frequent_over, spark.sparkContext.broadcast(bytes(counters))), _INDEX)
    index = stored(_shared_keys(index), "shingle-index")
    index = stored(_with_partners(index, percent), "shingle-index")
    wanted = spark.sparkContext.broadcast(_filter_bits(index))
    sets = stored(only_text.mapInArrow(_wanted_sets(width, wanted), _SETS).dropDuplicates(["set_id"]), "shingle-sets")

    parities = stored(sets.select("set_id", F.size("shingles").alias("n"), "parity"), "shingle-parities")
    index = index.withColumn("class", F.col("set_id"))
    links = None
    for turn in range(STAR_TURNS):
        pairs = _closest(_star_pairs(index, turn, percent), parities, percent, turn)
        found = stored(_verified(pairs, sets, percent), "shingle-links")
        links = links.union(found) if links else found
        # The next turn takes a different central set from each of several keys.
        index = _still_mixed(index, connected_components(links), alike=CENTRES if turn + 1 < STAR_TURNS else 1)
    links = stored(links.union(_verified(_remaining_pairs(index, parities, percent), sets, percent)), "shingle-links")

    lookup = smallest_members(profile.where("n > 0").select(F.col("set_id").alias("key"), "id"), links)
    lookup = lookup.withColumnRenamed("key", "set_id")
    return profile.join(lookup, "set_id", "left").select(
        F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
