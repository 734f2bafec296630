"""Merkle manifest of a dataset: one digest per group and one for the whole, with a proof for every row.

The leaves of a group stand in a fixed order.  Every ``fanout`` consecutive
nodes become one parent: conditional aggregates spread the children over as many
slot columns, the columns together are hashed, and the columns without a node's own
slot are its siblings.  The groups' digests are joined in the same way.  A proof lists
the siblings from the leaf to the root, so any change of a row, its place or
its neighbours shows.

A group may hold most rows: its leaves are numbered in ranges, and nodes meet
in blocks of at most ``BLOCK_NODES``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

#: Nodes of a tree that one task joins over several levels before only their common parent goes on.
BLOCK_NODES = 64

_STEPS = "array<struct<left string, right string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts in a row; digests take part as hex text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or a dash for null."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[part(value) for value in values])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof in order, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place ``at`` within ``tree`` (from 0) and the tree's ``size``.

    Rows are sorted in ranges; only a row per tree and range is needed to tell where a range begins.
    """
    spread = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    spread = stored(spread.withColumn("_id", F.monotonically_increasing_id()), "ordered-nodes")
    spread = spread.withColumn("_range", F.shiftright("_id", 33))
    ranges = spread.groupBy("tree", "_range").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_range")) - F.col("_rows")
    ranges = ranges.select("tree", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    placed = spread.alias("n").join(ranges.alias("r"), F.col("n.tree").eqNullSafe(F.col("r.tree")) & (F.col("n._range") == F.col("r._range")))
    return placed.select("n.*", (F.col("_id") + F.col("_shift")).alias("at"), "size").drop("_id", "_range")


def _joined_block(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Climb ``levels`` levels within blocks: add ``block``, ``steps`` and ``top``, the digest reached.

    A tree that has come down to one node stops there.
    """
    width = fanout**levels
    rows = nodes.withColumn("block", F.floor(F.col("at") / width).cast("long")).repartition("tree", "block")
    rows = rows.withColumn("top", F.col("node")).withColumn("steps", F.array().cast(_STEPS))
    for level in range(levels):
        below = fanout**level
        place = F.floor(F.col("at") / below)
        rows = rows.withColumn("_slot", F.pmod(place, F.lit(fanout))).withColumn("_parent", F.floor(place / fanout))
        family = Window.partitionBy("tree", "block", "_parent")
        slots = [F.coalesce(F.max(F.when(F.col("_slot") == s, F.col("top"))).over(family), F.lit("")) for s in range(fanout)]
        rows = rows.select("*", *[slot.alias(f"_slot{s}") for s, slot in enumerate(slots)])
        left = F.concat(*[F.when(F.col("_slot") > s, F.col(f"_slot{s}")).otherwise("") for s in range(fanout)])
        right = F.concat(*[F.when(F.col("_slot") < s, F.col(f"_slot{s}")).otherwise("") for s in range(fanout)])
        climbs = F.col("size") > below
        step = F.array(F.struct(left.alias("left"), right.alias("right")))
        rows = rows.withColumns({
            "steps": F.when(climbs, F.concat("steps", step)).otherwise(F.col("steps")),
            "top": F.when(climbs, digest(*[F.col(f"_slot{s}") for s in range(fanout)])).otherwise(F.col("top")),
        }).drop("_slot", "_parent", *[f"_slot{s}" for s in range(fanout)])
    return rows


def _climbed(nodes: DataFrame, order: list[str], fanout: int) -> DataFrame:
    """Add to each node (tree, node, ...) its ``steps`` to the top of its tree, and ``top``."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_NODES:
        levels += 1
    floors = [stored(_joined_block(_numbered(nodes, order), fanout, levels), "joined-nodes")]
    largest = floors[0].agg(F.max("size")).first()[0] or 0
    while largest > fanout**levels:
        largest = -(-largest // fanout**levels)
        size = F.ceil(F.col("size") / fanout**levels)
        parents = floors[-1].groupBy("tree", F.col("block").alias("at")).agg(F.first("top").alias("node"), F.first(size).alias("size"))
        floors.append(stored(_joined_block(parents, fanout, levels), "joined-nodes"))

    def with_upper(upper: DataFrame, lower: DataFrame) -> DataFrame:
        up = upper.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("steps").alias("_steps"), F.col("top").alias("_top"))
        both = lower.join(up, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_at")))
        return both.withColumns({"steps": F.concat("steps", "_steps"), "top": F.col("_top")}).drop("_tree", "_at", "_steps", "_top")

    return reduce(with_upper, reversed(floors)).drop("at", "size", "block")


def prove(rows: DataFrame, group: Column, order: Column, leaf: Column, fanout: int = 2) -> DataFrame:
    """Add to every row a column ``merkle``: its leaf, subroot, root and proof (see the module).

    ``leaf`` is the row's digest (see :func:`row_digest`).  Leaves of a group
    ascend by ``order``, null first, and then by digest, so repeated keys have a
    fixed place; equal rows count each time.  Groups ascend by value, null first,
    and null is a group of its own.  A column ``merkle`` of the input is
    replaced.  Without rows there is no root.
    """
    kept = F.struct(*[F.col(f"`{name}`") for name in rows.columns if name != "merkle"])
    leaves = stored(rows.select(group.alias("tree"), order.alias("rank"), leaf.alias("node"), kept.alias("row")), "leaves")
    trees = stored(_climbed(leaves, ["rank", "node"], fanout), "trees")
    # All rows of a tree agree on its top.
    tops = trees.groupBy("tree").agg(F.first("top").alias("node"))
    roots = _climbed(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), "node"), ["rank"], fanout)
    roots = roots.select(F.col("rank").alias("_tree"), F.col("steps").alias("_steps"), F.col("top").alias("root"))
    proven = trees.join(roots, F.col("tree").eqNullSafe(F.col("_tree")))
    merkle = F.struct(F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("steps", "_steps").alias("proof"))
    return proven.select("row.*", merkle.alias("merkle"))
