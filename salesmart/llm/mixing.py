"""Mix the sources of a corpus to target weights, in words, by Pareto order sampling.

Each source gets a share of all words by its weight, but no more than
``max_copies`` times what it has.  Within a source, longer documents are
preferred: a document is expected ``copies`` times, in proportion to the
logarithm of its size.  The whole part of that number is taken for certain.  The
rest is an inclusion probability p, and documents are taken in the order of

    (u / (1 - u)) / (p / (1 - p)),   u uniform on (0, 1) and fixed by the id,

until the source's word budget is met.  Where the next document is too large for
what is left, a few later ones that fit fill the gap.  All decisions follow from one small
table with a row per source and size class, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

BLANKS = " \t\n\x0b\f\r"
#: The order is kept as a whole number of this many bits, searched in three steps.
RANK_BITS, STEPS = 42, (28, 14, 0)
#: Documents after the cut that may fill up a source's budget, as long as it misses more than this part of its target.
FILLS, NEAR = 8, 0.001


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab, line feeds and carriage return; null has none."""
    words = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(F.length(words), F.lit(0)) == 0, F.lit(0)).otherwise(F.size(F.split(words, r"\s+"))).cast("long")


def _filled(parts: DataFrame, group: list[str], total: Column, weight: Column, size: Column, limit: float, name: str) -> DataFrame:
    """Share ``total`` among the rows of a group by weight, none above ``limit`` times its size.

    In the order of limit per weight, the level that the rest can reach rises as
    long as rows are held by their limit; its maximum is the final level.
    """
    table = parts.withColumns({"_w": weight.cast("double"), "_cap": size * F.lit(float(limit)), "_t": total.cast("double")})
    order = Window.partitionBy(*group).orderBy(F.col("_cap") / F.col("_w"), "_key")
    every = Window.partitionBy(*group)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    spent, used = F.coalesce(F.sum("_cap").over(before), F.lit(0.0)), F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    level = (F.col("_t") - spent) / F.nullif(F.sum("_w").over(every) - used, F.lit(0.0))
    return (
        table.where("_w > 0").withColumn("_level", level)
        .withColumn(name, F.least("_cap", F.max("_level").over(every) * F.col("_w")))
        .drop("_w", "_cap", "_t", "_level")
    )


def _rank(doc: Column, chance: Column, seed: int) -> Column:
    """The document's odds against its inclusion odds, as a whole number of RANK_BITS bits that keeps the order."""
    u = (F.xxhash64(doc, F.lit(seed)).bitwiseAND((1 << 52) - 1) + F.lit(0.5)) / F.lit(float(1 << 52))
    odds = F.log2(u / (1 - u)) - F.log2(chance / (1 - chance))
    return F.greatest(F.lit(0), F.least(F.lit((1 << RANK_BITS) - 1), F.floor((odds + 128) * float(1 << (RANK_BITS - 8))))).cast("long")


def _size_class(size: Column) -> Column:
    return F.floor(F.log2(size.cast("double"))).cast("int")


def _filled_up(ranked: DataFrame, budgets: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source its cut, whether the documents at the cut are taken, and the ranks after it that fill what is left.

    Each turn adds the largest document that still fits.  If passing the budget
    by the documents at the cut comes nearer to it, they are taken instead.
    """
    fits = F.col("_sum") <= F.col("_left")
    targets = sources.select(F.col("source").alias("_s"), (F.col("target") * NEAR).alias("_near"))
    found = budgets.join(targets, F.col("source").eqNullSafe(F.col("_s"))).select(
        "source", "_near", "cut", fits.alias("at_cut"), F.when(fits, F.col("_left") - F.col("_sum")).otherwise(F.col("_left")).alias("_rest"),
        F.when(~fits, F.col("_sum") - F.col("_left")).alias("_over"), F.array().cast("array<bigint>").alias("fills"),
    )
    found = stored(found, "mix-fills")
    for _ in range(FILLS):
        if (short := found.where("_rest > _near")).isEmpty():
            break
        later = ranked.join(short.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        later = later.where((F.col("rank") > F.col("cut")) & (F.col("size") <= F.col("_rest")) & ~F.array_contains("fills", F.col("rank")))
        sums = later.groupBy("source", "_rest", "rank").agg(F.sum("size").alias("_size")).where("_size <= _rest")
        best = sums.groupBy(F.col("source").alias("_s")).agg(F.max(F.struct("_size", "rank")).alias("_best"))
        found = stored(
            found.join(best, F.col("source").eqNullSafe(F.col("_s")), "left").select(
                "source", "_near", "cut", "at_cut", (F.col("_rest") - F.coalesce("_best._size", F.lit(0))).alias("_rest"), "_over",
                F.concat("fills", F.array_compact(F.array("_best.rank"))).alias("fills"),
            ),
            "mix-fills",
        )
    nearer = F.coalesce(F.col("_over") < F.col("_rest"), F.lit(False))
    return found.select(
        "source", "cut", (F.col("at_cut") | nearer).alias("at_cut"), F.when(nearer, F.array().cast("array<bigint>")).otherwise(F.col("fills")).alias("fills")
    )


def mixing_plan(sized: DataFrame, weights: tuple[int, ...], max_copies: float, seed: int) -> DataFrame:
    """Decisions per source and size class from rows (id, source, size), a few rows per source.

    Columns: source, class, source_size, target, whole (certain copies), chance
    (of one more), cut, at_cut and fills: a document gets one more copy if its rank is
    below ``cut``, equal to it where ``at_cut`` is true, or among ``fills``.
    """
    # One row per source: ranking and sharing them is a small table's work.
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    sources = sources.withColumn("_weight", weight).withColumn("_total", F.sum("source_size").over(Window.partitionBy(F.lit(0))))
    sources = _filled(
        sources.where("source_size > 0").withColumn("_key", F.col("source")), ["_total"],
        F.col("_total"), F.col("_weight"), F.col("source_size"), max_copies, "target",
    ).select("source", "source_size", "target")
    sources = stored(sources, "mix-sources")

    classes = (
        sized.where("size > 0").groupBy("source", _size_class(F.col("size")).alias("class")).agg(F.sum("size").alias("_words"))
        .join(sources.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s").withColumn("_key", F.col("class"))
    )
    classes = _filled(
        classes, ["source"], F.col("target"), F.col("_words") * (F.col("class") + 1), F.col("_words"), max_copies, "_share"
    )
    copies = F.round(F.col("_share") / F.col("_words"), 9)
    classes = classes.withColumn("whole", F.floor(copies).cast("long")).withColumn("chance", copies - F.floor(copies))
    classes = stored(classes.select("source", "class", "source_size", "target", "whole", "chance", "_words"), "mix-classes")

    # The cut is the rank at which a source's budget is met: found by sums over ever finer ranges of ranks.
    budgets = classes.groupBy("source").agg(F.sum(F.col("chance") * F.col("_words")).alias("_left")).withColumn("cut", F.lit(0).cast("long"))
    ranked = stored(
        _planned(sized, classes).where("chance > 0").select("source", "size", _rank(F.col("id"), F.col("chance"), seed).alias("rank")),
        "mix-ranks",
    )
    for step, bits in enumerate(STEPS):
        above = (STEPS[step - 1] if step else RANK_BITS) - bits
        near = ranked.join(budgets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        near = near.where(F.shiftright("rank", bits + above) == F.shiftright("cut", bits + above))
        sums = near.groupBy("source", "_left", F.shiftright("rank", bits).alias("_range")).agg(F.sum("size").alias("_sum"))
        upto = F.sum("_sum").over(Window.partitionBy("source").orderBy("_range"))
        crossing = sums.withColumn("_upto", upto).where("_upto - _sum < _left").groupBy("source", "_left").agg(
            F.max_by(F.struct("_range", "_sum", "_upto"), "_range").alias("_at")
        )
        budgets = stored(
            crossing.select(
                "source", (F.col("_left") - F.col("_at._upto") + F.col("_at._sum")).alias("_left"),
                F.shiftleft("_at._range", bits).alias("cut"), F.col("_at._sum").alias("_sum"),
            ),
            "mix-cuts",
        )
    cuts = _filled_up(ranked, budgets, sources).withColumnRenamed("source", "_s")
    return stored(classes.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s", "_words"), "mix-plan")


def _planned(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Attach the decisions of its source and class to each row; rows without words get none."""
    plan = plan.withColumnsRenamed({"source": "_s", "class": "_c"})
    same = F.col("source").eqNullSafe(F.col("_s")) & (_size_class(F.col("size")) == F.col("_c"))
    return sized.join(plan, same, "left").drop("_s", "_c")


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    weights: tuple[int, ...] = (5, 2, 1), max_copies: float = 3, seed: int = 11,
) -> DataFrame:
    """Decide how often each document enters the mix.

    Sources in code-point order (null last) take the ``weights`` in turn; a null
    source is a source like others.  Returns one row per input row, all its
    columns as they are and a struct ``mix`` with ``size`` (words), ``source_size``,
    ``target`` (words its source should give), ``copies`` and ``taken`` (copies x
    size).  A document without words has size 0 and no copies; a source without
    words has target 0.  The same documents always give the same mix; rows that
    repeat an id in one size class are taken or left together.
    """
    size = word_count(F.col(text_column))
    key = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"))
    plan = mixing_plan(stored(key, "mix-sizes"), weights, max_copies, seed)
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"))
    rank = _rank(F.col("id"), F.col("chance"), seed)
    chosen = (rank < F.col("cut")) | (F.col("at_cut") & (rank == F.col("cut"))) | F.array_contains("fills", rank)
    extra = F.when((F.col("chance") > 0) & chosen, 1).otherwise(0)
    totals = plan.select(F.col("source").alias("_s"), F.col("source_size").alias("_size"), F.col("target").alias("_target")).distinct()
    rows = _planned(rows, plan).join(stored(totals, "mix-totals"), F.col("source").eqNullSafe(F.col("_s")), "left")
    copies = F.coalesce(F.col("whole") + extra, F.lit(0)).cast("long")
    return rows.select(
        "doc.*",
        F.struct(
            "size", F.coalesce("_size", F.lit(0)).cast("long").alias("source_size"), F.coalesce("_target", F.lit(0.0)).alias("target"),
            copies.alias("copies"), (copies * F.col("size")).alias("taken"),
        ).alias("mix"),
    )
