"""Delete repeated passages from a corpus, keeping their first copy.

Texts are cut at line feeds and after sentences, so a passage is also found where
it starts or ends inside a line.  A piece between two cuts is called a line here.

The lines of all texts form one sequence of line ids.  Its suffixes are named by
prefix doubling: names of the first line give names of the first two lines, those
names of the first four, and so on.  A name is a hash of the two before it, so
texts are doubled where they lie, without an exchange for each length.
Suffixes that agree on their first lines share a name, an interval of common
prefix; two names tell the interval of any length.  A run of consecutive lines
is deleted where the same run stands earlier in the corpus, and overlapping
runs join to maximal ones.

Only lines that occur more than once take part: any other line ends a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.mixing import BLANKS, word_count
from salesmart.llm.storage import stored

#: Where a sentence ends: before the blank after its mark and a closing quote or bracket, or right after a full-width mark.
SENTENCE_END = r"""(?=\s)(?<=[.!?]["'”’»)\]]?)|(?<=[。！？])"""
#: A place is the number of the line feeds before it, and in the lower bits the number of the sentence after the last one.
SENTENCE_BITS = 32


def _pieces(line: Column, row: Column) -> Column:
    """The sentences between two line feeds with their places; each keeps the blanks before it."""
    start = F.shiftleft(row.cast("long"), SENTENCE_BITS)
    return F.transform(F.split(line, SENTENCE_END), lambda piece, number: F.struct((start + number).alias("place"), piece.alias("line")))


def _sequence(docs: DataFrame) -> DataFrame:
    """One row per line with words: its text (id, version), number among them, place, id and words."""
    placed = F.flatten(F.transform(F.split("text", "\n"), _pieces))
    rows = docs.select("id", F.xxhash64("text").alias("version"), F.posexplode(F.filter(placed, lambda p: p["line"].rlike(r"\S"))).alias("i", "p"))
    line = F.btrim("p.line", F.lit(BLANKS))
    return rows.select("id", "version", "i", "p.place", F.xxhash64(line).alias("line"), word_count(F.col("p.line")).alias("words"))


def _once(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep the lines of one row where rows repeat both id and text; only such rows' lines are moved."""
    rows = docs.select("id", F.xxhash64("text").alias("version")).groupBy("id", "version").agg(F.count(F.lit(1)).alias("n"))
    repeated = stored(rows.where("n > 1").select(F.col("id").alias("_id"), F.col("version").alias("_version")), "repeated-texts")
    if repeated.isEmpty():
        return lines
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    several = lines.join(repeated, same, "left_semi").dropDuplicates(["id", "version", "i"])
    return stored(lines.join(repeated, same, "left_anti").union(several), "lines")


def _without(text: Column, runs: Column) -> Column:
    """Per line feed: the line, and what is left of it without the pieces with words inside ``runs`` (first and last place)."""

    def left(line: Column, row: Column) -> Column:
        kept = F.filter(_pieces(line, row), lambda p: ~(F.exists(runs, lambda r: p["place"].between(r["first"], r["last"])) & p["line"].rlike(r"\S")))
        return F.struct(line.alias("line"), F.array_join(F.transform(kept, lambda p: p["line"]), "").alias("left"))

    return F.transform(F.split(text, "\n"), left)


def _named(lines: DataFrame, least: int) -> DataFrame:
    """Lines that occur more than once, with the names of the first 1, 2, 4... lines of the suffix they begin (null past a run's end)."""
    repeated = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line")
    # Stored, so that the join has exchanges of its own and Spark can split a line that very many texts share.
    repeated = stored(repeated, "repeated-lines")
    text = Window.partitionBy("id", "version").orderBy("i")
    named, levels = lines.join(repeated, "line", "left_semi").withColumn("name0", F.col("line")), 0
    while 2 ** (levels + 1) <= least:
        reach, name = 2**levels, F.col(f"name{levels}")
        follows = F.lead("i", reach).over(text) == F.col("i") + reach
        named = named.withColumn(f"name{levels + 1}", F.when(follows, F.xxhash64(name, F.lead(name, reach).over(text))))
        levels += 1
    upto = F.sum("words").over(text)
    names = F.array(*[f"name{k}" for k in range(levels + 1)])
    return named.select("id", "version", "i", "place", upto.alias("upto"), (upto - F.col("words")).alias("before"), names.alias("names"))


def _runs(named: DataFrame, least: int) -> DataFrame:
    """The shortest runs of ``least`` words or more that start or end at each line, with the name of what they say.

    Every line has a word, so such a run lies within ``least`` lines.
    """
    text = Window.partitionBy("id", "version").orderBy("i")
    line = F.struct("i", "place", "before", "upto", "names")
    near = named.withColumn("ahead", F.collect_list(line).over(text.rowsBetween(0, least - 1)))
    near = near.withColumn("behind", F.collect_list(line).over(text.rowsBetween(1 - least, 0)))
    near = near.withColumn("on", F.size(F.filter("ahead", lambda x: x["upto"] < F.col("before") + least)))
    near = near.withColumn("back", F.size(F.filter("behind", lambda x: x["before"] > F.col("upto") - least)))

    def run(lines: Column, first: Column, more: Column) -> Column:
        """The run from place ``first`` of ``lines`` over ``more`` further lines, or null where it is interrupted."""
        start, last = F.get(lines, first), F.get(lines, first + more)
        level = F.floor(F.log2((more + 1).cast("double"))).cast("int")
        tail = F.get(lines, first + more + 1 - F.pow(F.lit(2), level).cast("int"))
        name = F.xxhash64(more, F.get(start["names"], level), F.get(tail["names"], level))
        told = F.struct(name.alias("name"), start["i"].alias("i"), (more + 1).alias("length"), start["place"].alias("first"), last["place"].alias("last"))
        return F.when(last["i"] == start["i"] + more, told)

    first = F.size("behind") - 1 - F.col("back")
    # A run that ends at a line is new unless it is the shortest from its start too.
    fresh = (first >= 0) & (F.col("before") - F.get("behind", first)["before"] >= least)
    both = F.array(run(F.col("ahead"), F.lit(0), F.col("on")), F.when(fresh, run(F.col("behind"), first, F.col("back"))))
    return near.select("id", "version", F.explode(F.array_compact(both)).alias("r")).select("id", "version", "r.*")


def _maximal(runs: DataFrame) -> DataFrame:
    """Per text the maximal runs that overlapping or touching ones form."""
    before = Window.partitionBy("id", "version").orderBy("i", "length")
    reached = F.max(F.col("i") + F.col("length")).over(before.rowsBetween(Window.unboundedPreceding, -1))
    parts = runs.withColumn("opens", F.when(F.col("i") <= reached, 0).otherwise(1)).withColumn("part", F.sum("opens").over(before))
    joined = parts.groupBy("id", "version", "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return joined.groupBy("id", "version").agg(F.collect_list(F.struct("first", "last")).alias("_runs"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 25) -> DataFrame:
    """Delete later copies of passages of whole lines or sentences that have ``least_words`` words or more together.

    Returns all columns of ``docs``, the text without the deleted passages, and
    ``lines_deleted``, the number of lines that lost text or went.  The first copy, by id and place, stays whole; a run that
    repeats within itself keeps its first turn.  Lines without words never
    count.  Null texts stay null, a null id comes before all others, and rows that
    repeat both id and text count as one text and are treated alike.
    """
    keyed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lines = _once(stored(_sequence(keyed), "lines"), keyed)
    runs = stored(_runs(_named(lines, least_words), least_words), "line-runs")
    firsts = runs.groupBy("name").agg(F.min(F.struct("id", "version", "i")).alias("copy"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    firsts = stored(firsts, "first-copies")
    same_text = F.col("id").eqNullSafe(F.col("copy.id")) & (F.col("version") == F.col("copy.version"))
    later = runs.join(firsts, "name").where(~(same_text & (F.col("i") < F.col("copy.i") + F.col("length"))))
    deleted = stored(_maximal(later), "lines-deleted").withColumnsRenamed({"id": "_id", "version": "_version"})

    text = F.col(text_column)
    joined = docs.join(deleted, docs[id_column].eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_version")), "left")
    lines = joined.withColumn("_lines", F.when(F.col("_runs").isNotNull(), _without(text, F.col("_runs"))))
    kept = F.filter("_lines", lambda r: r["left"].rlike(r"\S") | ~r["line"].rlike(r"\S"))
    return lines.withColumns({
        "lines_deleted": F.when(F.col("_lines").isNull(), 0).otherwise(F.size(F.filter("_lines", lambda r: r["left"] != r["line"]))),
        text_column: F.when(F.col("_lines").isNull(), text).otherwise(F.array_join(F.transform(kept, lambda r: r["left"]), "\n")),
    }).drop("_id", "_version", "_runs", "_lines")
