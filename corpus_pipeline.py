"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
works on everything the step before kept; all but the last return the columns
of the documents table.  ``run`` writes each step's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import language, line_dedup, mixing, packing, shingle_join
from salesmart.llm.storage import stored
from salesmart.sources.tables import read_table

#: A text is in no language known here if less than this share of its groups of three letters occurs in known ones.
LEAST_LANGUAGE_FIT = 0.5


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one, so that no name clashes with an operator's own columns."""
    return docs.select(*used, F.struct(*[F.col(f"`{name}`") for name in docs.columns if name not in used]).alias("_others"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    others = packed.schema["_others"].dataType.names
    return packed.select(*[F.col("_others")[name].alias(name) if name in others else F.col(name) for name in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in no learned language; a text may mix several."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    packed = _packed(docs, "doc_id", "text", "lang")
    labelled = language.label_languages(packed, held_out=held_out, keep=packed.columns)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("fit") >= LEAST_LANGUAGE_FIT)
    return _unpacked(labelled.where(known), docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of repeated passages, and documents of which nothing is left."""
    cleaned = line_dedup.drop_repeated_lines(_packed(docs, "doc_id", "text"))
    left = (F.col("lines_deleted") == 0) | F.col("text").rlike(r"\S")
    return _unpacked(cleaned.where(left), docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of similar documents, keep one row: with the smallest id, and of several texts under it any one.

    Rows are told apart by id and text, as an id may be repeated.
    """
    packed = _packed(docs, "doc_id", "text")
    keyed = packed.withColumn("_key", F.xxhash64("doc_id", "text"))
    classes = shingle_join.link_similar_texts(keyed, id_column="_key").where("n_shingles > 0")
    rows = classes.groupBy("_key", "component_id").agg(F.count(F.lit(1)).alias("n")).join(keyed.select("_key", "doc_id").distinct(), "_key")
    rows = stored(rows, "similar-documents")
    first = rows.groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first")).select("first._key")
    first = stored(first, "first-documents")
    copies = stored(rows.join(first, "_key", "left_anti").select("_key"), "similar-documents")
    repeated = stored(rows.where("n > 1").join(first, "_key", "left_semi").select("_key"), "repeated-documents")
    kept = keyed.join(copies.union(repeated), "_key", "left_anti").select(*packed.columns)
    if repeated.isEmpty():
        return _unpacked(kept, docs.columns)
    once = keyed.join(repeated, "_key", "left_semi").groupBy("_key").agg(F.min(F.struct(*packed.columns)).alias("doc"))
    return _unpacked(kept.union(once.select("doc.*")), docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its target share of words."""
    mixed = mixing.mix_sources(_packed(docs, "doc_id", "text", "source")).where("mix.copies > 0")
    return _unpacked(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", delete_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("mix", mix_by_source),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage-" + name.replace(" ", "-"))
    return docs
