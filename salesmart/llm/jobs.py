"""The text corpus operators applied to stored tables: ``(spark, data_dir) -> DataFrame``.

Every job reads its whole table and returns its full result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm import (
    clusters,
    embeddings,
    fingerprints,
    language,
    line_dedup,
    main_text,
    manifest,
    mixing,
    packing,
    quality,
    secret_scan,
    shingle_join,
    urls,
)
from salesmart.llm.storage import stored
from salesmart.sources.tables import read_table


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose five-word shingles overlap by 80 percent or more."""
    return shingle_join.link_similar_texts(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2048 words: which piece of which document lies where."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.copies")


#: Hosts and paths whose pages are known to be good or bad.
PAGE_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by rule or by its host's standing in the link graph."""
    return urls.judge_pages(read_table(spark, data_dir, "pages"), PAGE_RULES)


def _fold(folds: int) -> Column:
    """A fixed fold from 0 to ``folds`` - 1 for each document."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return quality.score_quality(docs, labels, held_out=_fold(4) == 2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the ones outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    return language.label_languages(docs, held_out=_fold(5) == 0, keep=["doc_id"]).drop("fit")


def close_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label."""
    return embeddings.link_close_vectors(read_table(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the basic kinds, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    basic = [rule.kind for rule in secret_scan.BASE_RULES]
    counts = [F.size(secret_scan.of_kinds(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    base = secret_scan.of_kinds(F.col("spans"), *basic)
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.listed(base), 256).alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness.

    The edited version ends, in place of its second half, with the beginning of
    the next document.
    """
    rows = fingerprints.with_next_text(read_table(spark, data_dir, "documents"), "doc_id", "text")
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    prints = rows.select(
        F.col("id").alias("doc_id"), length.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("text")).alias("own"), fingerprints.fingerprint(edited).alias("edited"),
        fingerprints.fingerprint(F.col("next_text")).alias("next"),
    )
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited")).alias("edited_fingerprint"), fingerprints.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the embeddings, with each cluster's inertia and the digest of its centroid."""
    start = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    assigned, centroids = clusters.cluster_vectors(vectors, start)
    assigned = stored(assigned, "assigned-vectors")
    digests = [(i, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()) for i, centroid in enumerate(centroids)]
    # One row per centroid.
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    inertia = inertia.join(F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster")
    inertia = inertia.withColumn("inertia", F.try_sum("cluster_inertia").over(Window.partitionBy()))
    return assigned.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of the documents per language, and whether each row still matches it.

    Every seventh document, by a hash of its id, is checked with a changed
    ``n_chars``, which must not match unless it has none.
    """
    docs = read_table(spark, data_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    changed = F.when(tampered & F.col("n_chars").isNotNull(), leaf(F.col("n_chars").cast("decimal(20,0)") + 1))
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), changed.alias("changed"))
    proven = manifest.prove(rows, group=F.col("lang"), order=F.col("doc_id"), leaf=F.col("leaf"))
    folded = proven.withColumn("folded_root", manifest.fold(F.coalesce("changed", "leaf"), F.col("merkle.proof")))
    return folded.select(
        "doc_id", "merkle.leaf", "merkle.subroot", "merkle.root", F.sha2(manifest.siblings(F.col("merkle.proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("merkle.root")).alias("verified"),
    )
