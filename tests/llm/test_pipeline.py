"""The steps from raw documents to training sequences on small tables. All texts are made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_corpus import _words


def test_one_row_of_each_similar_class_stays_where_ids_repeat(spark):
    copied, other, third = (" ".join(_words(seed, 40)) for seed in range(3))
    rows = [(1, copied), (1, copied), (2, copied), (2, other), (3, third), (3, third), (None, "fourth text"), (4, " "), (4, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' as lang")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(0, "fourth text"), (1, copied), (2, other), (3, third), (4, " "), (4, " ")])


def test_texts_in_several_known_languages_stay(spark):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["qui", "eau", "oux", "gne"], None: ["zh", "yw", "pf", "jd"]}
    say = {lang: lambda n, s=s: " ".join("".join(rng.choices(s, k=3)) for _ in range(n)) for lang, s in syllables.items()}
    rows = [(i, say[lang](40), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    rows += [(1000, "\n".join(say[lang](30) for lang in ("aa", "bb", "cc")), None), (1001, say[None](90), None), (1002, "12 345", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(180), 1000}


CLASHING = "score double, fit int, held_out string, lang_pred string, copy int, mix int, lines_deleted int, `_key` int, `a.b` int"


def test_whole_pipeline_with_clashing_columns_and_odd_rows(spark, tmp_path):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ver", "ein"]}
    rows = []
    for i in range(120):
        lang = ("aa", "bb")[i % 2]
        rows.append((i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(50)), lang, "st"[i % 3 > 0], 0))
    rows += [(i % 3, rows[0][1], "aa", None, None) for i in range(6)] + [(None, None, None, None, None), (500, "", None, "s", 0), (501, "12 !", None, "s", 0), (502, rows[1][1] + " " + " ".join(["ka"] * 30_000), "aa", "t", 0)]
    extra = (0.5, 1, "x", "y", 7, 8, 9, 10, 11)
    docs = spark.createDataFrame([(*row, *extra) for row in rows], f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        found = kept.collect()
        assert found and all(tuple(r)[5:] == extra for r in found), name
        docs = spark.createDataFrame(found, docs.schema)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
