"""The corpus operators on small tables with odd rows: nulls, blanks, ties, repeated rows and no rows.

All texts, addresses and credentials are made up for these tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import embeddings, fingerprints, language, line_dedup, mixing, packing, quality, secret_scan, shingle_join, urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, size int"


def _docs(spark, texts, source="s"):
    """Documents with two more columns whose names the operators use themselves."""
    rows = [(i, t, "en", source if i % 3 else None, len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijkl", k=6)) for _ in range(count)]


ODD = [None, "", "  \n\t", "one", "ONE", "!!!", "x" * 5000]


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_texts_match_brute_force(spark):
    texts = list(ODD)
    for group in range(6):
        base = _words(group, 60)
        for copy in range(7):
            changed = list(base)
            for k in range(copy):
                changed[(k * 11 + copy) % 60] = f"new{copy}{k}"
            texts.append(" ".join(changed))
    texts += [texts[-1], texts[-1].upper()]
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = shingle_join.link_similar_texts(_docs(spark, texts)).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows} == {(i, len(s), root[i]) for i, s in enumerate(sets)}
    assert len(rows) == len(texts)


def test_close_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=16)
    vectors = [(centre + rng.normal(size=16) * s).tolist() for s in (0, 0, 0.1, 0.2, 0.3, 0.4, 3, 3)]
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    rows += [(20, None, 1), (21, [0.0] * 16, 1), (22, [float("nan")] * 16, 1), (23, vectors[0], None), (24, vectors[0], 2), (25, [1.0], 1)]
    found = {r["vec_id"]: r for r in embeddings.link_close_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert [found[i]["n_links"] for i in range(len(vectors))] == links.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(20, 26))


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 40), "en", "abc"[i % 3], 0, "x", 1) for i in range(900)] + [(900 + i, t, None, None, 0, "x", 1) for i, t in enumerate(ODD)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS))
    found = mixed.groupBy("source").agg(F.sum("mix.taken").alias("taken"), F.max("mix.target").alias("target"), F.max("mix.copies").alias("copies")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 40 and r["copies"] <= 3 for r in found)
    assert mixed.count() == len(rows)


def test_small_sources_of_uneven_texts_come_near_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * int(10 * 1.12 ** rng.randrange(40)), "en", f"s{i % 12:02}", 0, "x", 1) for i in range(12 * 30)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS))
    found = mixed.groupBy("source").agg(F.sum("mix.taken").alias("taken"), F.max("mix.target").alias("target")).collect()
    assert len(found) == 12 and all(abs(r["taken"] - r["target"]) <= 0.02 * r["target"] for r in found), found


def test_packing_places_every_word_once(spark):
    texts = [*ODD, " ".join(_words(1, 70)), *["same text here"] * 6, *[" ".join(_words(i, i % 19 + 1)) for i in range(60)]]
    placed = packing.pack_documents(_docs(spark, texts), capacity=30).toPandas()
    assert placed.groupby("bin_id")["n_words"].sum().max() <= 30
    sizes = {i: len((t or "").split()) for i, t in enumerate(texts)}
    assert placed.groupby("doc_id")["n_words"].sum().to_dict() == {i: n for i, n in sizes.items() if n}
    copies = placed[placed["doc_id"].between(8, 13)]
    assert copies["bin_id"].nunique() == 6


def test_later_copies_of_line_runs_go(spark):
    passage = "\n".join(" ".join(_words(i, 9)) for i in range(4))
    texts = [*ODD, f"start\n{passage}\nend", f"other\n\n{passage}\nlast", passage, "short line", "short line"]
    rows = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert [rows[i] for i in range(8)] == texts[:8]
    assert [rows[i] for i in range(8, 12)] == ["other\n\nlast", "", "short line", "short line"]


def test_later_copies_of_passages_inside_lines_go(spark):
    passage = ". ".join(" ".join(_words(i, 9)) for i in range(4)) + "."
    texts = [f"One start. {passage} One end.\nlast", f"first\n\nAnother start! {passage} Another end.\nlast", f"x\n{passage}\ny"]
    rows = {r["doc_id"]: (r["text"], r["lines_deleted"]) for r in line_dedup.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert rows == {0: (texts[0], 0), 1: ("first\n\nAnother start! Another end.\nlast", 1), 2: ("x\ny", 1)}


def test_passages_go_from_repeated_rows_and_null_ids(spark):
    passage = "\n".join(" ".join(_words(i, 9)) for i in range(4))
    texts = [(None, f"a\n{passage}"), (None, f"b\n{passage}"), (1, f"c\n{passage}\nd"), (1, f"c\n{passage}\nd"), (2, "e"), (2, "e")]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    left = [r["text"] for r in rows if r["doc_id"] is None]
    assert sorted(map(len, left)) == [1, 1 + 1 + len(passage)]
    assert sorted((r["doc_id"], r["text"]) for r in rows if r["doc_id"]) == [(1, "c\nd"), (1, "c\nd"), (2, "e"), (2, "e")]


def test_page_rules_and_link_graph(spark):
    rules = [urls.Rule("allow", "good.test", "/"), urls.Rule("block", "bad.test", "/"), urls.Rule("block", "good.test", "/x")]
    link = '<a href="http://{}/">'.format
    pages = [
        (1, "http://Good.test/a?b", link("friend.test")), (2, "http://friend.test/", None), (3, "http://www.bad.test/", ""),
        (4, "http://farm.test", link("www.bad.test")), (5, None, None), (6, "no address", ""), (7, "http://good.test/x1", ""),
    ]
    found = {r["page_id"]: r for r in urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {i: r["verdict"] for i, r in found.items()} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "block"}
    assert (found[1]["host"], found[1]["path"], found[1]["rule"]) == ("good.test", "/a", "good.test/")
    assert found[2]["trust"] > 0 and found[5]["host"] == ""


def test_trust_reaches_hosts_many_links_away(spark):
    pages = [(i, f"http://h{i}.test/", f'<a href="http://h{i + 1}.test/">') for i in range(20)]
    found = urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), [urls.Rule("allow", "h0.test", "/")])
    trust = [r["trust"] for r in found.orderBy("page_id").collect()]
    assert all(abs(t - 0.15 * 0.85**i) < 1e-9 for i, t in enumerate(trust))


def test_secret_spans(spark):
    texts = [*ODD, "é token = 'abcdefgh1' and secret: no", "AKIA" + "Q" * 12 + " " + "0af" * 11]
    rows = {r["doc_id"]: r["s"] for r in secret_scan.find_secrets(_docs(spark, texts)).select("doc_id", secret_scan.listed(F.col("spans")).alias("s")).collect()}
    assert rows[7] == "assign:2:20" and rows[8] == "access:0:16,hex:17:50"
    assert all(rows[i] == "" for i in range(7))


def test_fingerprints_follow_order(spark):
    words = _words(4, 300)
    texts = [" ".join(words), " ".join(words), " ".join(words[:280] + _words(5, 20)), " ".join(_words(6, 300)), *ODD]
    rows = _docs(spark, texts).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p")).collect()
    prints = {r["doc_id"]: set(r["p"] or []) for r in rows}
    near = [len(prints[0] & prints[i]) / len(prints[0] | prints[i]) for i in range(4)]
    assert near[0] == near[1] == 1 and near[2] > 0.4 and near[3] == 0


def test_a_repeated_sequence_does_not_fill_the_fingerprint(spark):
    texts = [" ".join([f"again{i // 2}"] * 60 + _words(100 + i, 300)) for i in range(400)] + ["again " * 5, "again " * 9]
    prints = [set(r["p"]) for r in _docs(spark, texts).orderBy("doc_id").select(fingerprints.fingerprint(F.col("text")).alias("p")).collect()]
    assert all(len(a & b) < 0.5 * len(a | b) for a, b in zip(prints[:400:2], prints[1:400:2]))
    assert [len(p) for p in prints[400:]] == [3, 7]


def test_next_text_wraps_around(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 4)
    texts = [f"t{i}" for i in range(23)]
    rows = fingerprints.with_next_text(_docs(spark, texts), "doc_id", "text").collect()
    assert {r["id"]: r["next_text"] for r in rows} == {i: texts[i - 1] for i in range(23)}


def test_learned_models_on_held_out_texts(spark):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ver", "ein"]}
    rows = []
    for i in range(240):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(rng.choices(syllables[lang], k=3)) for _ in range(40)]
        good = i % 3 != 0
        rows.append((i, " ".join(words) if good else "## ".join(words), lang, "s", 0, str(int(good)), 1))
    rows += [(300 + i, t, None, None, 0, None, 1) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, DOCS)
    held = F.col("doc_id") % 4 == 1
    found = language.label_languages(docs, held, keep=["doc_id", "lang"]).collect()
    tested = [r for r in found if r["held_out"] and r["lang"]]
    assert sum(r["lang"] == r["lang_pred"] for r in tested) >= 0.95 * len(tested)
    assert {r["lang_pred"] for r in found if r["doc_id"] in (300, 301, 302, 305)} == {language.UNKNOWN}
    labels = docs.select("doc_id", F.col("id").cast("int").alias("quality"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels, held).where("held_out").collect()}
    good = [s for i, s in scores.items() if i < 240 and i % 3]
    bad = [s for i, s in scores.items() if i < 240 and i % 3 == 0]
    assert min(good) > max(bad)


@pytest.mark.parametrize(
    "operator",
    [
        shingle_join.link_similar_texts, mixing.mix_sources, packing.pack_documents, line_dedup.drop_repeated_lines, secret_scan.find_secrets,
        lambda docs: language.label_languages(docs, F.lit(False), keep=["doc_id"]),
        lambda docs: quality.score_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")), F.lit(False)),
        lambda docs: fingerprints.with_next_text(docs, "doc_id", "text"),
    ],
)
def test_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_texts_that_share_any_key_meet_once_or_more(spark):
    """Compared with all pairs: dense and sparse keys, one key in every set, and sets of one class."""
    rng = np.random.default_rng(5)
    keys = {s: set(rng.choice(400, size=rng.integers(1, 60), replace=False).tolist()) | ({400} if s % 3 == 0 else set()) for s in range(60)}
    for s in range(40, 60):  # near copies: long runs of the same keys
        keys[s] = (keys[39] - {int(rng.integers(400))}) | {1000 + s}
    label = {s: s // 2 for s in keys}
    rows = spark.createDataFrame([(k, s, 100, label[s]) for s in keys for k in keys[s]], "token long, set_id long, n int, class long")
    parities = spark.createDataFrame([(s, 100, [0] * 8) for s in keys], "set_id long, n int, parity array<long>")
    got = [tuple(sorted(r)) for r in shingle_join._remaining_pairs(rows, parities, 80).collect()]
    want = {(a, b) for a in keys for b in keys if a < b and label[a] != label[b] and keys[a] & keys[b]}
    assert set(got) == want and len(got) == len(want)


def test_shared_keys_are_those_of_two_sets(spark):
    """Even keys are rare shingles, odd ones frequent neighbours; repeated rows count once."""
    rows = [(2, 1), (2, 1), (4, 1), (4, 2), (3, 1), (3, 1), (5, 1), (5, 2), (5, 3)]
    index = spark.createDataFrame([(token, s, 9) for token, s in rows], "token long, set_id long, n int")
    got = sorted((r["token"], r["set_id"]) for r in shingle_join._shared_keys(index).collect())
    assert got == [(4, 1), (4, 2), (5, 1), (5, 2), (5, 3)]


def test_fitting_languages_takes_little_memory_beside_the_texts():
    texts = [(" ".join(f"{word}{n % 97}" for n in range(i, i + 2000)), lang) for i in range(100) for word, lang in (("un", "fr"), ("an", "en"))]
    tracemalloc.start()
    field = language.fit_field(texts, segments=200)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert field.languages == ["en", "fr"]
    assert most < 60 * sum(len(text) for text, _ in texts)
