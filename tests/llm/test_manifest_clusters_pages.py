"""Manifest, clusters and page texts against plain recomputations on small tables. All rows and pages are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import clusters, jobs, main_text, manifest


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top digest, and for every leaf what stands left and right of it on each level."""
    places, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf, at in enumerate(places):
            run, slot = runs[at // fanout], at % fanout
            proofs[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            places[leaf] = at // fanout
        nodes = [_h(*run) for run in runs]
    return nodes[0], proofs


def _documents():
    rng = random.Random(2)
    rows = [(i, rng.choice(["é text", "", None, "x " * 4000]), "de", rng.choice(["a", None]), i if i % 9 else None) for i in range(150)]
    rows += [(i, "only", "fr", "a", 4) for i in (7, 5)] + [(3, "t", None, "a", 1), (None, "t", "it", "a", 1), (None, "u", "it", "a", 1), (9, "t", "it", "a", 1), (9, "t", "it", "a", 1)]
    return rows


DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_match_a_plain_tree(spark, fanout):
    rows = _documents()
    docs = spark.createDataFrame(rows, DOCS).withColumn("tree", F.lit("extra")).withColumn("merkle", F.lit(0))
    leaf = manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    found = manifest.prove(docs, F.col("lang"), F.col("doc_id"), leaf, fanout).withColumn("again", manifest.fold(F.col("merkle.leaf"), F.col("merkle.proof"))).collect()
    groups: dict[str | None, list] = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _leaf(row[0], row[3], row[2], row[4], row[1])))
    order = sorted(groups, key=lambda lang: (lang is not None, lang or ""))
    trees = {lang: _tree([node for *_, node in sorted(groups[lang])], fanout) for lang in order}
    root, upper = _tree([trees[lang][0] for lang in order], fanout)
    want = sorted(
        (node, trees[lang][0], root, trees[lang][1][i] + upper[n])
        for n, lang in enumerate(order)
        for i, (*_, node) in enumerate(sorted(groups[lang]))
    )
    got = sorted((r["merkle"]["leaf"], r["merkle"]["subroot"], r["merkle"]["root"], [(s["left"], s["right"]) for s in r["merkle"]["proof"]]) for r in found)
    assert got == want
    assert all(r["again"] == root and r["tree"] == "extra" for r in found)


def test_changed_documents_do_not_verify(spark, tmp_path):
    rows = [row for row in _documents() if row[0] is not None]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_manifest(spark, str(tmp_path)).collect()
    counts = {(row[0], row[2]): row[4] for row in rows}
    changed = {i for (i, _), n in counts.items() if zlib.crc32(str(i).encode()) % 7 == 0 and n is not None}
    assert {r["doc_id"] for r in found if not r["verified"]} == changed
    assert len(found) == len(rows) and all(r["verified"] == (r["folded_root"] == r["root"]) for r in found)


def _vectors():
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=64) * (1 + i % 5)).astype("float32").tolist(), 1) for i in range(300)]
    rows += [(300, None, 1), (301, [0.5] * 63, 1), (302, [float("nan")] * 64, 1), (303, [float("inf")] * 64, 1), (304, [None] * 64, 1)]
    return rows + [(i, [0.0] * 64, None) for i in (305, 305, 306)]


def test_clusters_match_plain_rounds(spark, tmp_path):
    rows = _vectors()
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.clustered_embeddings(spark, str(tmp_path)).collect()
    kept = [(i, np.floor(np.array(v, float) * 64).astype(int)) for i, v, _ in rows if i < 300 or i > 304]
    centroids = [v for _, v in sorted(kept, key=lambda r: _h(f"1:{r[0]}"))[:16]]
    for turn in range(4):
        near = [min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(centroids)) for _, v in kept]
        if turn < 3:
            for k in range(16):
                members = [v for (_, v), (_, place) in zip(kept, near) if place == k]
                centroids[k] = np.sum(members, axis=0) // len(members) if members else centroids[k]
    inertia = [sum(d for d, place in near if place == k) for k in range(16)]
    want = sorted((i, k, d, inertia[k], sum(inertia), _h(",".join(map(str, centroids[k])))) for (i, _), (d, k) in zip(kept, near))
    assert sorted(tuple(r) for r in found) == want


def test_huge_components_and_few_vectors(spark):
    rows = [(1, [1e300, -1e300]), (2, [0.01, -0.01])]
    assigned, centroids = clusters.cluster_vectors(spark.createDataFrame(rows, "id long, embedding array<double>"), F.col("id"), dimensions=2)
    assert centroids == [[clusters.LARGEST, -clusters.LARGEST], [0, -1]]
    assert sorted(tuple(r) for r in assigned.collect()) == [(1, 0, 0), (2, 1, 0)]


LONG = "A sentence of the article, with words enough to count; it goes on. Another one follows, as articles do."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""), ("", ""), ("<script>var a='<p>x</p>'</script>", ""), ("plain  text", "plain text"),
        (f"<nav><a>Menu</a></nav><div class=ad>Buy, now.</div><article><h1>T&amp;amp;</h1><p><b>{LONG}<br><p>Sh&ouml;rt.</article><footer>Foot</footer>", f"T&amp;\n\n{LONG}\n\nShört."),
        (f"<body class=has-sidebar><form><div id=main><h2>T</h2><div>{LONG}</div><ul><li>one<li>two\n three</ul></div><div class=sidebar>{LONG}</div></form>", f"T\n\n{LONG}\n\none\n\ntwo three"),
        (f"<main><p>{LONG}</p><aside>Note.</aside><section id=comments><article><p>{LONG}</p></article></section></main><div class='cookie-notice'>We, too.</div>", LONG),
        (f"<div><p>{LONG}</p><p>{LONG}</p></div><div><p>Other matter</p></div>", f"{LONG}\n\n{LONG}"),
        ("<div>" * 4000 + "deep", "deep"), ("<article><p>" + "word, " * 60000 + "</article>", "word, " * 59999 + "word,"),
    ],
)
def test_article_of_a_page(page, text):
    assert main_text.article_text(page) == text


def test_texts_of_all_pages(spark, tmp_path):
    pages = [(1, "u", f"<nav>M</nav><article><p>{LONG}</article>", "x"), (1, "u", f"<nav>M</nav><article><p>{LONG}</article>", "x"), (2, None, None, "x"), (None, "u", "", "x")]
    spark.createDataFrame(pages, "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    found = jobs.page_texts(spark, str(tmp_path)).collect()
    assert sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in found) == [(0, "", 0), (1, LONG, len(LONG)), (1, LONG, len(LONG)), (2, "", 0)]


def test_no_rows_at_all(spark, tmp_path):
    for name, schema in (("documents", DOCS), ("embeddings", "vec_id long, embedding array<float>, label int"), ("pages", "page_id long, url string, html string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.document_manifest, jobs.clustered_embeddings, jobs.page_texts):
        assert job(spark, str(tmp_path)).count() == 0
