"""Judge page addresses by rules, and hosts without a rule by link propagation.

Trust starts at hosts with pages that a rule allows and flows along links;
distrust starts at hosts with pages that a rule blocks and flows against them,
from a page that is linked to the hosts that link to it.  Both are personalised
PageRank over the host graph.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

DAMPING = 0.85
STORE_EVERY = 4

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>\\]+)"""


@dataclass(frozen=True)
class Rule:
    """A verdict (``allow`` or ``block``) for a host with all its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    host, path = F.col("host"), F.col("path")
    choice = F.lit(None).cast("struct<text:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.verdict == "block", r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def _spread(edges: DataFrame, seeds: DataFrame, tolerance: float) -> DataFrame:
    """Personalised PageRank per ``kind``; edges (kind, src, dst, share), seeds (kind, host, start)."""
    total = seeds.agg(F.sum("start")).first()[0] or 0.0
    restart = seeds.select("kind", "host", (F.col("start") * (1 - DAMPING)).alias("score"))
    ranks, change = restart, total
    while change > tolerance * total:
        before = ranks
        for _ in range(STORE_EVERY):
            moved = ranks.withColumnRenamed("host", "src").join(edges, ["kind", "src"]).select(
                "kind", F.col("dst").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score")
            )
            ranks = moved.union(restart).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        ranks = stored(ranks, "host-ranks")
        differences = ranks.union(before.withColumn("score", -F.col("score"))).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        change = differences.agg(F.sum(F.abs("score"))).first()[0] or 0.0
    return ranks


def judge_pages(
    pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
    margin: float = 2.0, tolerance: float = 1e-4,
) -> DataFrame:
    """Return id, host, path, rule, verdict, trust and distrust of every page.

    The longest fitting rule decides (a block rule if two are equally long).
    Without one, a host is blocked when its distrust is more than ``margin``
    times its trust; hosts that neither reaches are allowed.  Both spread until
    the scores change by less than ``tolerance`` of what the seeds gave.  Links are the
    absolute ones in ``html``; relative links stay on their host and say nothing
    about others.  A null url, or one without ``://``, has an empty host and
    path, and is allowed.
    """
    judged = pages.select(F.col(id_column), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    judged = judged.withColumn("_rule", _fitting_rule(rules))

    links = (
        pages.select(host_of(F.col(url_column)).alias("src"), F.explode(F.array_distinct(F.regexp_extract_all(html_column, F.lit(_LINK)))).alias("dst"))
        .withColumn("dst", _lower(F.col("dst"))).where("src <> '' AND src <> dst")
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    )
    links = stored(links, "host-links")
    both = links.select(F.lit("allow").alias("kind"), "src", "dst", "n").union(
        links.select(F.lit("block"), F.col("dst"), F.col("src"), F.col("n"))
    )
    out = both.groupBy("kind", "src").agg(F.sum("n").alias("total"))
    edges = stored(both.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("n") / F.col("total")).alias("share")), "host-edges")

    seeds = judged.where("_rule IS NOT NULL").groupBy(F.col("_rule.verdict").alias("kind"), "host").agg(F.count(F.lit(1)).alias("n"))
    # Both kinds start with one unit per page, so that their scores compare.
    seeds = stored(seeds.select("kind", "host", F.col("n").cast("double").alias("start")), "host-seeds")

    scores = _spread(edges, seeds, tolerance).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "allow", F.col("score"))).alias("trust"),
        F.sum(F.when(F.col("kind") == "block", F.col("score"))).alias("distrust"),
    )
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_host = F.when(distrust > trust * margin, "block").otherwise("allow")
    return judged.join(stored(scores, "host-scores"), "host", "left").select(
        id_column, "host", "path", F.col("_rule.text").alias("rule"), F.coalesce("_rule.verdict", by_host).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )
