"""Find secrets in texts through a trigram index.

Each rule is a regular expression.  From its syntax follow the strings that a
match must contain, and from those a Boolean query over trigrams.  One pass lists
which of the needed trigrams each text holds (the postings); a text is a
candidate for a rule if its postings satisfy the query, and only candidates are
searched.  A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re._constants as syntax
import re._parser as parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

MOST_STRINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and the least length of one group of a match (0: all of it)."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: The basic kinds, in the order in which they are listed at equal starts.
BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),
)
#: Further kinds with a published fixed form.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def required_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; a match holds at least one string of each set."""
    found: list[set[str]] = []

    def spelled(items) -> set[str] | None:
        """All strings the items can be, if few; otherwise note what they require."""
        now: set[str] | None = {""}
        exact = True
        for kind, value in items:
            options = None
            if kind is syntax.LITERAL:
                options = {chr(value).lower()}
            elif kind is syntax.SUBPATTERN:
                options = spelled(value[-1])
            elif kind is syntax.BRANCH:
                parts = [_exact(branch) for branch in value[1]]
                options = set().union(*parts) if all(p is not None for p in parts) else None
            elif kind is syntax.IN and all(k is syntax.LITERAL for k, _ in value):
                options = {chr(v).lower() for _, v in value}
            elif kind is syntax.MAX_REPEAT and value[:2] == (0, 1):
                inner = _exact(value[2])
                options = None if inner is None else inner | {""}
            joined = None if options is None else {a + b for a in now for b in options}
            if joined is None or len(joined) > MOST_STRINGS:
                found.append(now)
                exact, now = False, {""}
            else:
                now = joined
        if exact:
            return now
        found.append(now)
        return None

    def _exact(items) -> set[str] | None:
        kept = len(found)
        result = spelled(items)
        del found[kept:]  # what one branch requires, the others need not hold
        return result

    whole = spelled(parser.parse(pattern))
    return [s for s in [*found, *([whole] if whole else [])] if min(map(len, s)) >= 3]


def _trigrams(text: str) -> list[str]:
    return sorted({text[i : i + 3] for i in range(len(text) - 2)})


def trigram_query(rule: SecretRule, held: Column) -> Column | None:
    """Whether the array ``held`` of a text's trigrams allows a match; None if the rule needs none."""
    query = None
    for options in required_strings(rule.pattern):
        one = None
        for text in sorted(options):
            every = F.size(F.array_intersect(held, F.array(*map(F.lit, _trigrams(text))))) == len(_trigrams(text))
            one = every if one is None else one | every
        query = one if query is None else query & one
    return query


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Matches as (start, order, end, kind), in code points, from the lengths of the matches and of what lies between."""
    pattern = F.lit(rule.pattern)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    judged = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length) if rule.group else matches
    parts = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), judged.alias("judged"))
    nothing = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["match"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.coalesce(part["judged"] >= max(1, rule.least), F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), nothing.alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, step, lambda s: s["found"])).otherwise(nothing)


def find_secrets(
    docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id and ``spans``: an array of (start, place, end, kind), sorted.

    Positions count code points from 0, the end is exclusive; ``place`` is the
    rule's position in ``rules``.  Matches of one rule do not overlap, those of
    different rules may.  A null text has no spans.  Rows that repeat an id are
    searched each for what any of them may hold.
    """
    held = F.col("held")
    queries = {rule.kind: trigram_query(rule, held) for rule in rules}
    needed = sorted({t for rule in rules for options in required_strings(rule.pattern) for text in options for t in _trigrams(text)})
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    lower = texts.select("id", F.lower("text").alias("text"))
    trigrams = F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in needed])
    postings = lower.select("id", F.explode(F.array_compact(trigrams)).alias("trigram"))
    by_text = postings.groupBy("id").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*[F.when(query, F.lit(kind)) for kind, query in queries.items() if query is not None]))
    candidates = stored(by_text.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0), "secret-candidates")

    searched = texts.join(candidates.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id")), "left")
    spans = []
    for order, rule in enumerate(rules):
        found = _spans(F.col("text"), rule, order)
        if queries[rule.kind] is not None:
            found = F.when(F.array_contains("kinds", rule.kind), found)
        spans.append(F.coalesce(found, F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")))
    return searched.select(F.col("id").alias(id_column), F.sort_array(F.concat(*spans)).alias("spans"))


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
