"""Order MinHash fingerprints: alike for texts that share passages in the same order.

A text's three-word sequences are numbered by occurrence, and those with the
smallest hashes are selected.  They are put back into text order, and every two
neighbours are hashed together.  Moving, replacing or inserting text breaks the
neighbourhoods it touches, so the share of common hashes falls with the edit
distance and not only with the words in common.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 3
SELECTED = 32
#: A sequence's hash and place share one whole number; places take the lower bits.  No text holds 2^30 words.
PLACE_BITS = 30
ROWS_PER_RANGE = 4_000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, even where ``use`` names it in a loop."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _code(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _packed(code: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(code, PLACE_BITS + 1), PLACE_BITS) + place % (1 << PLACE_BITS)


def _numbered(again: Column) -> Column:
    """Hashes of second and later occurrences together with their number; equal sequences stand together."""
    last = F.size(again) - 1
    starts = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (_code(F.get(again, i)) != _code(F.get(again, i - 1))))

    def run(start: Column, after: Column) -> Column:
        end = F.coalesce(after, last + 1) - 1
        return F.transform(F.sequence(start, end), lambda i: _packed(F.xxhash64(_code(F.get(again, i)), i - start + 1), F.get(again, i)))

    return _with(starts, lambda s: F.flatten(F.zip_with(s, F.slice(s, 2, F.greatest(F.size(s), F.lit(1))), run)))


def _smallest(words: Column) -> Column:
    """The occurrence-numbered word sequences with the smallest hashes, each as hash and place in one number, sorted.

    The first occurrence has the hash of the sequence alone.
    """
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0)))
    every = F.sort_array(F.transform(places, lambda place: _packed(F.xxhash64(*[F.get(words, place + j) for j in range(WORDS)]), place)))

    def least(sequences: Column) -> Column:
        def repeats(packed: Column, i: Column) -> Column:
            return (i > 0) & (_code(packed) == _code(F.get(sequences, i - 1)))

        firsts = F.slice(F.filter(sequences, lambda packed, i: ~repeats(packed, i)), 1, SELECTED)
        numbered = _with(F.filter(sequences, repeats), lambda again: F.when(F.size(again) > 0, _numbered(again)).otherwise(again))
        return F.slice(F.sort_array(F.concat(firsts, numbered)), 1, SELECTED)

    return _with(every, least)


def _in_text_order(least: Column) -> Column:
    """The hashes by place."""
    placed = F.transform(least, lambda packed: F.struct((packed % (1 << PLACE_BITS)).alias("place"), _code(packed).alias("code")))
    return F.transform(F.sort_array(placed), lambda s: s["code"])


def _neighbours(codes: Column) -> Column:
    pairs = F.zip_with(codes, F.slice(codes, 2, SELECTED), lambda a, b: F.xxhash64(a, b).bitwiseAND((1 << 40) - 1))
    return F.array_distinct(pairs)


def fingerprint(text: Column) -> Column:
    """The fingerprint as an array of whole numbers; a text without words has an empty one."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    least = _with(words, lambda w: F.when(F.size(w) > 0, _smallest(w)).otherwise(F.array().cast("array<bigint>")))
    return _with(_in_text_order(least), _neighbours)


def likeness(a: Column, b: Column) -> Column:
    """Share of common numbers in two fingerprints, 0 to 1; two empty ones are alike."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(print_: Column) -> Column:
    return F.array_join(F.transform(print_, lambda x: F.lower(F.hex(x))), " ")


def with_next_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns id, text and next_text: the text of the next smaller id; after the smallest, of the largest.

    Rows are dealt into ranges of ids.  The largest row of each range also
    visits the range above, where it follows the last row.  A null id counts as
    the smallest; rows that repeat an id follow each other by a hash of the text.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    key = F.coalesce(F.col("id"), F.lit(-(1 << 63)))
    count = rows.count()
    steps = max(1, count // ROWS_PER_RANGE)
    shares = [(i + 1) / steps for i in range(steps)]
    tops = sorted(set(rows.select(key.alias("key")).agg(F.percentile_approx("key", shares, 10 * steps + 1000)).first()[0] or []))
    bounds = F.array(*[F.lit(t).cast("long") for t in tops]) if tops else F.array().cast("array<bigint>")
    own = F.size(F.filter(bounds, lambda b: b < key))
    visits = F.when(F.array_contains(bounds, key), F.array(own, (own + 1) % max(1, len(tops)))).otherwise(F.array(own))
    dealt = rows.select("id", key.alias("key"), "text", F.posexplode(visits).alias("guest", "range"))
    order = Window.partitionBy("range").orderBy("guest", F.col("key").desc(), F.xxhash64("text"))
    return dealt.withColumn("next_text", F.lead("text").over(order)).where("guest = 0").select("id", "text", "next_text")
