"""Dense surrogate keys, basket pairs and frequent itemsets against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from salesmart.operators import itemsets
from salesmart.operators.keys import dense_keys
from salesmart.session import reliable_checkpoint


def test_dense_keys_follow_code_points(spark):
    rnd = random.Random(3)
    # Made-up store names: mixed case, accents and inner spaces order by code point.
    names = [f"S{rnd.randint(0, 3000)}" for _ in range(4000)] + ["b", "B", "É", "a b", "a  b"]
    df = spark.createDataFrame([(n, n[:2]) for n in names], "Store string, City string")
    keys, n = dense_keys(df, ["Store", "City"], "StoreID", "STR_%03d")
    a = sorted(tuple(r) for r in keys.collect())
    assert n == len(set((n, n[:2]) for n in names))
    expected = sorted(set((n, n[:2]) for n in names), key=lambda t: (t[0].encode(), t[1].encode()))
    by_key = {(s, c): k for k, s, c in a}
    assert [by_key[t] for t in expected] == [f"STR_{i:03d}" for i in range(1, len(expected) + 1)]


def _baskets():
    rnd = random.Random(7)
    menu = [f"P{i}" for i in range(12)]
    baskets = {}
    for order in range(400):
        pool = menu[: rnd.choice([4, 6, 12])]
        k = min(len(pool), rnd.choice([1, 1, 2, 2, 3, 4, 6]))
        baskets[order] = set(rnd.sample(pool, k))
    baskets[999] = set(menu)  # one order holding the whole menu
    return baskets


def test_pair_counts_match_brute_force(spark):
    baskets = _baskets()
    items = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps], "OrderID long, Product string")
    got = {(r["a"], r["b"]): (r["orders"], r["support"], r["lift"]) for r in
           itemsets.pair_counts(items, "OrderID", "Product", "a", "b").collect()}
    n = len(baskets)
    single = Counter(p for ps in baskets.values() for p in ps)
    pairs = Counter(pair for ps in baskets.values() for pair in itertools.combinations(sorted(ps), 2))
    assert set(got) == set(pairs)
    for (a, b), c in pairs.items():
        orders, support, lift = got[(a, b)]
        assert orders == c
        assert support == pytest.approx(c / n)
        assert lift == pytest.approx((c / n) / ((single[a] / n) * (single[b] / n)))


def test_frequent_itemsets_match_brute_force(spark):
    baskets = _baskets()
    items = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps], "OrderID long, Product string")
    min_support = 0.02
    got = {tuple(r["items"]): r["orders"] for r in itemsets.frequent_itemsets(items, "OrderID", "Product", min_support).collect()}
    n = len(baskets)
    want = {}
    menu = sorted({p for ps in baskets.values() for p in ps})
    for size in range(1, len(menu) + 1):
        found = False
        for combo in itertools.combinations(menu, size):
            c = sum(1 for ps in baskets.values() if set(combo) <= ps)
            if c >= min_support * n:
                want[combo] = c
                found = True
        if not found:
            break
    assert got == want


def test_equal_baskets_count_as_one_row(spark, monkeypatch):
    written = []

    def counting(df):
        kept = reliable_checkpoint(df)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(itemsets, "reliable_checkpoint", counting)
    # Every basket holds the same three items, each of them twice.
    items = spark.range(6000).selectExpr("id % 1000 AS basket", "concat('P', id DIV 1000 % 3) AS item")
    got = {tuple(r["items"]): r["orders"] for r in itemsets.frequent_itemsets(items, "basket", "item", 0.5).collect()}
    assert got == {combo: 1000 for k in (1, 2, 3) for combo in itertools.combinations(["P0", "P1", "P2"], k)}
    assert max(written) < 10


def test_dense_keys_many_buckets(spark, monkeypatch):
    from salesmart.operators import keys as keys_module

    monkeypatch.setattr(keys_module, "KEYS_PER_BUCKET", 97)
    rnd = random.Random(11)
    values = sorted({rnd.randint(0, 10**6) for _ in range(5000)})
    df = spark.createDataFrame([(f"{v:07d}",) for v in values], "k string")
    dim, n = dense_keys(df, ["k"], "id", "K%05d")
    got = dict((r["k"], r["id"]) for r in dim.collect())
    assert n == len(values)
    assert [got[f"{v:07d}"] for v in values] == [f"K{i:05d}" for i in range(1, len(values) + 1)]
