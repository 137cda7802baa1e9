"""Basket operators against brute force on small made-up baskets."""

import itertools
import re
from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators.pairs import pair_counts
from tillroll.plans import baskets
from tillroll.schema import LANDED_SCHEMA


def test_pair_counts_match_brute_force(spark):
    # Baskets made up for the test: repeats, a large basket, a singleton, null items.
    rows = []
    for b in range(300):
        items = [f"P{(b * 7 + k * 3) % 23:02d}" for k in range(b % 9)]
        rows += [(f"B{b}", i) for i in items] + [(f"B{b}", i) for i in items[:1]]
    rows += [("BIG", f"P{k:02d}") for k in range(23)] + [("ONE", "P00"), ("NUL", None), (None, "P01")]
    df = spark.createDataFrame(rows, "basket string, item string")
    expected = Counter()
    grouped = {}
    for b, i in rows:
        if b is not None and i is not None:
            grouped.setdefault(b, set()).add(i)
    for items in grouped.values():
        for a, c in itertools.combinations(sorted(items), 2):
            expected[(a, c)] += 1
    for minimum in (1, 5):
        got = {(r.item_a, r.item_b): r.baskets for r in pair_counts(df, "basket", "item", minimum, block_entries=100).collect()}
        assert got == {k: v for k, v in expected.items() if v >= minimum}


def _lines(spark, invoices):
    rows = []
    for inv, items in invoices:
        for it in items:
            rows.append((inv, it, None, 1, None, 1.0, 1, "X", None))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_frequent_itemsets_and_rules_match_brute_force(spark):
    # Invoices made up for the test; cancellations are not baskets.
    invoices = [(f"{n}", items) for n, items in enumerate(
        [["A", "B", "C"], ["A", "B"], ["A", "C"], ["B", "C"], ["A", "B", "C"], ["D"], ["A"], ["A", "B", "D"]] * 5)]
    invoices.append(("C999", ["A", "B", "C", "D"]))
    lines = _lines(spark, invoices)
    sales = [set(items) for inv, items in invoices if inv[0].isdigit()]
    n = len(sales)
    support = 0.3
    freq = {}
    for size in range(1, 5):
        for combo in itertools.combinations("ABCD", size):
            f = sum(1 for s in sales if set(combo) <= s)
            if f >= support * n:
                freq[combo] = f
    got = {tuple(r.items): r.freq for r in baskets.frequent_itemsets(lines, support).collect()}
    assert got == freq
    rules = {(tuple(r.antecedent), r.consequent): r for r in baskets.association_rules(lines, support, 0.6).collect()}
    want = {}
    for combo, f in freq.items():
        for c in combo:
            ante = tuple(x for x in combo if x != c)
            if ante and f / freq[ante] >= 0.6:
                want[(ante, c)] = (f / freq[ante], f / freq[ante] / (freq[(c,)] / n), f / n)
    assert set(rules) == set(want)
    for k, (conf, lift, sup) in want.items():
        r = rules[k]
        assert abs(r.confidence - conf) < 1e-9 and abs(r.lift - lift) < 1e-9 and abs(r.support - sup) < 1e-9


def test_communities_split_disconnected_groups(spark):
    # Invoices made up for the test: two groups of products never bought together.
    invoices = [(f"{n}", ["A", "B", "C"]) for n in range(12)] + [(f"{100 + n}", ["X", "Y"]) for n in range(12)]
    invoices += [("500", ["Z"])]
    got = {r.StockCode: r for r in baskets.product_copurchase_communities(_lines(spark, invoices), 10).collect()}
    assert got["A"].community == got["B"].community == got["C"].community
    assert got["X"].community == got["Y"].community != got["A"].community
    assert got["Z"].community == "Z" and got["Z"].community_size == 1
    assert got["A"].community_size == 3


def test_similarity_is_symmetric_and_ranked(spark, small_dir):
    from tillroll.sources.tables import read_lines

    top = baskets.product_similarity_top10(read_lines(spark, small_dir))
    rows = top.collect()
    sim = {(r.StockCode, r.other): r.similarity for r in rows}
    for (a, b), s in sim.items():
        if (b, a) in sim:
            assert abs(sim[(b, a)] - s) < 1e-12
    assert top.groupBy("StockCode").agg(F.max("rank").alias("m")).where(F.col("m") > 10).count() == 0


def test_block_counter_walks_large_baskets_in_tiles(monkeypatch):
    import pandas as pd

    import tillroll.operators.pairs as pairs

    monkeypatch.setattr(pairs, "_MERGE_AT", 50)
    rows = [("B1", f"I{k:03d}") for k in range(40)] + [("B2", f"I{k:03d}") for k in range(0, 40, 3)] + [("B3", "I001"), ("B3", "I002")]
    got = pairs._count_block(pd.DataFrame(rows, columns=["basket", "item"]))
    grouped = {}
    for b, i in rows:
        grouped.setdefault(b, set()).add(i)
    expected = Counter()
    for items in grouped.values():
        for a, c in itertools.combinations(sorted(items), 2):
            expected[(a, c)] += 1
    assert dict(zip(zip(got.item_a, got.item_b), got.baskets)) == dict(expected)


def test_block_counter_sparse_path(monkeypatch):
    import pandas as pd

    import tillroll.operators.pairs as pairs

    monkeypatch.setattr(pairs, "_DENSE_PAIRS", 10)
    rows = [(f"B{b}", f"I{(b * 5 + k) % 17:02d}") for b in range(60) for k in range(b % 6)]
    got = pairs._count_block(pd.DataFrame(rows, columns=["basket", "item"]))
    grouped = {}
    for b, i in rows:
        grouped.setdefault(b, set()).add(i)
    expected = Counter()
    for items in grouped.values():
        for a, c in itertools.combinations(sorted(items), 2):
            expected[(a, c)] += 1
    assert dict(zip(zip(got.item_a, got.item_b), got.baskets)) == dict(expected)


def test_blocks_are_bounded_by_their_pairs(spark, monkeypatch):
    """Few entries can have many pairs: 40 baskets of 30 items have 1,200 entries and 17,400 pairs."""
    import tillroll.operators.pairs as pairs

    rows = [(f"B{b}", f"I{k:02d}") for b in range(40) for k in range(30)]
    entries = spark.createDataFrame(rows, "basket string, item string")
    whole = pair_counts(entries, "basket", "item")
    monkeypatch.setattr(pairs, "_MERGE_AT", 1_000)
    parted = pair_counts(entries, "basket", "item")
    assert parted.count() == whole.count() == 435 and {r.baskets for r in parted.collect()} == {40}
    blocks = [int(n) for n in re.findall(r"pmod\(xxhash64\(basket[^)]*\), (\d+)\)", parted._jdf.queryExecution().toString())]
    assert blocks and min(blocks) >= 18
