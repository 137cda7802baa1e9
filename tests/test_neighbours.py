"""Nearest items against brute force on small made-up baskets."""

from fractions import Fraction

from tillroll.operators import neighbours


def test_nearest_items_match_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_ITEMS", 3)
    # Baskets made up for the test: repeats, one with every item, one with a single item, nulls.
    rows = [(f"B{b}", f"P{(b * 7 + k * k) % 40:02d}") for b in range(60) for k in range(b % 11)]
    rows += [("ALL", f"P{k:02d}") for k in range(40)] + [("ONE", "P03"), ("ONLY", "alone"), ("NUL", None), (None, "P01")]
    baskets = {}
    for basket, item in rows:
        if basket and item:
            baskets.setdefault(item, set()).add(basket)
    want = set()
    for item, own in baskets.items():
        near = [(-Fraction(len(own & has) ** 2, len(own) * len(has)), other) for other, has in baskets.items() if other != item and own & has]
        want |= {(item, other, len(own & baskets[other]), rank) for rank, (_, other) in enumerate(sorted(near)[:4], 1)}
    entries = spark.createDataFrame(rows, "basket string, item string")
    got = neighbours.nearest_items(entries, "basket", "item", 4)
    assert {(r.item, r.other, r.common, r["rank"]) for r in got.collect()} == want
    assert all((r.item_baskets, r.other_baskets) == (len(baskets[r.item]), len(baskets[r.other])) for r in got.collect())


def test_two_blocks_pass_on_only_the_best_items():
    """However many pairs two blocks have, each item has at most ``k`` rows; equal ratios go to the first."""
    import numpy as np

    common = np.ones((300, 500), np.int64)
    found = [pair for part in neighbours._best(common, np.full(300, 2), np.full(500, 2), 3) for pair in zip(*part)]
    assert found == [(row, column) for row in range(300) for column in range(3)]
