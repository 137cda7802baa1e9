"""Exact co-occurrence counts of item pairs across baskets.

Counting pairs is the product X^T X of the basket-by-item incidence
matrix.  Instead of emitting a Spark row for every pair inside every
basket, baskets are hashed into blocks of bounded size; each block is
one ``applyInPandas`` group that counts its pairs with numpy and emits
each pair once with its block count, and a Spark aggregation adds the
block counts.  A basket holds each item once, so even the largest basket
is bounded by the number of distinct items.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("item_a", T.StringType(), False),
        T.StructField("item_b", T.StringType(), False),
        T.StructField("baskets", T.LongType(), False),
    ]
)

# Pairs held in memory before they are merged into counts, and pairs of one block.
_MERGE_AT = 4_000_000
# Up to this many item pairs per block, counts go to a dense table (bincount)
# instead of being sorted (4,000 items: a 128 MB table of int64 counts).
_DENSE_PAIRS = 16_000_000


def _merge(keys, counts, pending):
    allk = np.concatenate([keys] + pending)
    allc = np.concatenate([counts] + [np.ones(len(x), np.int64) for x in pending])
    uk, inv = np.unique(allk, return_inverse=True)
    return uk, np.bincount(inv, weights=allc).astype(np.int64)


def _count_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pair counts of one block of baskets (each basket's items are distinct)."""
    items, labels = pd.factorize(pdf["item"], sort=True)  # code order = code-point order
    baskets, _ = pd.factorize(pdf["basket"])
    order = np.lexsort((items, baskets))
    items, baskets = items[order].astype(np.int64), baskets[order]
    p = np.int64(len(labels))
    sizes = np.bincount(baskets)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    keys, counts, pending, held = np.empty(0, np.int64), np.empty(0, np.int64), [], 0
    dense = np.zeros(int(p * p), np.int64) if p * p <= _DENSE_PAIRS else None

    def merge():
        nonlocal keys, counts, pending, held
        if dense is None:
            keys, counts = _merge(keys, counts, pending)
        else:
            dense[:] += np.bincount(np.concatenate(pending), minlength=dense.size)
        pending, held = [], 0

    def add(codes):
        nonlocal held
        pending.append(codes)
        held += codes.size
        if held >= _MERGE_AT:
            merge()

    # Baskets of equal size are handled together: their items form a matrix
    # whose column pairs (i < j) are the pairs of every basket at once.
    for m in np.unique(sizes[sizes >= 2]):
        rows = starts[sizes == m]
        if m * (m - 1) // 2 > _MERGE_AT:
            # A very large basket: walk its pair triangle a few rows at a time.
            for r in rows:
                basket = items[r:r + m]
                step = max(1, _MERGE_AT // m)
                for a0 in range(0, m - 1, step):
                    a = np.arange(a0, min(a0 + step, m - 1))
                    i = np.repeat(a, m - 1 - a)
                    j = np.concatenate([np.arange(x + 1, m) for x in a])
                    add(basket[i] * p + basket[j])
            continue
        mat = items[rows[:, None] + np.arange(m)[None, :]]
        i, j = np.triu_indices(m, 1)
        step = max(1, _MERGE_AT // len(i))
        for r in range(0, len(rows), step):
            block = mat[r:r + step]
            add((block[:, i] * p + block[:, j]).ravel())
    if pending:
        merge()
    if dense is not None:
        keys = np.flatnonzero(dense).astype(np.int64)
        counts = dense[keys]
    return pd.DataFrame({"item_a": labels[keys // p], "item_b": labels[keys % p], "baskets": counts})


def pair_counts(entries: DataFrame, basket: str, item: str, min_baskets: int = 1, block_entries: int = 500_000) -> DataFrame:
    """Unordered item pairs (item_a < item_b in code-point order) found together in
    at least ``min_baskets`` baskets, with their number of baskets.

    ``entries`` holds (basket, item) rows; repeats are removed first.
    Items in fewer than ``min_baskets`` baskets cannot be in such a pair
    and are dropped before counting.
    """
    known = entries.select(F.col(basket).alias("basket"), F.col(item).alias("item")).where(
        F.col("basket").isNotNull() & F.col("item").isNotNull()
    )
    # Blocks are sized by their entries and by their pairs, which take the
    # memory: both from the rows of each basket before de-duplication, an
    # upper bound that needs no shuffle of the rows.
    size = F.col("count")
    n, pairs = known.groupBy("basket").count().agg(F.sum(size), F.sum(size.cast("double") * (size - 1) / 2)).first()
    n, pairs = n or 0, int(pairs or 0)
    distinct = known.distinct()
    if min_baskets > 1:
        frequent = distinct.groupBy("item").count().where(F.col("count") >= min_baskets).select("item")
        distinct = distinct.join(frequent, "item", "left_semi")
    blocks = max(1, -(-n // block_entries), -(-pairs // _MERGE_AT), min(distinct.sparkSession.sparkContext.defaultParallelism, -(-n // 10_000)))
    blocked = distinct.withColumn("_block", F.pmod(F.xxhash64("basket"), F.lit(blocks)))
    partial = blocked.groupBy("_block").applyInPandas(lambda pdf: _count_block(pdf), _PAIR_SCHEMA)
    return (
        partial.groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
