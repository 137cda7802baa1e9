"""The most similar items by the baskets that hold them, exact, for any number of items.

A similarity needs the number of baskets that two items share, and nearly
every two items of a large catalog share some.  So pairs never become rows:
items are dealt into blocks, and one task at a time counts the pairs of two
blocks in a table of fixed size, reading their entries as a stream.  Of each
item it passes on only the best ``k`` of the other block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

# Items of a block, on average: two blocks have a table of 32 MB.
_BLOCK_ITEMS = 2_048
# Entries of whole baskets that are packed together.
_PACKED_ENTRIES = 1_000_000
# Pairs that are held before they are added to the table.
_HELD_PAIRS = 4_000_000


def _packed(lengths: list, items: list, blocks: int):
    """One row for every two blocks (i <= j): their entries in these baskets, as basket and place in the block."""
    lengths, items = np.concatenate(lengths), np.concatenate(items)
    baskets = np.repeat(np.arange(len(lengths)), lengths)
    block, place = items % blocks, items // blocks
    order = np.lexsort((place, baskets, block))
    entries = np.stack([baskets[order], place[order]]).astype("<i4")
    ends = np.searchsorted(block[order], np.arange(blocks + 1))
    parts = [entries[:, ends[b]:ends[b + 1]].tobytes() for b in range(blocks)]
    for i in range(blocks):
        rest = range(i, blocks)
        yield pa.RecordBatch.from_pydict(
            {"i": pa.array([i] * len(rest), pa.int32()), "j": pa.array(rest, pa.int32()),
             "left": pa.array([parts[i]] * len(rest), pa.binary()), "right": pa.array([parts[j] for j in rest], pa.binary())}
        )


def _shared(left: np.ndarray, right: np.ndarray, same: bool):
    """Places of all two items, one of each side, that are in one basket, some millions at a time."""
    first = np.arange(1, left.shape[1] + 1) if same else np.searchsorted(right[0], left[0])
    many = np.searchsorted(right[0], left[0], "right") - first
    ends = np.cumsum(many)
    start = 0
    while start < len(many):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + _HELD_PAIRS, "right")))
        n = many[start:stop]
        at = np.arange(n.sum()) + np.repeat(first[start:stop] - (ends[start:stop] - n - done), n)
        yield np.repeat(left[1, start:stop], n), right[1, at]
        start = stop


def _grown(counts: np.ndarray, shape: tuple) -> np.ndarray:
    return np.pad(counts, [(0, max(0, n - have)) for n, have in zip(shape, counts.shape)])


def _best(common: np.ndarray, own: np.ndarray, other: np.ndarray, k: int):
    """The best ``k`` columns of each row by common^2 / (own x other), ties to the first: rows, columns."""
    for start in range(0, len(own), 256):
        part = common[start:start + 256]
        share = (part * part) / np.maximum(own[start:start + 256, None] * other, 1)
        if share.shape[1] > k:
            least = np.partition(share, -k, axis=1)[:, -k, None]
            rows, columns = np.nonzero((share >= least) & (part > 0))
        else:
            rows, columns = np.nonzero(part)
        order = np.lexsort((columns, -share[rows, columns], rows))
        rows, columns = rows[order], columns[order]
        kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        yield rows[kept] + start, columns[kept]


def nearest_items(entries: DataFrame, basket: str, item: str, k: int) -> DataFrame:
    """For every item the ``k`` others nearest by cosine of their basket sets.

    ``entries`` holds (basket, item) rows; repeats and nulls don't count.
    Output: item, other, common (baskets with both), item_baskets,
    other_baskets and rank.  Ranks order by the exact ratio common^2 /
    (item_baskets x other_baskets), a correctly rounded division, so equal
    ratios tie exactly; then by the other item.
    """
    spark = entries.sparkSession
    ensure_checkpoint_dir(spark)
    known = entries.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna()
    items = known.select("item").distinct().checkpoint()
    # Enough blocks to keep all cores busy, also with few items.
    blocks = max(-(-items.count() // _BLOCK_ITEMS), int(2 * spark.sparkContext.defaultParallelism ** 0.5))
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    place = F.row_number().over(Window.partitionBy("_block").orderBy("item")) - 1
    numbered = items.withColumn("_block", block).select("item", (place * blocks + F.col("_block")).cast("int").alias("number")).checkpoint()
    baskets = known.join(numbered, "item").groupBy("basket").agg(F.collect_set("number").alias("numbers")).select("numbers")

    def pack(batches):
        lengths, items, held = [], [], 0
        for batch in batches:
            lists = batch.column(0)
            lengths.append(lists.value_lengths().to_numpy(zero_copy_only=False))
            items.append(lists.flatten().to_numpy(zero_copy_only=False))
            held += len(items[-1])
            if held >= _PACKED_ENTRIES:
                yield from _packed(lengths, items, blocks)
                lengths, items, held = [], [], 0
        if held:
            yield from _packed(lengths, items, blocks)

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i, j = (part.as_py() for part in key)
        common, own, other = np.zeros((0, 0), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for a, b in zip(batch.column("left"), batch.column("right")):
                left, right = (np.frombuffer(x.as_buffer(), "<i4").reshape(2, -1).astype(np.int64) for x in (a, b))
                n, m = (int(side[1].max(initial=-1)) + 1 for side in (left, right))
                own, other = _grown(own, (n,)), _grown(other, (m,))
                own[:n] += np.bincount(left[1], minlength=n)
                other[:m] += np.bincount(right[1], minlength=m)
                common = _grown(common, (len(own), len(other)))
                for x, y in _shared(left, right, i == j):
                    common += np.bincount(x * len(other) + y, minlength=common.size).reshape(common.shape)
        if i == j:
            common += common.T.copy()
        sides = [(i, j, common, own, other)] + ([(j, i, common.T, other, own)] if i != j else [])
        for row_block, column_block, table, rows_in, columns_in in sides:
            for rows, columns in _best(table, rows_in, columns_in, k):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in ((rows * blocks + row_block).astype(np.int32), (columns * blocks + column_block).astype(np.int32),
                                           table[rows, columns], rows_in[rows], columns_in[columns])],
                    ["number", "near", "common", "item_baskets", "other_baskets"],
                )

    packed = baskets.mapInArrow(pack, "i int, j int, left binary, right binary")
    found = packed.groupBy("i", "j").applyInArrow(count, "number int, near int, common bigint, item_baskets bigint, other_baskets bigint")
    named = found.join(numbered, "number").join(numbered.select(F.col("number").alias("near"), F.col("item").alias("other")), "near")
    share = (F.col("common") * F.col("common")).cast("double") / (F.col("item_baskets") * F.col("other_baskets")).cast("double")
    best_first = Window.partitionBy("item").orderBy(share.desc(), F.col("other").asc())
    ranked = named.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("item", "other", "common", "item_baskets", "other_baskets", "rank")
