"""How the filters of a corpus interact: what each removes in every order in which they may run.

The texts are read once, for four measures and a digest.  Which texts
repeat an earlier one takes the whole table; a counting Bloom prepass keeps
that cheap.  Tasks sketch the digests of their texts, the merged sketch
clears texts that are certainly unique, and only possible repeats are
shuffled to find the smallest id of each text.

A document's failures are a bit mask.  Counts of documents by mask add up
to every figure of every order, so no order is run.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import land
from tillroll.llm.words import text_bytes

#: A short text, few distinct words, many capitals, symbols, and the text of an earlier document.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")

_CAPITALS = bytes(range(0x41, 0x5B))
_CONTINUATION = bytes(range(0x80, 0xC0))

#: Counters in a block of the sketch; a text counts in two of one block.
COUNTERS = 64
#: Texts for each block, at which about one unique text in seventy is not cleared.
TEXTS_PER_BLOCK = 4
#: Texts that a task sketches at a time.
SKETCHED = 1_000_000


@dataclass(frozen=True)
class Limits:
    """What the filters on single texts let pass."""

    min_words: int = 50
    min_distinct_percent: int = 65
    max_capital_percent: int = 5
    symbols: bytes = b"#$%&*|"

    def failures(self, text: bytes) -> int:
        """Bit mask of the filters A to D that a text fails."""
        words = text.split()
        capitals = len(text) - len(text.translate(None, _CAPITALS))
        tests = (
            len(words) < self.min_words,
            100 * len(set(words)) < self.min_distinct_percent * len(words),
            100 * capitals > self.max_capital_percent * len(text.translate(None, _CONTINUATION)),
            len(text.translate(None, self.symbols)) < len(text),
        )
        return sum(failed << i for i, failed in enumerate(tests))


def _measured(docs: DataFrame, limits: Limits, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """id, part, failures of the single-text filters and digest of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, digests = [], []
            for text in text_bytes(batch.column(2)):
                masks.append(limits.failures(text))
                digests.append(sha256(text).digest())
            columns = [batch.column(0), batch.column(1), pa.array(masks, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "mask", "digest"])

    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), part, F.col(text_col).alias("text"))
    return land(texts.mapInArrow(measure, f"id {id_type}, part string, mask int, digest binary"), "filter-measures")


def _second(first: np.ndarray | Column, choice: np.ndarray | Column) -> np.ndarray | Column:
    """The other counter of a text, which is never the first."""
    return (first + 1 + choice % (COUNTERS - 1)) % COUNTERS


def _sketch(hashes: DataFrame, blocks: int) -> DataFrame:
    """Blocks of a counting Bloom filter: ``bits`` marks counters that reached two.

    Every task sends, for each region of blocks, its texts' places as 32-bit
    codes; a text found more than twice by a task is sent twice.  Merging a
    region adds up the codes of all tasks.
    """
    region = max(1, min(blocks // 32, 1 << 20))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sketched(parts: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(parts), return_counts=True)
            values = np.repeat(values, np.minimum(counts, 2))
            block = (values >> 12) & (blocks - 1)
            order = np.argsort(block, kind="stable")
            block, values = block[order], values[order]
            codes = ((block % region) << 12 | values & 4095).astype("<u4")
            regions, starts = np.unique(block // region, return_index=True)
            ends = [*starts[1:], len(codes)]
            pieces = pa.array([codes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(regions, pa.int64()), pieces], ["region", "codes"])

        parts, held = [], 0
        for batch in batches:
            parts.append(np.asarray(batch.column(0)))
            held += batch.num_rows
            if held >= SKETCHED:
                yield sketched(parts)
                parts, held = [], 0
        if held:
            yield sketched(parts)

    def merge(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        codes = np.frombuffer(b"".join(pieces["codes"].to_pylist()), "<u4").astype(np.int64)
        first = codes & 63
        places = np.concatenate([first, _second(first, codes >> 6 & 63)]) + np.tile(codes >> 12, 2) * COUNTERS
        counters, counts = np.unique(places, return_counts=True)
        full = counters[counts > 1]
        block, starts = np.unique(full // COUNTERS, return_index=True)
        bits = np.left_shift(np.uint64(1), (full % COUNTERS).astype(np.uint64)).view(np.int64)
        bits = np.bitwise_or.reduceat(bits, starts) if len(starts) else bits
        return pa.table({"block": pa.array(block + key[0].as_py() * region, pa.int64()), "bits": pa.array(bits, pa.int64())})

    pieces = hashes.mapInArrow(partial, "region bigint, codes binary")
    return pieces.groupBy("region").applyInArrow(merge, "block bigint, bits bigint")


def repeated_texts(texts: DataFrame) -> DataFrame:
    """The rows of a stored table whose ``digest`` a smaller ``id`` has too.

    Rows without an id neither repeat a text nor are repeated.
    """
    blocks = 1 << max(0, (texts.count() // TEXTS_PER_BLOCK).bit_length())
    hashed = texts.where(F.col("id").isNotNull()).withColumn("hash", F.xxhash64("digest"))
    sketch = land(_sketch(hashed.select("hash"), blocks), "repeat-sketch")
    first = F.col("hash").bitwiseAND(63)

    def full(counter: Column) -> Column:
        return F.call_function("shiftright", "bits", counter.cast("int")).bitwiseAND(1) == 1

    block = F.shiftright("hash", 12).bitwiseAND(blocks - 1)
    possible = (
        hashed.withColumn("block", block)
        .join(sketch, "block")
        .where(full(first) & full(_second(first, F.shiftright("hash", 6).bitwiseAND(63))))
        .select(*texts.columns)
    )
    originals = possible.groupBy("digest").agg(F.min("id").alias("id"))
    return possible.join(originals, ["digest", "id"], "left_anti")


def _order_steps() -> Column:
    """Every step of every order: the order, its number, its filter's bit and the bits before it."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for number, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            values = {"filter_order": F.lit("".join(order)), "step": F.lit(number), "bit": F.lit(bit), "before": F.lit(before)}
            steps.append(F.struct(*[value.alias(key) for key, value in values.items()]))
            before |= bit
    return F.array(*steps)


def order_report(counts: DataFrame) -> DataFrame:
    """What every step of every order does, from counts by failure mask.

    ``counts`` has ``part``, ``mask``, ``documents``, ``good`` and ``toxic``,
    one row for each mask of a part.
    """
    masks = F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("masks")
    steps = counts.groupBy("part").agg(masks).withColumn("at", F.explode(_order_steps())).select("part", "masks", "at.*")
    bit, before, zero = F.col("bit"), F.col("before"), F.lit(0).cast("bigint")

    def total(test, value=lambda x: x["documents"]) -> Column:
        return F.aggregate(F.filter("masks", test), zero, lambda total, x: total + value(x))

    def fails(x: Column) -> Column:
        return x["mask"].bitwiseAND(bit) != 0

    def reached(x: Column) -> Column:
        return x["mask"].bitwiseAND(before) == 0

    def share(x: Column) -> Column:
        # Each of a document's k failed filters removes it in one k-th of the orders.
        return x["documents"] * (F.lit(factorial(len(FILTERS))) / F.bit_count(x["mask"])).cast("bigint")

    return steps.select(
        "part",
        "filter_order",
        "step",
        total(lambda x: ~fails(x) & reached(x)).alias("kept"),
        total(lambda x: fails(x) & reached(x)).alias("removed"),
        total(lambda x: fails(x) & ~reached(x)).alias("redundant"),
        total(lambda x: x["mask"] == bit).alias("unique_fails"),
        total(lambda x: fails(x) & reached(x), lambda x: x["good"]).alias("good_lost"),
        total(lambda x: fails(x) & reached(x), lambda x: x["toxic"]).alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """For every part, order of the filters and step, the documents kept, removed and lost.

    ``labels`` marks documents by ``id_col`` as ``quality`` 1 and ``toxic``
    1; of several labels of one document, any that marks it counts.  A
    missing text is empty, a missing part has an empty name, and documents
    without an id count but have no label and no repeats.  Repeated rows
    count each time.  Texts of any length are read whole, one at a time; an
    empty table has no parts.
    """
    measured = _measured(docs, limits, id_col, text_col, part_col)
    one, less = F.lit(1).cast("bigint"), F.lit(-1).cast("bigint")
    # A repeated text moves from its mask to the one with the last filter's bit.
    moved = F.explode(
        F.array(
            F.struct(F.col("mask"), less.alias("n")),
            F.struct(F.col("mask").bitwiseOR(REPEATED).alias("mask"), one.alias("n")),
        )
    )
    moves = repeated_texts(measured).select("id", "part", moved.alias("move")).select("id", "part", "move.*")
    marked = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counts = (
        measured.select("id", "part", "mask", one.alias("n"))
        .unionByName(moves)
        .join(marked, "id", "left")
        .groupBy("part", "mask")
        .agg(
            F.sum("n").alias("documents"),
            F.coalesce(F.sum(F.col("n") * F.col("good")), F.lit(0)).alias("good"),
            F.coalesce(F.sum(F.col("n") * F.col("toxic")), F.lit(0)).alias("toxic"),
        )
    )
    return order_report(counts)
