"""Mixing of sources to target weights by weighted fair queueing.

All work is done by DataFrame operations on narrow rows; texts are read
once to count their words.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import land
from tillroll.llm.words import column_words

#: Slices of each source in which running totals are taken side by side.
SLICES = 4096


def _source_targets(sizes: DataFrame, weights: list[int], max_repeats: int) -> DataFrame:
    """(of_source, source_size, weight, target), one row for each source.

    The whole size is shared by weight.  No target exceeds ``max_repeats``
    times its source's size; what is left over goes to the others by
    weight.  With sources in ascending order of that limit per weight, the
    ones before some place are at their limit and the rest share evenly.
    """
    sources = sizes.groupBy(F.col("source").alias("of_source")).agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("of_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * max_repeats
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("of_source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(by_limit), F.lit(0))
    rest_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", rest / rest_weight)
        .withColumn("share", F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything))
        .select(
            "of_source",
            "source_size",
            "weight",
            F.least(F.col("limit").cast("double"), F.col("share") * F.col("weight")).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How often the mix takes each document.

    Sources in code point order, null last, weigh ``weights`` in turn and
    together fill a budget of as many words as all documents have.  Every
    source is shuffled and queued up to ``max_repeats`` times; a copy's
    virtual finish time is the number of words of its source up to its
    end, divided by the source's weight.  All copies are sorted by that
    time over the whole cluster and taken until the budget is full.

    Returns ``id_col``, ``source_col``, ``size`` (words), ``source_size``,
    ``target`` (words of the source), ``copies`` and ``taken`` (words).
    The same input gives the same mix.  Rows that repeat an id within a
    source are taken or left together and give one row with their total
    size.  Texts without words take no room: they keep one copy.
    """
    sizes = land(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.size(column_words(F.col(text_col))).cast("long").alias("size"))
        .groupBy("id", "source")
        .agg(F.sum("size").alias("size")),
        "mix-sizes",
    )
    targets = land(_source_targets(sizes, list(weights), max_repeats), "mix-targets")

    # A document's place in its source is a hash; slices of the hash range
    # get their running totals side by side, however large a source is.
    place = F.xxhash64(F.lit(seed), F.col("id"))
    queued = sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source").withColumns(
        {"place": place, "slice": F.shiftrightunsigned(place, 64 - SLICES.bit_length() + 1)}
    )
    in_source = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        queued.groupBy("source", "slice")
        .agg(F.sum("size").alias("slice_size"))
        .select(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"), F.coalesce(F.sum("slice_size").over(in_source), F.lit(0)).alias("before"))
    )
    in_slice = Window.partitionBy("source", "slice").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0)
    finish = (F.col("copy") * F.col("source_size") + F.col("through")) / F.col("weight")
    copies = (
        queued.withColumn("through", F.sum("size").over(in_slice))
        .join(slices, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
        .withColumn("through", F.col("through") + F.col("before"))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .select("id", "source", "size", "source_size", "target", "copy", finish.alias("finish"))
    )
    order = ["finish", "source", "id", "copy"]
    queue = land(copies.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "mix-queue")

    # Running totals over the whole queue: one row for each part, then inside the parts.
    before = Window.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        queue.groupBy(F.col("part").alias("of_part"))
        .agg(F.sum("size").alias("part_size"))
        .select("of_part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("before"), F.sum("part_size").over(Window.partitionBy()).alias("queued"))
    )
    in_part = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    budget = F.col("queued") / max_repeats
    taken = (F.col("before") + F.sum("size").over(in_part) <= budget) & ((F.col("size") > 0) | (F.col("copy") == 0))
    return (
        queue.join(parts, F.col("part") == F.col("of_part"))
        .withColumn("take", taken.cast("long"))
        .groupBy("id", "source")
        .agg(
            F.first("size").alias("size"),
            F.first("source_size").alias("source_size"),
            F.first("target").alias("target"),
            F.sum("take").alias("copies"),
        )
        .withColumn("taken", F.col("copies") * F.col("size"))
        .withColumnsRenamed({"id": id_col, "source": source_col})
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The documents themselves, each as often as the mix takes it, with their own columns."""
    plan = mix_sources(docs, id_col=id_col, source_col=source_col, **options)
    plan = plan.where(F.col("copies") > 0).select(F.col(id_col).alias("mix_id"), F.col(source_col).alias("mix_source"), F.col("copies").cast("int").alias("mix_copies"))
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row")[id_col].eqNullSafe(F.col("mix_id")) & F.col("row")[source_col].eqNullSafe(F.col("mix_source"))
    return rows.join(plan, same).select("row", F.explode(F.array_repeat(F.lit(1), F.col("mix_copies")))).select("row.*")
