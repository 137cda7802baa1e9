"""Ranking operators: top-k with ties, globally and per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose value ranks in the top ``k`` (descending), ties at the cut kept.

    rank = 1 + the number of rows with a strictly larger value.  Rows with
    a null value are left out.

    The k-th largest value is found with a distributed top-k
    (``TakeOrderedAndProject``: each partition keeps k rows), and only the
    single cut value reaches the Spark driver.  Every row ranked within
    ``k`` has a value at or above the cut, so the final rank is computed
    over the output rows only, never over the whole input.
    """
    ranked = df.where(F.col(value).isNotNull())
    cut_rows = ranked.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("cut")).collect()
    cut = cut_rows[0]["cut"] if cut_rows else None
    if cut is None:
        return ranked.withColumn(rank_col, F.lit(None).cast("int")).where(F.lit(False))
    kept = ranked.where(F.col(value) >= F.lit(cut))
    w = Window.orderBy(F.col(value).desc())
    return kept.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def top_k_with_ties_per_group(df: DataFrame, group: list, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Per group, rows ranked within the top ``k`` by ``value`` descending, ties kept.

    Spark plans ``rank() <= k`` with a window group limit, so every
    partition trims its rows to the per-group top k before the shuffle.
    Rows with a null value are left out.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return (
        df.where(F.col(value).isNotNull())
        .withColumn(rank_col, F.rank().over(w))
        .where(F.col(rank_col) <= k)
    )


def with_strictly_smaller(df: DataFrame, value: str, out: str):
    """Add ``out`` = number of rows of ``df`` whose ``value`` is strictly smaller.

    Returns ``(frame, row_count)``.  This is a global rank computed without
    a single-partition window:

    1. range-partition on ``value`` and sort each partition (equal values
       always land in one partition), and checkpoint the result to the
       shared checkpoint folder so both passes see the same partitions;
    2. count rows per partition (one small row per partition reaches the
       Spark driver) and turn the counts into partition offsets;
    3. in each partition, a row's rank is its partition's offset plus the
       position of the first row holding its value, computed on Arrow
       batches with numpy.

    ``value`` must not be null.
    """
    import numpy as np
    from pyspark.sql import types as T

    from tillroll.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    staged = (
        df.repartitionByRange(F.col(value))
        .sortWithinPartitions(F.col(value))
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r["_pid"], r["count"]) for r in staged.groupBy("_pid").count().collect())
    offsets, running = {}, 0
    for pid, c in counts:
        offsets[pid] = running
        running += c

    out_schema = T.StructType(
        [f for f in staged.schema.fields if f.name != "_pid"] + [T.StructField(out, T.LongType(), False)]
    )

    def rank_partition(batches):
        seen, prev_first, prev_val, has_prev = 0, 0, None, False
        for pdf in batches:
            if pdf.empty:
                continue
            base = offsets[int(pdf["_pid"].iloc[0])]
            v = pdf[value].to_numpy()
            n = len(v)
            new = np.ones(n, dtype=bool)
            if n > 1:
                new[1:] = v[1:] != v[:-1]
            if has_prev and v[0] == prev_val:
                new[0] = False
            idx = np.arange(seen, seen + n, dtype=np.int64)
            first = np.maximum.accumulate(np.where(new, idx, prev_first))
            prev_val, prev_first, has_prev = v[-1], int(first[-1]), True
            seen += n
            res = pdf.drop(columns=["_pid"])
            res[out] = first + base
            yield res

    return staged.mapInPandas(rank_partition, out_schema), running


def with_larger_sum(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = the sum of ``value`` over all rows with a strictly larger one; null where ``value`` is.

    A weighted prefix sum in global order, without a task that sees every
    row.  Rows are first summed for each distinct value, so any number of
    ties is one row.  These are range-partitioned, and each partition adds
    the totals of those before it to its own running sum.
    """
    from tillroll.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    values = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("_value")).agg(F.sum(value).alias("_sum"))
    # The partitions must stay as they are for both passes.
    ranged = values.repartitionByRange(F.col("_value").desc()).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").agg(F.sum("_sum").alias("_total"))
    parts = parts.select("_part", F.sum("_total").over(earlier.orderBy("_part")).alias("_before"))
    inside = F.sum("_sum").over(earlier.partitionBy("_part").orderBy(F.col("_value").desc()))
    zero = F.lit(0).cast(values.schema["_sum"].dataType)
    larger = ranged.withColumn("_inside", inside).join(parts, "_part")
    larger = larger.select("_value", (F.coalesce("_before", zero) + F.coalesce("_inside", zero)).alias(out))
    return df.join(larger, df[value] == larger["_value"], "left").drop("_value")
