"""Inputs whose partitions don't tell how their rows are spread."""

from pyspark.sql import functions as F

from tillroll.operators.spread import spread_small_input


def test_rows_of_one_split_are_dealt_to_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    # As many partitions as cores, and all rows in one of them, as with a file of one row group.
    one_full = spark.range(1_000).repartition(cores, F.lit(1))
    assert one_full.rdd.getNumPartitions() == cores
    spread = spread_small_input(one_full)
    counts = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(counts) >= cores and max(counts) < 500
