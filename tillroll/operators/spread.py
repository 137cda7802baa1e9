"""Spread a small input over the cluster before CPU-heavy row work."""

from pyspark.sql import DataFrame


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when it has few partitions for them.

    A file with one row group is read by one task; parsing its rows (JSON,
    spreadsheets) would then run on one core.  A file of some size is split
    for every core, yet one split gets the whole row group and the others
    nothing, so as many partitions as cores don't tell that the rows are
    spread.  Large inputs have several full splits for each core and are
    returned unchanged, so they are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    if partitions < cores:
        return df.repartition(cores)
    return df.repartition(4 * cores) if partitions < 4 * cores else df
