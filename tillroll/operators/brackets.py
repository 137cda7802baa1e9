"""Units opened and closed in order, last opened first closed: what stays open."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def units_left_open(events: DataFrame, key: list[str], section: str, order: list[str | Column], delta: str, out: str) -> DataFrame:
    """Add ``out``: of the units that a row opens, how many no later row closes.

    ``delta`` holds the units that a row opens, or, below zero, closes.  A
    row closes the units opened last before it; what finds nothing open is
    dropped.  ``order`` sorts the rows of a ``key`` and must agree with the
    ascending ``section``.

    The open units form a running sum with a floor at zero.  Its lowest
    value from a row on tells how many of the row's units are never
    reached, so no row is matched with another.  The sums run within one
    section of a key and are carried from section to section over one row
    for each, so a key with most of the rows is spread over many tasks.
    """
    rows = Window.partitionBy(*key, section).orderBy(*order)
    so_far = rows.rowsBetween(Window.unboundedPreceding, 0)
    summed = events.withColumn("_sum", F.sum(delta).over(so_far)).withColumn("_low", F.least(F.min("_sum").over(so_far), F.lit(0)))

    sections = Window.partitionBy(*key).orderBy(section)
    before, after = sections.rowsBetween(Window.unboundedPreceding, -1), sections.rowsBetween(1, Window.unboundedFollowing)
    zero = F.lit(0)
    carried = (
        # The sum of all rows and its lowest value, both from the section's start.
        summed.groupBy(*key, section)
        .agg(F.sum(delta).alias("_total"), F.min("_low").alias("_lowest"))
        .withColumn("_base", F.coalesce(F.sum("_total").over(before), zero))
        .withColumn("_floor", F.coalesce(F.min(F.col("_base") + F.col("_lowest")).over(before), zero))
        .withColumn("_start", F.col("_base") - F.least("_floor", zero))
        .withColumn("_later", F.min(F.greatest(F.col("_start") + F.col("_lowest"), zero)).over(after))
        .select(*key, section, "_start", "_later")
    )
    # Open units after each row: carried over from the start unless the floor was met since.
    level = F.greatest(F.col("_start") + F.col("_sum"), F.col("_sum") - F.col("_low"))
    lowest = F.least(F.min("_level").over(rows.rowsBetween(0, Window.unboundedFollowing)), "_later")
    left = F.greatest(F.least(F.col(delta), lowest - (F.col("_level") - F.col(delta))), zero)
    return summed.join(carried, [*key, section]).withColumn("_level", level).withColumn(out, left).select(*events.columns, out)
