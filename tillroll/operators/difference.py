"""What changed between two states of a table with a key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_difference(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Each key's row with ``change``: added, changed, unchanged or removed.

    Rows are those of ``after``, for removed keys those of ``before``.  Null
    keys and values equal each other.  A key may occur once on each side.
    Both sides go through one aggregation, so a null key needs no special join.
    """
    values = F.struct(F.lit(True).alias("_found"), *[c for c in after.columns if c not in key])
    nothing = F.lit(None)
    sides = before.select(*key, values.alias("_old"), nothing.alias("_new")).unionByName(
        after.select(*key, nothing.alias("_old"), values.alias("_new"))
    )
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged")
        .otherwise("changed")
    )
    rows = sides.groupBy(*key).agg(F.first("_old", ignorenulls=True).alias("_old"), F.first("_new", ignorenulls=True).alias("_new"))
    rows = rows.select(*key, F.coalesce("_new", "_old").alias("_row"), change.alias("change"))
    return rows.select(*key, "_row.*", "change").select(*after.columns, "change")
