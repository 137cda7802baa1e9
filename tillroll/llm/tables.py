"""Intermediate tables under the cluster's shared folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import scratch_path


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage, so lost executors never cause the work behind
    the table to run again, and it gives Spark the table's true size, so
    a later join broadcasts it only if it is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def has_few_rows(df: DataFrame, max_rows: int = 1_000_000) -> bool:
    """Whether a landed table has at most ``max_rows``, of which no more are read."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a landed table of narrow rows for broadcast if it has at most ``max_rows``.

    Larger tables are left to an ordinary join.
    """
    return F.broadcast(df) if has_few_rows(df, max_rows) else df
