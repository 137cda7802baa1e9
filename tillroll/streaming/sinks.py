"""Idempotent micro-batch tables and how to read them back."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_writer(table: str, transform=None):
    """A ``foreachBatch`` function writing each batch to ``<table>/batch_id=<n>`` (replay-safe)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    return write


def read_appended(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """All rows appended to a micro-batch table, without the batch column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.option("basePath", table).parquet(f"{table.rstrip('/')}/batch_id=*")
    return df.drop("batch_id")


def read_latest(spark: SparkSession, table: str, keys: list) -> DataFrame:
    """The latest version of every key of an update-mode micro-batch table.

    Rows are versions of per-key results; the one from the highest batch
    wins.  The window runs per key over that key's few versions.
    """
    df = spark.read.option("basePath", table).parquet(f"{table.rstrip('/')}/batch_id=*")
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v", "batch_id")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def run_collecting_progress(query: StreamingQuery, poll_seconds: float = 0.5) -> list:
    """Run an ``availableNow`` query to its end and return the progress of every batch.

    Spark keeps only the most recent progress reports, so they are read
    while the query runs and merged by batch id.
    """
    seen = {}
    while True:
        for p in query.recentProgress:
            seen[p.batchId] = p
        if query.awaitTermination(poll_seconds):
            break
    for p in query.recentProgress:
        seen[p.batchId] = p
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return [seen[b] for b in sorted(seen)]
