"""Streaming versions of the line jobs.

Each ``start_*`` function starts a query over a landing folder and returns
it; each ``run_*`` function runs it until the folder is drained
(``availableNow``), then returns the result table.  Stopping a query at
any point and running it again with the same checkpoint continues where
it stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import subtotal, to_money
from tillroll.plans.products import frequent_in_sketch, product_line_sketch
from tillroll.schema import LANDED_FIELDS, LANDED_SCHEMA
from tillroll.sources import documents, workbooks
from tillroll.streaming.sinks import batch_writer, read_appended, read_latest, run_available, run_collecting_progress

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("inserted_at", T.TimestampNTZType()),
    ]
)
WORKBOOK_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _epoch_ntz():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_event_time(wall_clock):
    """A TIMESTAMP_NTZ wall-clock time as a TIMESTAMP at the same instant in UTC.

    Watermarks need TIMESTAMP; this conversion does not depend on the
    session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), wall_clock))


def as_wall_clock(event_time):
    """Inverse of ``as_event_time``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(event_time), _epoch_ntz())


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A file stream of Parquet files landing in ``folder``, oldest file first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _start(df: DataFrame, table: str, checkpoint: str, mode: str, transform=None, name: str = None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(batch_writer(table, transform)).trigger(availableNow=True)
    return writer.start() if name is None else writer.queryName(name).start()


# Running totals per invoice ----------------------------------------------------

def invoice_totals(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: net units, exact total and line count per invoice."""
    return lines.groupBy("InvoiceNo").agg(
        F.sum("Quantity").alias("nb_elements"),
        F.sum(subtotal()).alias("_total"),
        F.count("*").alias("lines"),
    )


def _invoice_totals_out(batch: DataFrame) -> DataFrame:
    return batch.select("InvoiceNo", "nb_elements", to_money(F.round("_total", 3)).alias("total"), "lines")


def start_invoice_totals(spark, folder, table, checkpoint, files_per_batch=1):
    lines = read_stream(spark, folder, LANDED_SCHEMA, files_per_batch)
    return _start(invoice_totals(lines), table, checkpoint, "update", _invoice_totals_out)


def run_invoice_totals(spark, folder, table, checkpoint, files_per_batch=1) -> DataFrame:
    run_available(start_invoice_totals(spark, folder, table, checkpoint, files_per_batch))
    return read_latest(spark, table, ["InvoiceNo"])


# Hourly revenue ------------------------------------------------------------------

def hourly_revenue(lines: DataFrame) -> DataFrame:
    """Streaming aggregate of revenue and lines per tumbling hour of invoice time.

    Without a watermark every hour stays open, so lines landing weeks
    late still update their hour; the state is one row per hour.
    """
    return (
        lines.where(F.col("InvoiceDate").isNotNull())
        .groupBy(F.window("InvoiceDate", "1 hour").alias("w"))
        .agg(F.sum(subtotal()).alias("_rev"), F.count("*").alias("lines"))
    )


def _hourly_out(batch: DataFrame) -> DataFrame:
    start, end = F.col("w.start"), F.col("w.end")
    if dict(batch.select("w.start").dtypes)["start"] == "timestamp":
        start, end = as_wall_clock(start), as_wall_clock(end)
    return batch.select(
        start.alias("window_start"),
        end.alias("window_end"),
        to_money(F.col("_rev")).alias("revenue"),
        "lines",
    )


def start_hourly_revenue(spark, folder, table, checkpoint, files_per_batch=1):
    lines = read_stream(spark, folder, LANDED_SCHEMA, files_per_batch)
    return _start(hourly_revenue(lines), table, checkpoint, "update", _hourly_out)


def run_hourly_revenue(spark, folder, table, checkpoint, files_per_batch=1) -> DataFrame:
    run_available(start_hourly_revenue(spark, folder, table, checkpoint, files_per_batch))
    return read_latest(spark, table, ["window_start"])


# Hourly revenue with a bounded wait ---------------------------------------------------

def hourly_revenue_with_watermark(lines: DataFrame, delay: str) -> DataFrame:
    """Hourly revenue where an hour closes once invoice time passes it by ``delay``;
    lines older than the watermark are dropped by Spark and counted in its progress."""
    return (
        lines.where(F.col("InvoiceDate").isNotNull())
        .withColumn("_event", as_event_time(F.col("InvoiceDate")))
        .withWatermark("_event", delay)
        .groupBy(F.window("_event", "1 hour").alias("w"))
        .agg(F.sum(subtotal()).alias("_rev"), F.count("*").alias("lines"))
    )


def run_late_line_drop(spark, folder, table, checkpoint, delay="2 days", files_per_batch=1) -> DataFrame:
    """Closed hours (append mode) plus the number of lines dropped as too late.

    Returns window_start, window_end, revenue, lines of every closed hour,
    and one extra row with null window bounds whose ``lines`` is the number
    of dated lines dropped behind the watermark so far.  That count is
    exact: every dated line that arrived (counted per batch with
    ``observe`` and kept in ``<table>-arrivals/batch_id=<n>``, so the
    counts add up across restarts) is either in a closed hour, in an hour
    still open in the query's state (read with Spark's state-store
    reader), or dropped.
    """
    lines = read_stream(spark, folder, LANDED_SCHEMA, files_per_batch).observe(
        "arrivals", F.count(F.when(F.col("InvoiceDate").isNotNull(), 1)).alias("dated")
    )
    q = _start(hourly_revenue_with_watermark(lines, delay), table, checkpoint, "append", _hourly_out)
    arrivals = f"{table.rstrip('/')}-arrivals"
    for p in run_collecting_progress(q):
        metrics = p.observedMetrics.get("arrivals")
        dated = metrics["dated"] if metrics is not None else 0
        spark.createDataFrame([(p.batchId, dated)], "batch long, dated long").write.mode("overwrite").parquet(
            f"{arrivals}/batch_id={p.batchId}"
        )
    closed = read_appended(spark, table)
    arrived = read_appended(spark, arrivals).agg(F.coalesce(F.sum("dated"), F.lit(0)).alias("n"))
    open_hours = spark.read.format("statestore").load(checkpoint).agg(
        F.coalesce(F.sum("value.count"), F.lit(0)).alias("n")
    )
    closed_lines = closed.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("n"))
    dropped = arrived.select(
        (F.col("n") - closed_lines.scalar() - open_hours.scalar()).cast("bigint").alias("lines")
    )
    marker = dropped.select(
        F.lit(None).cast("timestamp_ntz").alias("window_start"),
        F.lit(None).cast("timestamp_ntz").alias("window_end"),
        F.lit(None).cast("double").alias("revenue"),
        "lines",
    )
    return closed.unionByName(marker)


# First purchase per customer --------------------------------------------------------

def first_purchases(lines: DataFrame) -> DataFrame:
    """Each customer's earliest purchase line (date, then invoice number) of these lines."""
    sales = lines.where(
        F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull() & ~F.col("InvoiceNo").startswith("C")
    )
    first = F.min(F.struct("InvoiceDate", "InvoiceNo")).alias("_first")
    return sales.groupBy("CustomerID").agg(first).select(
        "CustomerID", F.col("_first.InvoiceNo").alias("first_invoice"), F.col("_first.InvoiceDate").alias("first_date")
    )


def run_first_purchase(spark, folder, table, checkpoint, files_per_batch=1) -> DataFrame:
    """Emits a customer when first seen and again only if an earlier (late) purchase lands.

    What was emitted before is the job's memory: a batch is first reduced to
    one row for each customer, and of these only rows earlier than the
    emitted ones are written.  A batch that is run again after a stop
    overwrites its own rows and looks only at those of the batches before it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        found = first_purchases(batch)
        if batch_id > 0:
            emitted = spark.read.option("basePath", table).parquet(f"{table.rstrip('/')}/batch_id=*").where(F.col("batch_id") < batch_id)
            known = emitted.groupBy("CustomerID").agg(F.min(F.struct("first_date", "first_invoice")).alias("_known"))
            earlier = F.col("_known").isNull() | (F.struct("first_date", "first_invoice") < F.col("_known"))
            found = found.join(known, "CustomerID", "left").where(earlier).drop("_known")
        found.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    lines = read_stream(spark, folder, LANDED_SCHEMA, files_per_batch)
    query = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True)
    run_available(query.start())
    return read_latest(spark, table, ["CustomerID"])


# Products on many lines --------------------------------------------------------------

def run_heavy_hitters(spark, folder, table, checkpoint, min_share=0.01, files_per_batch=1) -> DataFrame:
    """Products on at least ``min_share`` of the lines landed so far; every batch publishes the list anew.

    The state is one sketch of fixed size.  A batch's list is one row of
    the table, so an empty list replaces the one before it too.
    """
    lines = read_stream(spark, folder, LANDED_SCHEMA, files_per_batch)
    current = frequent_in_sketch(min_share).alias("products")
    run_available(_start(product_line_sketch(lines), table, checkpoint, "complete", lambda b: b.select("lines", current)))
    published = spark.read.option("basePath", table).parquet(f"{table.rstrip('/')}/batch_id=*")
    return published.agg(F.max_by("products", "batch_id").alias("products")).select(F.inline("products"))


# Distinct lines ----------------------------------------------------------------------

def distinct_line_stream(lines: DataFrame, delay: str) -> DataFrame:
    """Drop repeated lines as they land.

    Repeats are equal in every column, loaded_at included, so with the
    stream in landing order a watermark on loaded_at bounds the state:
    a row is remembered until landing time has moved ``delay`` past it.
    """
    landed = lines.withColumn("_landed", as_event_time(F.col("loaded_at"))).withWatermark("_landed", delay)
    return landed.dropDuplicates([*LANDED_FIELDS, "_landed"])


def run_line_dedup(spark, folder, table, checkpoint, delay="1 day", files_per_batch=1) -> DataFrame:
    lines = read_stream(spark, folder, LANDED_SCHEMA, files_per_batch)
    run_available(_start(distinct_line_stream(lines, delay), table, checkpoint, "append", lambda b: b.drop("_landed")))
    return read_appended(spark, table, LANDED_SCHEMA)


# Stored documents to typed lines ---------------------------------------------------------

def run_document_ingest(spark, folder, lines_table, quarantine_table, checkpoint, files_per_batch=1) -> DataFrame:
    """Classify each arriving document; accepted ones go to the lines table, rejected to quarantine."""
    docs = read_stream(spark, folder, DOCUMENT_SCHEMA, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = documents.classify_documents(batch).persist()
        try:
            classified.where(F.col("reason").isNull()).select("doc_id", "collection", *documents.LINE_FIELDS).write.mode(
                "overwrite"
            ).parquet(f"{lines_table}/batch_id={batch_id}")
            classified.where(F.col("reason").isNotNull()).select("doc_id", "collection", "reason", "field").write.mode(
                "overwrite"
            ).parquet(f"{quarantine_table}/batch_id={batch_id}")
        finally:
            classified.unpersist()

    q = docs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    run_available(q)
    return read_appended(spark, lines_table)


# Spreadsheet extracts ------------------------------------------------------------------

def read_workbook_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """``.xlsx`` files arriving in a landing folder, as a stream of (path, ..., content) rows."""
    schema = T.StructType([f if f.name != "modificationTime" else T.StructField(f.name, T.TimestampType()) for f in WORKBOOK_SCHEMA])
    return (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
    )


def run_workbook_ingest(spark, folder, table, checkpoint, files_per_batch=1, files: DataFrame = None) -> DataFrame:
    """Land the lines of newly arrived extracts; each path is landed once.

    ``files`` is a stream of workbook files (path, modificationTime,
    length, content); by default the Parquet records of stored extracts
    arriving in ``folder``.  Use ``read_workbook_stream`` for a folder of
    ``.xlsx`` files.  The stream keeps the set of paths already seen as
    state, so an extract delivered again under the same path is skipped,
    while a re-sent copy under a new path lands again.
    """
    if files is None:
        files = read_stream(spark, folder, WORKBOOK_SCHEMA, files_per_batch)
    q = _start(files.dropDuplicates(["path"]), table, checkpoint, "append", lambda b: workbooks.workbook_lines(b))
    run_available(q)
    return read_appended(spark, table)
