"""Landing jobs: decode or clean incoming lines and write them as tables.

Each job writes its result to a collection of a ``CollectionStore``
(overwriting it) and returns the collection as read back, with its types.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import LINE_FIELDS
from tillroll.sources import documents, workbooks
from tillroll.sources.store import CollectionStore, read_collection, write_collection


def _write_and_read(df: DataFrame, store: CollectionStore, collection: str, mode: str) -> DataFrame:
    write_collection(df, store, collection, mode)
    return read_collection(df.sparkSession, store, collection, schema=df.schema)


def land_workbooks(files: DataFrame, store: CollectionStore, collection: str = "landed_lines", mode: str = "overwrite") -> DataFrame:
    """Decode every extract (one file per task) and write its typed lines to ``collection``."""
    return _write_and_read(workbooks.workbook_lines(files), store, collection, mode)


def land_distinct_lines(lines: DataFrame, store: CollectionStore, collection: str = "distinct_lines", mode: str = "overwrite") -> DataFrame:
    """Write each distinct landed line once to ``collection``."""
    from tillroll.plans.quality import distinct_lines

    return _write_and_read(distinct_lines(lines), store, collection, mode)


def land_documents(
    docs: DataFrame,
    store: CollectionStore,
    lines_collection: str = "document_lines",
    quarantine_collection: str = "quarantine",
    mode: str = "overwrite",
) -> DataFrame:
    """Validate stored documents: write accepted ones as typed lines, rejected ones to quarantine.

    Each document is classified once; the classification is kept on the
    executors' disks while both tables are written.  Returns the
    quarantine table as written.
    """
    classified = documents.classify_documents(docs).persist(StorageLevel.DISK_ONLY)
    try:
        accepted = classified.where(F.col("reason").isNull()).select("doc_id", "collection", *LINE_FIELDS)
        rejected = classified.where(F.col("reason").isNotNull()).select("doc_id", "collection", "reason", "field")
        write_collection(accepted, store, lines_collection, mode)
        return _write_and_read(rejected, store, quarantine_collection, mode)
    finally:
        classified.unpersist()


SOURCES = ("landed_copies", "document_copies", "workbook_copies")


def consolidate_lines(
    lines: DataFrame,
    docs: DataFrame,
    files: DataFrame,
    store: CollectionStore,
    collection: str = "consolidated_lines",
    quarantine_collection: str = "quarantine",
) -> DataFrame:
    """Bring landed lines, stored documents and spreadsheet extracts together; return the table written.

    Every distinct line stands there once, with how often it occurs in each
    source.  Lines are the same if all eight fields are equal, nulls
    included.  Copies are counted before the lines are shuffled, so a line
    that is repeated often, or an extract sent again, moves no more rows.
    Rejected documents go to quarantine; a file that is not a readable
    workbook fails the job before the table is replaced.
    """
    classified = documents.classify_documents(docs).persist(StorageLevel.DISK_ONLY)
    try:
        rejected = classified.where(F.col("reason").isNotNull()).select("doc_id", "collection", "reason", "field")
        write_collection(rejected, store, quarantine_collection, "overwrite")

        accepted = classified.where(F.col("reason").isNull())
        parts = [
            source.select(*LINE_FIELDS, *[F.lit(int(name == copies)).cast("bigint").alias(name) for name in SOURCES])
            for copies, source in zip(SOURCES, (lines, accepted, workbooks.workbook_lines(files)))
        ]
        every = parts[0].unionByName(parts[1]).unionByName(parts[2])
        counted = every.groupBy(*LINE_FIELDS).agg(*[F.sum(name).alias(name) for name in SOURCES])
        return _write_and_read(counted, store, collection, "overwrite")
    finally:
        classified.unpersist()
