"""Named collections: where landed lines and published reports are stored.

A ``CollectionStore`` names a storage format, a database and options.
File formats (Parquet, JSON, ORC, ...) keep a collection under
``<root>/<database>/<collection>``; any other format is treated as a
connector and receives ``database`` and ``collection`` options, so a
document-store connector on the classpath works unchanged.

A file collection has two folders, of which one holds its present rows.
Replacing the rows fills the other folder, and only a marker file written
last makes it the present one.  So a write that fails at any point leaves
the old rows readable, readers of the old rows are not disturbed, and a
collection may be replaced by what was computed from itself.  One job at a
time may write to a collection.
"""

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

FILE_FORMATS = {"parquet", "json", "orc", "csv", "avro", "text"}
SAVE_MODES = {"overwrite", "append", "ignore", "error", "errorifexists"}


class EmptyLoadError(ValueError):
    """A full refresh was given no rows; the stored collection is left as it was."""


@dataclass(frozen=True)
class CollectionStore:
    root: str
    database: str = "shop"
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    @property
    def is_file_format(self) -> bool:
        return self.format in FILE_FORMATS

    def path(self, collection: str) -> str:
        return f"{self.root.rstrip('/')}/{self.database}/{collection}"


@dataclass(frozen=True)
class Version:
    """A state of a file collection: its number, its folder and what the writer noted about it."""

    number: int
    path: str
    note: str = ""


_FOLDERS = ("_a", "_b")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def present_version(spark: SparkSession, store: CollectionStore, collection: str) -> Version | None:
    """The version that readers see; None if the collection does not exist.

    Files that were put straight into the collection's folder count as version 0.
    """
    path = store.path(collection)
    pattern, fs = _file_system(spark, f"{path}/_[ab]/_version-*")
    found = []
    for status in fs.globStatus(pattern) or []:
        _, number, note = status.getPath().getName().split("-", 2)
        found.append(Version(int(number), status.getPath().getParent().toString(), note))
    if found:
        return max(found, key=lambda version: version.number)
    plain = fs.globStatus(_file_system(spark, f"{path}/[!_.]*")[0])
    return Version(0, path) if plain else None


def write_version(df: DataFrame, store: CollectionStore, collection: str) -> Version:
    """Write ``df`` as the next version of a file collection, which nobody sees before it is committed."""
    present = present_version(df.sparkSession, store, collection)
    number = present.number + 1 if present else 1
    free = next(f for f in _FOLDERS if not (present and present.path.endswith(f"/{f}")))
    version = Version(number, f"{store.path(collection)}/{free}")
    df.write.format(store.format).mode("overwrite").options(**store.options).save(version.path)
    return version


def commit_version(spark: SparkSession, version: Version, note: str = "") -> None:
    """Make a written version the present one; ``note`` is a word kept with it."""
    marker, fs = _file_system(spark, f"{version.path}/_version-{version.number}-{note}")
    fs.create(marker, False).close()


def erase_replaced(spark: SparkSession, store: CollectionStore, collection: str) -> None:
    """Overwrite the rows that the present version of a file collection has replaced with an empty version.

    Until then they stay on disk for those who still read them.
    """
    present = present_version(spark, store, collection)
    if present:
        write_version(read_version(spark, store, present).limit(0), store, collection)


def write_collection(df: DataFrame, store: CollectionStore, collection: str, mode: str = "error", note: str = "") -> None:
    """Write ``df`` to a named collection under a Spark save mode.

    overwrite replaces the content, append adds to it, ignore leaves an
    existing collection untouched, and error (the default) fails if the
    collection exists.  ``note`` is kept with a new version of a file
    collection.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {sorted(SAVE_MODES)}")
    writer = df.write.format(store.format).mode(mode).options(**store.options)
    if not store.is_file_format:
        writer.option("database", store.database).option("collection", collection).save()
        return
    present = None if mode == "overwrite" else present_version(df.sparkSession, store, collection)
    if present:
        writer.save(present.path)
    else:
        commit_version(df.sparkSession, write_version(df, store, collection), note)


def _reader(spark: SparkSession, store: CollectionStore, schema: T.StructType | None) -> DataFrameReader:
    reader = spark.read.format(store.format).options(**store.options)
    return reader if schema is None else reader.schema(schema)


def read_version(spark: SparkSession, store: CollectionStore, version: Version, schema: T.StructType | None = None) -> DataFrame:
    return _reader(spark, store, schema).load(version.path)


def read_collection(spark: SparkSession, store: CollectionStore, collection: str, schema: T.StructType = None) -> DataFrame:
    """Read a named collection; pass ``schema`` to keep exact types (decimals, timestamps)."""
    if store.is_file_format:
        present = present_version(spark, store, collection)
        return read_version(spark, store, present or Version(0, store.path(collection)), schema)
    return _reader(spark, store, schema).option("database", store.database).option("collection", collection).load()


def replace_collection(
    df: DataFrame, store: CollectionStore, collection: str, staging_root: str, allow_empty: bool = False
) -> int:
    """Replace a collection with the full content of ``df``; return the number of rows loaded.

    The new content is first written aside.  Only when that write has
    completed and holds at least one row (unless ``allow_empty``) does it
    take the collection's place, so a load that fails at any point, or an
    empty one, leaves the old content.  Running it twice gives the same
    collection as running it once.

    A connector cannot switch versions: its collection is overwritten from
    files under ``staging_root`` (a shared folder).  If that fails, the
    files are kept and the error log names them.
    """
    spark = df.sparkSession

    def checked(rows: int) -> int:
        if rows == 0 and not allow_empty:
            raise EmptyLoadError(f"refusing to replace {collection!r} with an empty load")
        return rows

    if store.is_file_format:
        version = write_version(df, store, collection)
        rows = checked(read_version(spark, store, version, df.schema).count())
        commit_version(spark, version)
        return rows

    staging = f"{staging_root.rstrip('/')}/{collection}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(df.schema).parquet(staging)
    try:
        rows = checked(staged.count())
        write_collection(staged, store, collection, "overwrite")
    except EmptyLoadError:
        _delete_staged(spark, staging)
        raise
    except Exception:
        log.error("collection %s could not be replaced; its new rows are kept in %s", collection, staging)
        raise
    _delete_staged(spark, staging)
    return rows


def _delete_staged(spark: SparkSession, staging: str) -> None:
    """Remove a staging folder that this run has made."""
    path, fs = _file_system(spark, staging)
    fs.delete(path, True)


def reconcile_load(source: DataFrame, stored: DataFrame) -> DataFrame:
    """One row comparing source and stored row counts: source_rows, stored_rows, matches.

    Both counts come from one aggregation over the union of the two
    sides, each row tagged with its side.
    """
    tagged = source.select(F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        stored.select(F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("stored_rows"),
    )
    return counts.withColumn("matches", F.col("source_rows") == F.col("stored_rows"))
