"""The load-and-publish job: land the lines, check the load, publish six reports.

Steps, in order:

1. replace the raw ``lines`` collection with the input (staged, so a
   failed or empty load keeps the old content and stops the job);
2. reconcile the source row count with the stored row count;
3. compute every report from the stored collection and overwrite its
   collection; a failing report does not stop the others, and all
   failures are raised together at the end.  Two reports are derived from
   other published reports rather than from the lines (the price ratio
   from the invoice summary, the product ranking from the country split),
   so the lines are scanned four times instead of six; if the report they
   derive from failed, they are computed from the lines.

Every write is a full overwrite of its collection, so running the job
again after it was stopped at any point leaves the same collections as
one clean run.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans.reports import DERIVED_REPORTS, REPORT_COLLECTIONS, REPORTS
from tillroll.sources.store import CollectionStore, read_collection, reconcile_load, replace_collection, write_collection

log = logging.getLogger(__name__)

RAW_COLLECTION = "lines"
_TIME = "%Y%m%dT%H%M%S%f"

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("collection", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


class LoadMismatchError(RuntimeError):
    """The stored collection does not hold the same number of rows as the source."""


class ReportsFailedError(RuntimeError):
    """One or more reports could not be published; the others were written."""

    def __init__(self, failures: dict):
        self.failures = failures
        super().__init__("reports failed: " + "; ".join(f"{k}: {v}" for k, v in failures.items()))


def latest_landing(lines: DataFrame) -> str:
    """When the last of the lines landed, as a word to note with a report; empty if that is not known."""
    latest = lines.agg(F.max("loaded_at")).first()[0] if "loaded_at" in lines.columns else None
    return latest.strftime(_TIME) if latest else ""


def landed_after(lines: DataFrame, noted: str) -> DataFrame:
    """The lines that landed after a noted time; all if none was noted."""
    if not noted:
        return lines
    return lines.where(F.col("loaded_at") > F.lit(str(datetime.strptime(noted, _TIME))).cast("timestamp_ntz"))


def load_and_publish(
    lines: DataFrame,
    store: CollectionStore,
    staging_root: str,
    reports: dict = None,
    collections: dict = None,
) -> DataFrame:
    """Run the job and return one row per written collection: report, collection, rows."""
    spark = lines.sparkSession
    reports = REPORTS if reports is None else reports
    collections = REPORT_COLLECTIONS if collections is None else collections

    loaded = replace_collection(lines, store, RAW_COLLECTION, staging_root)
    stored = read_collection(spark, store, RAW_COLLECTION, schema=lines.schema)
    check = reconcile_load(lines, stored).first()
    log.info("raw load: %s source rows, %s stored rows", check["source_rows"], check["stored_rows"])
    if not check["matches"]:
        raise LoadMismatchError(f"source has {check['source_rows']} rows, store has {check['stored_rows']}")

    landed = latest_landing(stored)
    derive = DERIVED_REPORTS if reports is REPORTS else {}
    order = [n for n in reports if n not in derive] + [n for n in reports if n in derive]
    written = [("raw_load", RAW_COLLECTION, loaded)]
    published = {}
    failures = {}
    for name in order:
        build, collection = reports[name], collections[name]
        try:
            if name in derive and derive[name][0] in published:
                source, from_report = derive[name]
                report = from_report(read_collection(spark, store, collections[source], schema=published[source]))
            else:
                report = build(stored)
            write_collection(report, store, collection, "overwrite", landed)
            published[name] = report.schema
            rows = read_collection(spark, store, collection).count()
            written.append((name, collection, rows))
        except Exception as exc:  # keep publishing the other reports
            log.error("report %s failed: %s", name, exc)
            failures[name] = exc
    if failures:
        raise ReportsFailedError(failures)
    return spark.createDataFrame(written, SUMMARY_SCHEMA)
