"""Take the numbers of inactive customers off all stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.publish import RAW_COLLECTION, load_and_publish
from tillroll.plans.reports import REPORT_COLLECTIONS
from tillroll.schema import LANDED_SCHEMA
from tillroll.sources.store import CollectionStore, erase_replaced, present_version, read_collection, write_collection


def without_inactive_customers(lines: DataFrame, days: int = 365) -> DataFrame:
    """The lines, with a null CustomerID where the customer has been inactive.

    A customer is inactive if all their dated lines, cancellations included,
    lie more than ``days`` times 24 hours before the latest line of all.
    One without any dated line is not.
    """
    latest = lines.agg(F.max("InvoiceDate")).scalar()
    inactive = (
        lines.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.max("InvoiceDate").alias("_last"))
        .where(F.col("_last") < latest - F.make_dt_interval(F.lit(days)))
        .select("CustomerID", F.lit(0).cast("bigint").alias("_spread"), F.lit(True).alias("_inactive"))
    )
    # Anonymous lines match nothing; their second key spreads them over all tasks.
    spread = F.when(F.col("CustomerID").isNull(), F.xxhash64("InvoiceNo", "StockCode")).otherwise(F.lit(0).cast("bigint"))
    marked = lines.withColumn("_spread", spread).join(inactive, ["CustomerID", "_spread"], "left")
    known = F.when(F.col("_inactive").isNull(), F.col("CustomerID")).alias("CustomerID")
    return marked.select(*[known if c == "CustomerID" else F.col(c) for c in lines.columns])


def anonymize_inactive_customers(spark: SparkSession, store: CollectionStore, staging_root: str, days: int = 365) -> DataFrame:
    """Anonymize the raw collection, publish its reports again and return it.

    If the job fails, the old lines stay and it can be run again.  At its
    end no inactive customer's number is left: neither in the collections,
    nor in the changes noted by the last update of the reports, nor in the
    files that the new rows replaced.
    """
    lines = read_collection(spark, store, RAW_COLLECTION, LANDED_SCHEMA)
    load_and_publish(without_inactive_customers(lines, days), store, staging_root)
    if store.is_file_format:
        for collection in REPORT_COLLECTIONS.values():
            changes = f"{collection}_changes"
            if present_version(spark, store, changes):
                write_collection(read_collection(spark, store, changes).limit(0), store, changes, "overwrite")
                erase_replaced(spark, store, changes)
        for collection in (RAW_COLLECTION, *REPORT_COLLECTIONS.values()):
            erase_replaced(spark, store, collection)
    return read_collection(spark, store, RAW_COLLECTION, LANDED_SCHEMA)
