"""Brings the published reports up to date with newly landed lines.

A report is not computed anew: the same report over the new lines alone is
merged into the published rows, so the job reads the new lines and the
reports, never the lines published before.

Every report notes until when its lines had landed.  A job that was
stopped therefore goes on where it was: reports that are up to date are
left alone, the others take what they lack.  Lines that landed at the same
time must arrive in the landing table together.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import to_money
from tillroll.operators.difference import keyed_difference
from tillroll.plans.publish import RAW_COLLECTION, LoadMismatchError, landed_after, latest_landing
from tillroll.plans.reports import DERIVED_REPORTS, REPORT_COLLECTIONS, REPORT_KEYS, REPORTS, with_country_shares
from tillroll.sources.store import (
    CollectionStore,
    commit_version,
    present_version,
    read_collection,
    read_version,
    reconcile_load,
    write_collection,
    write_version,
)

log = logging.getLogger(__name__)

SUMMARY = "report string, collection string, added bigint, changed bigint, unchanged bigint"


def _money(name: str) -> Column:
    """Sum of published amounts, whose three decimals turn back into exact decimals."""
    return to_money(F.sum(F.col(name).cast("decimal(38,3)"))).alias(name)


def _values(name: str) -> Column:
    """The distinct values of the two lists of a key, sorted."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)


def _merge_invoices(both: DataFrame) -> DataFrame:
    units = F.sum("nb_elements").alias("nb_elements")
    return both.groupBy("InvoiceNo").agg(_values("customer_id_list"), units, _money("total"), _values("invoice_date_list"))


def _merge_countries(both: DataFrame) -> DataFrame:
    return with_country_shares(both.groupBy("StockCode", "Country").agg(F.sum("total_per_country").alias("total_per_country")))


# How the rows of a report over old lines and over new lines become those over all lines.
MERGES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "invoice_summary": _merge_invoices,
    "customer_spend_ranking": lambda both: both.groupBy("CustomerID").agg(_money("total_spent_per_customer")),
    "product_country_share": _merge_countries,
    "product_price_list": lambda both: both.distinct(),
}


def append_new_lines(landed: DataFrame, store: CollectionStore) -> DataFrame:
    """Add the lines that the raw collection lacks, check its row count and return it."""
    spark = landed.sparkSession
    stored = read_collection(spark, store, RAW_COLLECTION, schema=landed.schema)
    new = landed_after(landed, latest_landing(stored))
    if not new.isEmpty():
        write_collection(new, store, RAW_COLLECTION, "append")
        stored = read_collection(spark, store, RAW_COLLECTION, schema=landed.schema)
    check = reconcile_load(landed, stored).first()
    if not check["matches"]:
        raise LoadMismatchError(
            f"{check['source_rows']} lines have landed, but {check['stored_rows']} are stored; load and publish all lines again"
        )
    return stored


def publish_new_lines(landed: DataFrame, store: CollectionStore) -> DataFrame:
    """Append newly landed lines to the raw collection and update the six reports.

    ``landed`` is the landing table, which still holds the lines published
    before.  Returns for every report how many rows are ``added``,
    ``changed`` and ``unchanged``; the added and changed rows are written to
    ``<collection>_changes``.  Without new lines no collection changes.
    """
    if not store.is_file_format:
        raise ValueError("reports can only be updated in a file store, which keeps the old rows until the new ones are complete")
    spark = landed.sparkSession
    lines = append_new_lines(landed, store)
    newest = latest_landing(lines)
    summary = []
    # Reports that are derived from others follow them.
    for name in sorted(REPORTS, key=lambda name: name in DERIVED_REPORTS):
        collection, schema = REPORT_COLLECTIONS[name], REPORTS[name](lines).schema
        present = present_version(spark, store, collection)
        if present is None:
            raise LookupError(f"report {name} has not been published yet")
        before = read_version(spark, store, present, schema)
        if present.note == newest:
            summary.append((name, collection, 0, 0, before.count()))
            continue
        if name in DERIVED_REPORTS:
            source, derive = DERIVED_REPORTS[name]
            after = derive(read_collection(spark, store, REPORT_COLLECTIONS[source], REPORTS[source](lines).schema))
        else:
            after = MERGES[name](before.unionByName(REPORTS[name](landed_after(lines, present.note))))
        version = write_version(after, store, collection)
        after = read_version(spark, store, version, schema)
        difference = keyed_difference(before, after, REPORT_KEYS[name])
        write_collection(difference.where("change <> 'unchanged'"), store, f"{collection}_changes", "overwrite", newest)
        changes = read_collection(spark, store, f"{collection}_changes", difference.schema)
        counts = dict(changes.groupBy("change").count().collect())
        commit_version(spark, version, newest)
        added, changed = counts.get("added", 0), counts.get("changed", 0)
        summary.append((name, collection, added, changed, after.count() - added - changed))
        log.info("report %s: %s rows added, %s changed", name, added, changed)
    return spark.createDataFrame(summary, SUMMARY)
