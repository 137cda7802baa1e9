"""No trace of inactive customers is left in a store."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import incremental, privacy, publish
from tillroll.plans.reports import REPORT_COLLECTIONS, REPORTS
from tillroll.schema import LANDED_SCHEMA
from tillroll.sources import store
from tillroll.sources.tables import read_lines

from .compare import normalized

LATEST = dt.datetime(2025, 6, 1, 12)


def line(customer, days=None, seconds=0):
    date = None if days is None else LATEST - dt.timedelta(days=days, seconds=seconds)
    return ("1", "A", None, 1, date, 1.0, customer, None, LATEST)


def test_who_is_inactive(spark):
    # Lines made up for the test.
    rows = [line(1, 0), line(2, 365), line(3, 365, 1), line(3), line(4), line(5, 800), line(5, 3), line(None, 900), line(None), line(6, 400), line(6, 400)]
    found = privacy.without_inactive_customers(spark.createDataFrame(rows, LANDED_SCHEMA))
    assert found.columns == LANDED_SCHEMA.names
    assert normalized(found.collect()) == normalized([r if r[6] not in (3, 6) else (*r[:6], None, *r[7:]) for r in rows])
    assert privacy.without_inactive_customers(spark.createDataFrame([], LANDED_SCHEMA)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_number_is_left_in_any_file(spark, data_root, workdir, folder):
    lines = read_lines(spark, os.path.join(data_root, folder))
    target = store.CollectionStore(root=workdir)
    publish.load_and_publish(lines.where(F.col("loaded_at") < F.lit("2025-11-01")), target, f"{workdir}/staging")
    incremental.publish_new_lines(lines, target)
    after = privacy.anonymize_inactive_customers(spark, target, f"{workdir}/staging")

    numbers = {r[0] for r in lines.select("CustomerID").distinct().collect()}
    gone = numbers - {r[0] for r in after.select("CustomerID").distinct().collect()}
    assert gone and after.count() == lines.count()
    for name, report in REPORTS.items():
        expected = report(after)
        stored = store.read_collection(spark, target, REPORT_COLLECTIONS[name], expected.schema)
        assert normalized(stored.collect()) == normalized(expected.collect())
    held = set()
    for folder, _, files in os.walk(workdir):
        if any(f.endswith(".parquet") for f in files):
            table = spark.read.parquet(folder)
            if "CustomerID" in table.columns:
                held |= {r[0] for r in table.select("CustomerID").distinct().collect()}
            if "customer_id_list" in table.columns:
                held |= {r[0] for r in table.select(F.explode("customer_id_list")).distinct().collect()}
    assert held and not held & gone

    again = privacy.anonymize_inactive_customers(spark, target, f"{workdir}/staging")
    assert again.exceptAll(privacy.without_inactive_customers(lines)).isEmpty() and again.count() == lines.count()
