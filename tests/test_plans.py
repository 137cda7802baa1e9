"""Physical plans of the published reports: one pruned scan, few shuffles, no Python."""

import datetime as dt
import re

import pytest

from tillroll.plans import reports
from tillroll.sources.tables import read_lines

# Shuffles each report needs: one per aggregation, one for a global sort,
# and one for the per-product window of the country split.
SHUFFLES = {
    "invoice_summary": 1,
    "invoice_price_ratio": 1,
    "product_units_ranking": 2,
    "customer_spend_ranking": 2,
    "product_price_list": 2,
    "product_country_share": 3,
}

COLUMNS = {
    "invoice_summary": {"InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID"},
    "invoice_price_ratio": {"InvoiceNo", "Quantity", "UnitPrice"},
    "product_units_ranking": {"StockCode", "Quantity"},
    "customer_spend_ranking": {"Quantity", "UnitPrice", "CustomerID"},
    "product_price_list": {"StockCode", "UnitPrice"},
    "product_country_share": {"StockCode", "Quantity", "Country"},
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(SHUFFLES))
def test_report_plan(spark, small_dir, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(reports.REPORTS[name](read_lines(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 1
    assert len(re.findall(r"Exchange (hashpartitioning|rangepartitioning)", plan)) == SHUFFLES[name]
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert {f.split("#")[0] for f in read.split(",")} == COLUMNS[name]


def test_filters_reach_the_scan(spark, small_dir):
    from tillroll.plans import sales

    plan = plan_text(sales.monthly_revenue(read_lines(spark, small_dir)))
    assert re.search(r"PushedFilters: \[IsNotNull\(InvoiceDate\)\]", plan)
