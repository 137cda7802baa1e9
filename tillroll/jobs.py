"""Runnable jobs: each takes a Spark session and a data folder holding the
tables as ``<table>.parquet`` and returns the job's result DataFrame.

These are the library's entry points; they only wire sources to the
DataFrame functions in ``tillroll.plans`` and friends.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import baskets, catalog, customers, incremental, landing, models, products, publish, quality, reports, sales
from tillroll.schema import LANDED_SCHEMA
from tillroll.session import scratch_path
from tillroll.sources import documents, store, workbooks
from tillroll.sources.tables import read_lines, read_table


def _store(spark: SparkSession, store_root: str = None) -> store.CollectionStore:
    """The collection store of a job: ``store_root`` or a new folder under the shared folder."""
    return store.CollectionStore(root=store_root or scratch_path(spark, "store"))


# Published sales reports -------------------------------------------------------

def line_subtotal(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.line_subtotal(read_lines(spark, data_dir))


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.invoice_summary(read_lines(spark, data_dir))


def product_units_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_units_ranking(read_lines(spark, data_dir))


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_spend_ranking(read_lines(spark, data_dir))


def invoice_price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.invoice_price_ratio(read_lines(spark, data_dir))


def product_country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_country_share(read_lines(spark, data_dir))


def product_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_price_list(read_lines(spark, data_dir))


# Report cross-checks ---------------------------------------------------------

def report_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_totals_reconciliation(read_lines(spark, data_dir))


# Revenue over time, country and basket ---------------------------------------

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_revenue(read_lines(spark, data_dir))


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_revenue_restatement(read_lines(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_change_drivers(read_lines(spark, data_dir))


def revenue_rollup_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_rollup_country_month(read_lines(spark, data_dir))


def daily_revenue_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_revenue_rolling_7d(read_lines(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_revenue_anomalies(read_lines(spark, data_dir))


def weekday_hour_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_hour_revenue(read_lines(spark, data_dir))


def country_basket_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_basket_value(read_lines(spark, data_dir))


def country_price_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_price_per_unit(read_lines(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.basket_size_distribution(read_lines(spark, data_dir))


def invoice_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.invoice_value_deciles(read_lines(spark, data_dir))


# Customers -------------------------------------------------------------------

def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm(read_lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(read_lines(spark, data_dir))


def customer_interpurchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_interpurchase_gap(read_lines(spark, data_dir))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_country_history(read_lines(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.new_vs_returning_revenue(read_lines(spark, data_dir))


def cancellation_summary_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cancellation_summary_by_customer(read_lines(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers_by_spend(read_lines(spark, data_dir))


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers_per_country(read_lines(spark, data_dir))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cancellation_matching(read_lines(spark, data_dir))


def sales_after_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.sales_after_cancellations(read_lines(spark, data_dir))


# Products --------------------------------------------------------------------

def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_by_units(read_lines(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_per_country(read_lines(spark, data_dir))


def product_returns_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_returns_rate(read_lines(spark, data_dir))


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_lifecycle(read_lines(spark, data_dir))


def slow_moving_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.slow_moving_products(read_lines(spark, data_dir))


def product_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_price_quantiles(read_lines(spark, data_dir))


def approx_distinct_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.approx_distinct_customers_per_product(read_lines(spark, data_dir))


def approx_product_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.approx_product_price_percentiles(read_lines(spark, data_dir))


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.approx_heavy_hitter_products(read_lines(spark, data_dir))


def approx_daily_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.approx_daily_distinct_customers(read_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_abc_classes(read_lines(spark, data_dir))


def category_sales_report(spark: SparkSession, data_dir: str, store_root: str = None) -> DataFrame:
    """Write the report to its collection ``category_sales`` and return it."""
    report = catalog.category_sales_report(read_lines(spark, data_dir), read_table(spark, data_dir, "product_catalog"))
    target = _store(spark, store_root)
    store.write_collection(report, target, "category_sales", "overwrite")
    return store.read_collection(spark, target, "category_sales", report.schema)


def price_in_force_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.price_in_force_breaks(read_lines(spark, data_dir), read_table(spark, data_dir, "product_catalog"))


def customer_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_return_curve(read_lines(spark, data_dir))


# Data quality ----------------------------------------------------------------

def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_lines(read_lines(spark, data_dir))


def distinct_lines(spark: SparkSession, data_dir: str, store_root: str = None) -> DataFrame:
    """Write the de-duplicated lines table and return it."""
    return landing.land_distinct_lines(read_lines(spark, data_dir), _store(spark, store_root))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(read_lines(spark, data_dir))


def stock_description_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stock_description_canonical(read_lines(spark, data_dir))


def stock_code_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stock_code_aliases(read_lines(spark, data_dir))


def stock_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stock_description_conflicts(read_lines(spark, data_dir))


def invoice_consistency_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invoice_consistency_issues(read_lines(spark, data_dir))


def country_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.country_name_normalization(read_lines(spark, data_dir))


def landing_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.landing_lateness_profile(read_lines(spark, data_dir))


# Stored collections -----------------------------------------------------------

def lines_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.lines_to_documents(read_lines(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str, store_root: str = None) -> DataFrame:
    """Fully refresh the raw lines collection, then compare source and stored row counts."""
    target = _store(spark, store_root)
    lines = read_lines(spark, data_dir)
    store.replace_collection(lines, target, publish.RAW_COLLECTION, scratch_path(spark, "staging"))
    stored = store.read_collection(spark, target, publish.RAW_COLLECTION, schema=LANDED_SCHEMA)
    return store.reconcile_load(lines, stored)


def load_and_publish(spark: SparkSession, data_dir: str, store_root: str = None) -> DataFrame:
    """Land the lines, reconcile, and publish the six reports to their collections."""
    return publish.load_and_publish(read_lines(spark, data_dir), _store(spark, store_root), scratch_path(spark, "staging"))


def publish_new_lines(spark: SparkSession, data_dir: str, store_root: str) -> DataFrame:
    """Bring the collections that ``load_and_publish`` wrote to ``store_root`` up to date with newly landed lines."""
    return incremental.publish_new_lines(read_lines(spark, data_dir), _store(spark, store_root))


# Stored line documents -------------------------------------------------------

def document_collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.document_collection_scan(read_table(spark, data_dir, "line_documents"))


def document_quarantine(spark: SparkSession, data_dir: str, store_root: str = None) -> DataFrame:
    """Write accepted documents as typed lines and rejected ones to quarantine; return the quarantine."""
    return landing.land_documents(read_table(spark, data_dir, "line_documents"), _store(spark, store_root))


def consolidated_lines(spark: SparkSession, data_dir: str, store_root: str = None) -> DataFrame:
    """Write one table of all distinct lines of the three sources and return it."""
    sources = [read_lines(spark, data_dir), *[read_table(spark, data_dir, name) for name in ("line_documents", "workbooks")]]
    return landing.consolidate_lines(*sources, _store(spark, store_root))


def document_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.document_field_types(read_table(spark, data_dir, "line_documents"))


# Spreadsheet extracts --------------------------------------------------------

def workbook_ingest(spark: SparkSession, data_dir: str, store_root: str = None) -> DataFrame:
    """Decode every extract and write the landed lines table; return it."""
    return landing.land_workbooks(read_table(spark, data_dir, "workbooks"), _store(spark, store_root))


def workbook_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.workbook_file_inventory(read_table(spark, data_dir, "workbooks"))


# Market baskets ----------------------------------------------------------------

def product_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_pair_cooccurrence(read_lines(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(read_lines(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.association_rules(read_lines(spark, data_dir))


def product_similarity_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_similarity_top10(read_lines(spark, data_dir))


def product_copurchase_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_copurchase_communities(read_lines(spark, data_dir))


# Exploration views -------------------------------------------------------------

def country_revenue_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.country_revenue_canonical(read_lines(spark, data_dir))


def customer_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohort_revenue(read_lines(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_price_history(read_lines(spark, data_dir))


def product_country_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_country_pivot(read_lines(spark, data_dir))


def invoice_sample_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.invoice_sample_by_country(read_lines(spark, data_dir))


# Models ----------------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_segments_kmeans(read_lines(spark, data_dir))


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_churn_model(read_lines(spark, data_dir))


def customer_value_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_value_prediction(read_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.product_recommendations(read_lines(spark, data_dir))


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.weekly_demand_forecast(read_lines(spark, data_dir))


def publish_workbooks(spark: SparkSession, data_dir: str, store_root: str = None) -> DataFrame:
    """Spreadsheet extracts to published reports, with the raw lines kept as JSON documents.

    The lines of every extract are decoded, stored as the raw ``lines``
    collection in JSON form (a document collection), reconciled, read back
    with their types, and the six reports are published from them.
    """
    target = store.CollectionStore(root=store_root or scratch_path(spark, "store"), format="json")
    lines = workbooks.workbook_lines(read_table(spark, data_dir, "workbooks"))
    return publish.load_and_publish(lines, target, scratch_path(spark, "staging"))
