"""Exploration views: the country pivot and the invoice sample."""

from pyspark.sql import functions as F

from tillroll.plans import products, sales
from tillroll.sources.tables import read_lines


def test_pivot_can_be_stored(spark, data_root, workdir):
    pivot = products.product_country_pivot(read_lines(spark, f"{data_root}/sf0.01"))
    pivot.write.parquet(f"{workdir}/pivot")
    assert len({c.lower() for c in pivot.columns}) == len(pivot.columns)


def test_sample_keeps_whole_invoices_and_is_repeatable(spark, data_root):
    lines = read_lines(spark, f"{data_root}/sf0.01")
    a = sales.invoice_sample_by_country(lines, 0.1, seed=1)
    b = sales.invoice_sample_by_country(lines, 0.1, seed=1)
    c = sales.invoice_sample_by_country(lines, 0.1, seed=2)
    inv = lambda df: {r.InvoiceNo for r in df.select("InvoiceNo").distinct().collect()}
    assert inv(a) == inv(b) and inv(a) != inv(c)
    chosen = inv(a)
    whole = lines.where(F.col("InvoiceNo").isin(list(chosen)))
    assert whole.count() == a.count()
    total = lines.select("InvoiceNo").distinct().count()
    p = len(chosen) / total
    assert abs(p - 0.1) < 3 * (0.1 * 0.9 / total) ** 0.5 + 1e-9


def test_sample_with_country_fractions(spark, small_dir):
    lines = read_lines(spark, small_dir)
    out = sales.invoice_sample_by_country(lines, 0.0, seed=3, fractions={"France": 1.0})
    countries = out.groupBy("InvoiceNo").agg(F.min("Country").alias("c")).collect()
    assert countries and all(r.c == "France" for r in countries)
    france = lines.groupBy("InvoiceNo").agg(F.min("Country").alias("c")).where(F.col("c") == "France").count()
    assert len(countries) == france
