"""Estimates stay within their stated error bounds of the exact answers."""

import os

from pyspark.sql import functions as F

from tillroll.plans import products
from tillroll.sources.tables import read_lines


def lines_of(spark, data_root, folder="sf0.01"):
    return read_lines(spark, os.path.join(data_root, folder))


def test_distinct_customers_per_product(spark, data_root):
    lines = lines_of(spark, data_root)
    est = {r.StockCode: r.customers for r in products.approx_distinct_customers_per_product(lines).collect()}
    exact = {r.StockCode: r.n for r in lines.where(F.col("StockCode").isNotNull()).groupBy("StockCode")
             .agg(F.count_distinct("CustomerID").alias("n")).collect()}
    assert set(est) == set(exact)
    ok = [abs(est[k] - n) <= (0.02 if n <= 100 else 0.05) * n + 1 for k, n in exact.items()]
    assert sum(ok) >= 0.95 * len(ok)
    assert all(abs(est[k] - n) <= 0.02 * n + 1 for k, n in exact.items() if n <= 100)


def test_daily_distinct_customers(spark, data_root):
    lines = lines_of(spark, data_root)
    est = {r.day: r.customers for r in products.approx_daily_distinct_customers(lines).collect()}
    exact = {r.day: r.n for r in lines.where(F.col("InvoiceDate").isNotNull() & F.col("CustomerID").isNotNull())
             .groupBy(F.col("InvoiceDate").cast("date").alias("day")).agg(F.count_distinct("CustomerID").alias("n")).collect()}
    assert set(est) == set(exact)
    assert sum(abs(est[d] - n) <= 0.05 * n + 1 for d, n in exact.items()) >= 0.95 * len(exact)


def test_price_percentiles_rank_condition(spark, data_root):
    lines = lines_of(spark, data_root)
    est = {r.StockCode: (r.p50, r.p90) for r in products.approx_product_price_percentiles(lines).collect()}
    prices = {}
    for r in lines.where(F.col("StockCode").isNotNull() & F.col("UnitPrice").isNotNull()).select("StockCode", "UnitPrice").collect():
        prices.setdefault(r.StockCode, []).append(r.UnitPrice)
    assert set(est) == set(prices)
    for code, ps in prices.items():
        n = len(ps)
        for q, v in zip((0.5, 0.9), est[code]):
            assert v in ps
            # v is right when some rank it occupies in the sorted prices lies
            # within the allowed distance of q * n (ties span several ranks).
            below = sum(1 for p in ps if p < v)
            at_most = sum(1 for p in ps if p <= v)
            slack = 0.01 * n + 1
            assert below - slack <= q * n <= at_most + slack, (code, q, v, below, at_most, n)


def test_heavy_hitters(spark, data_root):
    lines = lines_of(spark, data_root, "odd")
    coded = lines.where(F.col("StockCode").isNotNull())
    t = coded.count()
    exact = {r.StockCode: r["count"] for r in coded.groupBy("StockCode").count().collect()}
    got = {r.StockCode: r.est_lines for r in products.approx_heavy_hitter_products(lines).collect()}
    assert {k for k, n in exact.items() if n >= 0.01 * t} <= set(got)
    assert all(exact[k] >= 0.009 * t for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * t for k in got)
