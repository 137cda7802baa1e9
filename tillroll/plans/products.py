"""Product reports: best sellers, returns, life cycle, prices and estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import MICROS_PER_DAY, micros_between, month_start
from tillroll.functions.money import ratio, subtotal, to_money
from tillroll.operators.ranking import top_k_with_ties, top_k_with_ties_per_group, with_larger_sum
from tillroll.plans.quality import country_name_normalization


def product_units(lines: DataFrame) -> DataFrame:
    """Net units per known product; products whose units are all null are left out."""
    return (
        lines.where(F.col("StockCode").isNotNull())
        .groupBy("StockCode")
        .agg(F.sum("Quantity").alias("units"))
        .where(F.col("units").isNotNull())
    )


def top_products_by_units(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by net units, ties at the cut kept."""
    return top_k_with_ties(product_units(lines), "units", k).select("StockCode", "units", F.col("rank").cast("int"))


def top_products_per_country(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most net units in each country, ties at the cut kept."""
    units = (
        lines.where(F.col("StockCode").isNotNull() & F.col("Country").isNotNull())
        .groupBy("Country", "StockCode")
        .agg(F.sum("Quantity").alias("units"))
    )
    return top_k_with_ties_per_group(units, ["Country"], "units", k).select(
        "Country", "StockCode", "units", F.col("rank").cast("int")
    )


def product_returns_rate(lines: DataFrame) -> DataFrame:
    """Per product: units sold, units returned and returned / sold to 4 decimals."""
    q = F.col("Quantity")
    agg = (
        lines.where(F.col("StockCode").isNotNull() & q.isNotNull())
        .groupBy("StockCode")
        .agg(
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).alias("sold_units"),
            F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).alias("returned_units"),
        )
    )
    return agg.withColumn("return_rate", ratio(F.col("returned_units"), F.col("sold_units"), 4))


def _sales(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull() & (F.col("Quantity") > 0))


def product_lifecycle(lines: DataFrame) -> DataFrame:
    """Per product: first and last sale and the number of months with sales."""
    return _sales(lines).groupBy("StockCode").agg(
        F.min("InvoiceDate").alias("first_sale"),
        F.max("InvoiceDate").alias("last_sale"),
        F.count_distinct(month_start(F.col("InvoiceDate"))).alias("active_months"),
    )


def slow_moving_products(lines: DataFrame, days: int = 90) -> DataFrame:
    """Products whose latest sale is more than ``days`` days before the latest invoice time.

    The as-of time is a scalar subquery over the whole table.
    """
    as_of = lines.agg(F.max("InvoiceDate")).scalar()
    last = _sales(lines).groupBy("StockCode").agg(F.max("InvoiceDate").alias("last_sale"))
    gap = micros_between(F.col("last_sale"), as_of)
    return last.where(gap > F.lit(days * MICROS_PER_DAY)).select(
        "StockCode", "last_sale", F.floor(gap / F.lit(MICROS_PER_DAY)).cast("int").alias("days_since")
    )


def _priced(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("StockCode").isNotNull() & F.col("UnitPrice").isNotNull())


def product_price_quantiles(lines: DataFrame) -> DataFrame:
    """Line-weighted nearest-rank price quartiles per product.

    ``percentile_disc`` returns the smallest price whose cumulative share
    of the product's lines reaches the quantile.  Its buffer is a map of
    distinct price to count, so a product with many lines but few prices
    stays small; partial aggregation merges those maps across partitions.
    """
    return _priced(lines).groupBy("StockCode").agg(
        F.count("*").alias("prices"),
        F.expr("percentile_disc(0.25) WITHIN GROUP (ORDER BY UnitPrice)").alias("p25"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY UnitPrice)").alias("p50"),
        F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY UnitPrice)").alias("p75"),
    )


def approx_distinct_customers_per_product(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per product (fixed-size sketches)."""
    return (
        lines.where(F.col("StockCode").isNotNull())
        .groupBy("StockCode")
        .agg(F.approx_count_distinct("CustomerID", rsd).alias("customers"))
    )


def approx_product_price_percentiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna estimates of the median and 90th-percentile line price per product."""
    pct = F.percentile_approx("UnitPrice", [0.5, 0.9], accuracy)
    return (
        _priced(lines)
        .groupBy("StockCode")
        .agg(pct.alias("_p"))
        .select("StockCode", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))
    )


def product_line_sketch(lines: DataFrame, counters: int = 10_000) -> DataFrame:
    """One row: ``lines`` with a product code, and a ``sketch`` of how they are spread over the codes.

    The frequent-items sketch keeps ``counters`` counters however many
    lines or codes there are.  Sketches of parts of the lines merge into
    one of the whole, in whatever order the lines come.  An estimate is
    never below the true count, and above it by at most 2.7 / ``counters``
    of all lines.
    """
    sketch = F.call_function("approx_top_k_accumulate", F.col("StockCode"), F.lit(counters))
    return lines.where(F.col("StockCode").isNotNull()).agg(F.count("*").alias("lines"), sketch.alias("sketch"))


def frequent_in_sketch(min_share: float) -> Column:
    """Array of the products (StockCode, est_lines) that a sketch puts on at least ``min_share`` of its lines."""
    # Estimates add up to little more than all lines, so fewer than this can reach the share.
    listed = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_share)))
    frequent = F.filter(listed, lambda x: x["count"] >= F.col("lines") * min_share)
    return F.transform(frequent, lambda x: F.struct(x["item"].alias("StockCode"), x["count"].alias("est_lines")))


def approx_heavy_hitter_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all lines with a product code, from one sketch of the lines."""
    return product_line_sketch(lines).select(F.inline(frequent_in_sketch(min_share)))


def approx_daily_distinct_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per day."""
    return (
        lines.where(F.col("InvoiceDate").isNotNull() & F.col("CustomerID").isNotNull())
        .groupBy(F.col("InvoiceDate").cast("date").alias("day"))
        .agg(F.approx_count_distinct("CustomerID", rsd).alias("customers"))
    )


def product_country_pivot(lines: DataFrame, null_country: str = "(none)") -> DataFrame:
    """One row per product, one net-units column per country (the spreadsheet view).

    Spellings that differ only in case or outer spaces share the column of
    their most used one, since column names must differ by more than that;
    lines without a country go to the column ``null_country``.  The list of
    spellings (a few hundred at most) is computed first so the pivot has
    fixed columns; a product without lines in a country has null there.
    """
    spellings = country_name_normalization(lines).where(F.trim("Country") != "").select(F.col("Country").alias("_spelling"), F.col("canonical").alias("_country"))
    names = sorted({r["_country"] for r in spellings.collect()} | {null_country})
    units = lines.groupBy("StockCode", "Country").agg(F.sum("Quantity").alias("units"))
    keyed = units.join(spellings, F.col("Country") == F.col("_spelling"), "left").withColumn("_country", F.coalesce("_country", F.lit(null_country)))
    return keyed.groupBy("StockCode").pivot("_country", names).agg(F.sum("units"))


def product_price_history(lines: DataFrame) -> DataFrame:
    """Each product's distinct prices with when they were charged and how much sold at them.

    The price list report with time: per (StockCode, UnitPrice) pair with a
    known product and price, the first and last invoice time, the number of
    lines and the net units.  One hash aggregation.
    """
    return (
        lines.where(F.col("StockCode").isNotNull() & F.col("UnitPrice").isNotNull())
        .groupBy("StockCode", "UnitPrice")
        .agg(
            F.min("InvoiceDate").alias("first_sold"),
            F.max("InvoiceDate").alias("last_sold"),
            F.count("*").alias("lines"),
            F.sum("Quantity").alias("units"),
        )
    )


def product_abc_classes(lines: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Products sorted into A, B and C by the part of total revenue that products with more revenue make up.

    Products with equal revenue share a class; those without revenue are C.
    """
    revenue = F.coalesce(F.sum(subtotal()), F.lit(0)).cast("decimal(38,3)")
    products = lines.where(F.col("StockCode").isNotNull()).groupBy("StockCode").agg(revenue.alias("_revenue"))
    products = products.withColumn("_earned", F.when(F.col("_revenue") > 0, F.col("_revenue")))
    total = to_money(products.agg(F.sum("_earned")).scalar())
    share = F.col("share_before")
    return with_larger_sum(products, "_earned", "_larger").select(
        "StockCode",
        to_money(F.col("_revenue")).alias("revenue"),
        (to_money(F.col("_larger")) / total).alias("share_before"),
    ).withColumn("abc_class", F.when(share < a_share, "A").when(share < b_share, "B").otherwise("C"))
