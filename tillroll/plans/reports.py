"""The six published sales reports and the line subtotal they share.

Each report is a lazy DataFrame built from the landed lines; nothing is
written here (see ``tillroll.plans.publish`` for the job that stores them).
Returns, zero prices, repeated rows and null keys all reach every report:
there is no row filter, and a null key forms its own group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_total, ratio, subtotal, to_money

# Collection each report is published to, in publishing order.
REPORT_COLLECTIONS = {
    "invoice_summary": "invoices",
    "product_units_ranking": "products_sold",
    "customer_spend_ranking": "customer_expenses",
    "invoice_price_ratio": "ratio_price_quantity_invoice",
    "product_country_share": "distribution_product_country",
    "product_price_list": "distribution_prices",
}


# Columns that tell a report's rows apart; null is a value like any other.
REPORT_KEYS = {
    "invoice_summary": ["InvoiceNo"],
    "product_units_ranking": ["StockCode"],
    "customer_spend_ranking": ["CustomerID"],
    "invoice_price_ratio": ["InvoiceNo"],
    "product_country_share": ["StockCode", "Country"],
    "product_price_list": ["StockCode", "UnitPrice"],
}


def line_subtotal(lines: DataFrame) -> DataFrame:
    """Every line with ``subtotal`` = Quantity x UnitPrice to 3 decimals (double)."""
    return lines.withColumn("subtotal", to_money(subtotal()))


def invoice_summary(lines: DataFrame) -> DataFrame:
    """Per invoice: its distinct customers and dates (sorted), net units and total value.

    One hash aggregation on InvoiceNo with map-side partial aggregation, so
    a large invoice never moves more than one partial row per partition.
    """
    return lines.groupBy("InvoiceNo").agg(
        F.sort_array(F.collect_set("CustomerID")).alias("customer_id_list"),
        F.sum("Quantity").alias("nb_elements"),
        to_money(money_total(subtotal())).alias("total"),
        F.sort_array(F.collect_set("InvoiceDate")).alias("invoice_date_list"),
    )


def product_units_ranking(lines: DataFrame) -> DataFrame:
    """Every product ranked by net units sold, the whole ranking (no limit)."""
    return (
        lines.groupBy("StockCode")
        .agg(F.sum("Quantity").alias("nb_products"))
        .orderBy(F.col("nb_products").desc_nulls_last(), F.col("StockCode").asc_nulls_first())
    )


def customer_spend_ranking(lines: DataFrame) -> DataFrame:
    """Every customer ranked by money spent; anonymous lines form one null customer."""
    return (
        lines.groupBy("CustomerID")
        .agg(to_money(money_total(subtotal())).alias("total_spent_per_customer"))
        .orderBy(
            F.col("total_spent_per_customer").desc_nulls_last(),
            F.col("CustomerID").asc_nulls_first(),
        )
    )


def invoice_price_ratio(lines: DataFrame) -> DataFrame:
    """Per invoice: total value, net units and the quantity-weighted price per unit.

    The ratio is taken from the rounded decimal total, so it matches the
    published total exactly; zero net units give a null ratio.
    """
    agg = lines.groupBy("InvoiceNo").agg(
        money_total(subtotal()).alias("_total"),
        F.sum("Quantity").alias("nb_elem_per_invoice"),
    )
    return agg.select(
        "InvoiceNo",
        to_money(F.col("_total")).alias("total_per_invoice"),
        "nb_elem_per_invoice",
        ratio(F.col("_total"), F.col("nb_elem_per_invoice"), 3).alias("price_quantity_ratio"),
    )


def product_country_share(lines: DataFrame) -> DataFrame:
    """How each product's net units split across countries.

    The per-product total is a window sum over the (product, country)
    aggregates instead of a second aggregation joined back, so the lines
    are scanned and shuffled once; the window's shuffle moves one row per
    (product, country) pair.  The null product gets no product total.
    """
    return with_country_shares(lines.groupBy("StockCode", "Country").agg(F.sum("Quantity").alias("total_per_country")))


def with_country_shares(pairs: DataFrame) -> DataFrame:
    """Product totals and shares of net units per (product, country), in report order."""
    per_product = F.sum("total_per_country").over(Window.partitionBy("StockCode"))
    return (
        pairs.withColumn(
            "total_per_products",
            F.when(F.col("StockCode").isNotNull(), per_product).cast("bigint"),
        )
        .withColumn("country_part", ratio(F.col("total_per_country"), F.col("total_per_products"), 3))
        .orderBy(
            F.col("Country").asc_nulls_first(),
            F.col("country_part").asc_nulls_first(),
            F.col("StockCode").asc_nulls_first(),
        )
    )


def product_price_list(lines: DataFrame) -> DataFrame:
    """The distinct (product, unit price) pairs, highest price first."""
    return (
        lines.select("StockCode", "UnitPrice")
        .distinct()
        .orderBy(F.col("UnitPrice").desc_nulls_last(), F.col("StockCode").asc_nulls_first())
    )


REPORTS = {
    "invoice_summary": invoice_summary,
    "product_units_ranking": product_units_ranking,
    "customer_spend_ranking": customer_spend_ranking,
    "invoice_price_ratio": invoice_price_ratio,
    "product_country_share": product_country_share,
    "product_price_list": product_price_list,
}


def report_totals_reconciliation(lines: DataFrame) -> DataFrame:
    """Check that the reports agree on total units and total money.

    Sums are taken over the reports' own outputs.  Money values are cast
    back to DECIMAL(38,3) before summing, which is exact because every
    published amount has three decimals, so agreement is tested exactly.
    """

    def sums(df: DataFrame, report: str, columns: dict) -> DataFrame:
        """One aggregation over a report: a (measure, report, value) row per measure."""
        aggs = [
            F.sum(F.col(c).cast("decimal(38,3)" if m == "money" else "decimal(38,0)")).cast("decimal(38,3)").alias(m)
            for m, c in columns.items()
        ]
        wide = df.agg(*aggs)
        return wide.select(
            F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("_v")) for m in columns])).alias("s")
        ).select("s.measure", F.lit(report).alias("report"), "s._v")

    parts = [
        sums(invoice_summary(lines), "invoice_summary", {"units": "nb_elements", "money": "total"}),
        sums(product_units_ranking(lines), "product_units_ranking", {"units": "nb_products"}),
        sums(product_country_share(lines), "product_country_share", {"units": "total_per_country"}),
        sums(customer_spend_ranking(lines), "customer_spend_ranking", {"money": "total_spent_per_customer"}),
        sums(invoice_price_ratio(lines), "invoice_price_ratio", {"money": "total_per_invoice"}),
    ]
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    same = Window.partitionBy("measure")
    present = F.count("_v").over(same)
    agrees = F.when(present == 0, F.lit(True)).otherwise(
        (present == F.count("*").over(same)) & (F.min("_v").over(same) == F.max("_v").over(same))
    )
    return allv.select("measure", "report", F.col("_v").cast("double").alias("value"), agrees.alias("agrees"))


def invoice_price_ratio_from_summary(summary: DataFrame) -> DataFrame:
    """invoice_price_ratio computed from invoice_summary's rows instead of the lines.

    The summary already holds each invoice's rounded total and net units;
    a three-decimal double turns back into the exact DECIMAL(20,3), so the
    ratio equals the one computed from the lines, without a scan or shuffle
    of the lines.
    """
    total = F.col("total").cast("decimal(20,3)")
    return summary.select(
        "InvoiceNo",
        F.col("total").alias("total_per_invoice"),
        F.col("nb_elements").alias("nb_elem_per_invoice"),
        ratio(total, F.col("nb_elements"), 3).alias("price_quantity_ratio"),
    )


def product_units_ranking_from_country_share(share: DataFrame) -> DataFrame:
    """product_units_ranking computed from product_country_share's rows.

    A product's net units are the sum of its per-country net units (null
    when all are null, as for the lines), so the ranking aggregates one row
    per (product, country) instead of every line.
    """
    return (
        share.groupBy("StockCode")
        .agg(F.sum("total_per_country").alias("nb_products"))
        .orderBy(F.col("nb_products").desc_nulls_last(), F.col("StockCode").asc_nulls_first())
    )


# Reports that the publishing job derives from another published report.
DERIVED_REPORTS = {
    "invoice_price_ratio": ("invoice_summary", invoice_price_ratio_from_summary),
    "product_units_ranking": ("product_country_share", product_units_ranking_from_country_share),
}
