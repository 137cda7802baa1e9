"""Sales against the product catalogue: list prices and when they were in force."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import subtotal, to_money


def price_periods(catalog: DataFrame) -> DataFrame:
    """When each list price of a product was in force: StockCode, valid_from, valid_until, price.

    The latest entry of a day corrects the others; entries that repeat the
    price before them continue its period.  A product's last period has no
    end.
    """
    days = catalog.groupBy("StockCode", "valid_from").agg(F.max_by("ListPrice", "catalog_id").alias("price"))
    product = Window.partitionBy("StockCode").orderBy("valid_from")
    starts = F.row_number().over(product).eqNullSafe(1) | ~F.col("price").eqNullSafe(F.lag("price").over(product))
    return days.withColumn("_starts", starts).where("_starts").select(
        "StockCode", "valid_from", F.lead("valid_from").over(product).alias("valid_until"), "price"
    )


def price_in_force_breaks(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sale lines charged at a list price of the product that was not in force that day.

    Tells the price in force and the period of the price charged: the
    latest one before, or else the first one after.  A product's few
    periods travel as one array, so each line meets one catalogue row
    however often the price changed.
    """
    periods = (
        price_periods(catalog)
        .groupBy("StockCode")
        .agg(F.collect_list(F.struct("valid_from", "valid_until", "price")).alias("periods"))
        # With a single period no other price can have been charged.
        .where(F.size("periods") > 1)
    )
    sales = lines.where(
        F.col("InvoiceNo").rlike("^[0-9]")
        & (F.col("Quantity") > 0)
        & F.col("InvoiceDate").isNotNull()
        & F.col("UnitPrice").isNotNull()
    )
    day, now = F.col("InvoiceDate"), F.col("_now")
    in_force = F.filter("periods", lambda p: (p["valid_from"] <= day) & (p["valid_until"].isNull() | (day < p["valid_until"])))
    charged = F.filter("periods", lambda p: p["price"] == F.col("UnitPrice"))
    earlier = F.array_max(F.filter("_charged", lambda p: p["valid_from"] < now["valid_from"]))
    later = F.array_min(F.filter("_charged", lambda p: p["valid_from"] > now["valid_from"]))
    return (
        sales.join(periods, "StockCode")
        .withColumn("_charged", charged)
        .where(F.size("_charged") > 0)
        .withColumn("_now", F.get(in_force, F.lit(0)))
        .where(now["price"] != F.col("UnitPrice"))
        .withColumn("_other", F.coalesce(earlier, later))
        .select(
            "InvoiceNo",
            "StockCode",
            "InvoiceDate",
            "Quantity",
            "UnitPrice",
            now["price"].alias("price_in_force"),
            F.col("_other.valid_from").alias("charged_from"),
            F.col("_other.valid_until").alias("charged_until"),
        )
    )


def category_sales_report(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each month's sales per product category, and how far the prices charged lay below list price.

    A line takes the category and list price of the product's entry that
    was valid at the time.  A product's few entries travel as one array, so
    each line meets one catalogue row however often the entry changed.
    """
    entries = catalog.groupBy("StockCode", "valid_from").agg(F.max_by(F.struct("Category", "ListPrice"), "catalog_id").alias("entry"))
    entries = entries.groupBy("StockCode").agg(F.array_sort(F.collect_list(F.struct("valid_from", "entry"))).alias("entries"))
    valid = F.filter("entries", lambda x: x["valid_from"] <= F.col("InvoiceDate"))

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0).cast("decimal(38,3)"))

    revenue, list_value = subtotal(), subtotal("Quantity", F.col("_entry.ListPrice"))
    report = (
        lines.where(F.col("InvoiceDate").isNotNull())
        .join(entries, "StockCode", "left")
        .withColumn("_entry", F.try_element_at(valid, F.lit(-1))["entry"])
        .groupBy(month_start(F.col("InvoiceDate")).alias("month"), F.col("_entry.Category").alias("Category"))
        .agg(
            F.count("*").alias("lines"),
            F.coalesce(F.sum("Quantity"), F.lit(0)).alias("units"),
            total(revenue).alias("_revenue"),
            total(F.when(list_value.isNotNull(), revenue)).alias("_listed"),
            total(F.when(revenue.isNotNull(), list_value)).alias("_list"),
        )
    )
    money = {"revenue": "_revenue", "listed_revenue": "_listed", "list_value": "_list"}
    return report.select("month", "Category", "lines", "units", *[to_money(F.col(c)).alias(name) for name, c in money.items()]).withColumn(
        "discount", 1 - F.try_divide("listed_revenue", "list_value")
    )
