"""Revenue reports over time, country and basket.

Revenue is always the exact sum of three-decimal line subtotals (see
``tillroll.functions.money``), turned into a double at the end.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import money_total, ratio, subtotal, to_money
from tillroll.operators.ranking import with_strictly_smaller


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("InvoiceDate").isNotNull())


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Net revenue, units, invoices and customers per calendar month."""
    return (
        _dated(lines)
        .groupBy(month_start(F.col("InvoiceDate")).alias("month"))
        .agg(
            to_money(F.sum(subtotal())).alias("revenue"),
            F.sum("Quantity").alias("units"),
            F.count_distinct("InvoiceNo").alias("invoices"),
            F.count_distinct("CustomerID").alias("customers"),
        )
    )


def monthly_revenue_restatement(lines: DataFrame) -> DataFrame:
    """Each month's revenue as it was known after every later month's landings.

    One row per calendar month of sale and calendar month of landing.  The
    running sum goes over these few rows of a month, not over its lines.
    """
    landed = (
        _dated(lines)
        .groupBy(month_start(F.col("InvoiceDate")).alias("month"), month_start(F.col("loaded_at")).alias("landed_month"))
        .agg(F.count("*").alias("lines"), F.coalesce(F.sum(subtotal()), F.lit(0)).alias("landed"))
    )
    sofar = Window.partitionBy("month").orderBy("landed_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return landed.select(
        "month", "landed_month", "lines", to_money(F.col("landed")).alias("landed_revenue"), to_money(F.sum("landed").over(sofar)).alias("known_revenue")
    )


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """Each month's change in revenue, explained by units, prices, and products that came or went.

    Products sold in both months change revenue by their units, at the old
    price per unit, and by their price, for the new units.  Each product's
    month counts once for itself and once as the month before the next, so
    two months meet in one aggregation instead of a join.
    """
    known = [F.col(c).isNotNull() for c in ("StockCode", "InvoiceDate", "Quantity", "UnitPrice")]
    monthly = (
        lines.where(known[0] & known[1] & known[2] & known[3])
        .groupBy("StockCode", month_start(F.col("InvoiceDate")).alias("_month"))
        .agg(F.sum("Quantity").alias("_units"), F.sum(subtotal()).alias("_money"))
    )
    sides = F.explode(
        F.array(
            F.struct(F.col("_month").alias("month"), F.col("_units").alias("u"), F.col("_money").alias("r"), F.lit(None).alias("u0"), F.lit(None).alias("r0")),
            F.struct(F.add_months("_month", 1).alias("month"), F.lit(None).alias("u"), F.lit(None).alias("r"), F.col("_units").alias("u0"), F.col("_money").alias("r0")),
        )
    )
    pairs = monthly.select("StockCode", sides.alias("_side")).select("StockCode", "_side.*").groupBy("StockCode", "month")
    pairs = pairs.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("u", "r", "u0", "r0")])

    both, change = (F.col("u") > 0) & (F.col("u0") > 0), to_money(F.col("r") - F.col("r0"))
    old_price = F.try_divide(to_money(F.col("r0")), F.col("u0"))
    effects = {
        "volume_effect": F.when(both, (F.col("u") - F.col("u0")) * old_price),
        "price_effect": F.when(both, to_money(F.col("r")) - F.col("u") * old_price),
        "new_effect": F.when(F.col("u0") <= 0, change),
        "lost_effect": F.when(~both & (F.col("u0") > 0), change),
    }
    sums = {"revenue": to_money(F.sum("r")), "previous_revenue": to_money(F.sum("r0"))} | {k: F.sum(v) for k, v in effects.items()}
    found = pairs.groupBy("month").agg(*[value.alias(name) for name, value in sums.items()])
    # Months without lines have a row too.
    span = monthly.agg(F.min("_month").alias("first"), F.max("_month").alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    return months.join(found, "month", "left").fillna(0.0).select("month", *sums)


def revenue_rollup_country_month(lines: DataFrame) -> DataFrame:
    """Revenue by (country, month), per country and in total, in one rollup.

    ``grouping_id`` tells the subtotal rows from a null Country or month
    that is a real group.
    """
    agg = (
        _dated(lines)
        .withColumn("month", month_start(F.col("InvoiceDate")))
        .rollup("Country", "month")
        .agg(to_money(F.sum(subtotal())).alias("revenue"), F.grouping_id().alias("_gid"))
    )
    level = F.when(F.col("_gid") == 0, "country_month").when(F.col("_gid") == 1, "country").otherwise("all")
    return agg.select(level.alias("level"), "Country", "month", "revenue")


def _daily_calendar(daily: DataFrame) -> DataFrame:
    """Every day from the first to the last day of ``daily`` (one row per day).

    The bounds come from a scalar subquery, so the calendar is generated
    inside the plan and never built on the Spark driver.
    """
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("day")).where(F.col("day").isNotNull())


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue of every day from the first to the last invoice day, 0 on days without lines.

    Days are few (hundreds per year) whatever the data volume, so the
    calendar join and the day-ordered windows built on this run on a
    small table.
    """
    daily = (
        _dated(lines)
        .groupBy(F.col("InvoiceDate").cast("date").alias("day"))
        .agg(F.sum(subtotal()).alias("_rev"))
    )
    cal = _daily_calendar(daily)
    return cal.join(daily, "day", "left").select(
        "day", F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(38,3)")).alias("revenue")
    )


def daily_revenue_rolling_7d(lines: DataFrame) -> DataFrame:
    """Daily revenue with the trailing seven-day total (the day and six before it)."""
    days = daily_revenue(lines).withColumn("_n", F.unix_date("day"))
    w = Window.orderBy("_n").rangeBetween(-6, 0)
    return days.select(
        "day",
        to_money(F.col("revenue")).alias("revenue"),
        to_money(F.sum("revenue").over(w)).alias("revenue_7d"),
    )


def daily_revenue_anomalies(lines: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` standard deviations from the
    mean of the ``window_days`` days before it (days without lines count as 0)."""
    days = daily_revenue(lines).withColumn("_n", F.unix_date("day")).withColumn("_r", F.col("revenue").cast("double"))
    w = Window.orderBy("_n").rangeBetween(-window_days, -1)
    stats = days.select(
        "day",
        "_r",
        F.count("_r").over(w).alias("_k"),
        F.avg("_r").over(w).alias("trailing_mean"),
        F.stddev_pop("_r").over(w).alias("trailing_sd"),
    )
    return stats.where(
        (F.col("_k") == window_days) & (F.abs(F.col("_r") - F.col("trailing_mean")) > threshold * F.col("trailing_sd"))
    ).select("day", F.col("_r").alias("revenue"), "trailing_mean", "trailing_sd")


def weekday_hour_revenue(lines: DataFrame) -> DataFrame:
    """Revenue and lines by weekday (1 = Monday) and hour of invoice time."""
    return (
        _dated(lines)
        .groupBy(
            (F.weekday("InvoiceDate") + 1).alias("weekday"),
            F.hour("InvoiceDate").alias("hour"),
        )
        .agg(to_money(F.sum(subtotal())).alias("revenue"), F.count("*").alias("lines"))
    )


def country_basket_value(lines: DataFrame) -> DataFrame:
    """Per country: distinct invoices, revenue and average value per invoice."""
    agg = lines.groupBy("Country").agg(
        F.count_distinct("InvoiceNo").alias("invoices"),
        money_total(subtotal()).alias("_rev"),
    )
    return agg.select(
        "Country",
        "invoices",
        to_money(F.col("_rev")).alias("revenue"),
        ratio(F.col("_rev"), F.col("invoices"), 3).alias("avg_invoice_value"),
    )


def country_price_per_unit(lines: DataFrame) -> DataFrame:
    """Per country: revenue, net units and the quantity-weighted price per unit."""
    agg = lines.groupBy("Country").agg(
        money_total(subtotal()).alias("_rev"),
        F.sum("Quantity").alias("units"),
    )
    return agg.select(
        "Country",
        to_money(F.col("_rev")).alias("revenue"),
        "units",
        ratio(F.col("_rev"), F.col("units"), 3).alias("price_per_unit"),
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """How many invoices have each number of lines (repeated rows count as lines)."""
    sizes = lines.groupBy("InvoiceNo").agg(F.count("*").alias("lines_per_invoice"))
    return sizes.groupBy("lines_per_invoice").agg(F.count("*").alias("invoices"))


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Per invoice, the rounded exact total (decimal), as in the invoice summary."""
    return lines.groupBy("InvoiceNo").agg(money_total(subtotal()).alias("total"))


def invoice_value_deciles(lines: DataFrame) -> DataFrame:
    """Every invoice with a non-null total, placed in a value decile (1-10).

    decile = 1 + floor(10 * s / N), s = invoices with a strictly smaller
    total.  The ranking is distributed: invoices are range-partitioned by
    total and each partition adds its offset (see ``with_strictly_smaller``),
    so no single task sees all invoices.
    """
    totals = invoice_totals(lines).where(F.col("total").isNotNull())
    ranked, n = with_strictly_smaller(totals, "total", "_s")
    return ranked.select(
        "InvoiceNo",
        to_money(F.col("total")).alias("total"),
        (F.floor(F.col("_s") * 10 / F.lit(max(n, 1))) + 1).cast("int").alias("decile"),
    )


def invoice_sample_by_country(lines: DataFrame, fraction: float = 0.01, seed: int = 42, fractions: dict = None) -> DataFrame:
    """All lines of a random sample of whole invoices, stratified by the invoice's country.

    Each invoice is kept with probability ``fraction`` (or ``fractions``
    [country] for its country), decided by a seeded hash of its number, so
    an invoice is in or out as a whole, the same seed gives the same
    sample, and the choice does not depend on the invoice's content.  An
    invoice's country is the first of its lines' countries in code-point
    order.  With one fraction for every country, no invoice-level
    aggregation is needed and the sample is a plain filter on the lines.
    """
    u = F.pmod(F.xxhash64(F.col("InvoiceNo"), F.lit(seed)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    if not fractions:
        return lines.where(u < F.lit(fraction))
    country = lines.groupBy("InvoiceNo").agg(F.min("Country").alias("_country"))
    rate = F.lit(fraction)
    for name, f in fractions.items():
        rate = F.when(F.col("_country") == F.lit(name), F.lit(f)).otherwise(rate)
    chosen = country.where(u < rate).select("InvoiceNo")
    return lines.join(chosen, "InvoiceNo", "left_semi")
