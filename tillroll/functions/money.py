"""Exact money arithmetic.

Prices are stored as doubles with at most seven decimals.  To get the
same answer on every engine and every partitioning, money is computed on
decimals: the price is cast to DECIMAL(18,7) (exact for seven decimals),
the quantity to DECIMAL(19,0) (every BIGINT fits), and their product is a
DECIMAL(38,7) with no loss.  Rounding is half away from zero, which is
what Spark's ``round`` does on decimals.  Results are turned into doubles
only at the very end, after summing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(18, 7)
QUANTITY_TYPE = T.DecimalType(19, 0)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def subtotal(quantity="Quantity", price="UnitPrice") -> Column:
    """Quantity x price rounded to 3 decimals, as an exact decimal; null if either is null."""
    return F.round(_col(quantity).cast(QUANTITY_TYPE) * _col(price).cast(PRICE_TYPE), 3)


def to_money(amount: Column) -> Column:
    """Exact decimal amount as a double."""
    return amount.cast("double")


def ratio(numerator: Column, denominator: Column, scale: int = 3) -> Column:
    """numerator / denominator rounded to ``scale`` decimals, half away from zero.

    Null when either side is null or the denominator is zero.  The sides
    are cast to DECIMAL(20,3) and DECIMAL(17,0), so the exact quotient keeps
    21 decimals and is rounded once (a wider type would make Spark cut the
    quotient to 6 decimals first and round twice).
    """
    num = numerator.cast(T.DecimalType(20, 3))
    den = denominator.cast(T.DecimalType(17, 0))
    return F.round(F.try_divide(num, F.when(den != 0, den)), scale).cast("double")


def money_total(amount: Column) -> Column:
    """Exact sum of amounts rounded to 3 decimals, kept as a decimal."""
    return F.round(F.sum(amount), 3)
