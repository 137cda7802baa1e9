"""Calendar helpers on TIMESTAMP_NTZ wall-clock times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts`` as a DATE."""
    return F.trunc(ts.cast("date"), "month")


def month_index(d: Column) -> Column:
    """Months since year 0, so that month offsets are plain differences."""
    return F.year(d) * 12 + F.month(d)


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds."""
    return F.timestamp_diff("MICROSECOND", start, end)


def days_between(start: Column, end: Column) -> Column:
    """end - start in fractional days."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))
