"""Calendar helpers. They operate only on dates, so results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Return the monthly partition value: ``YYYY-MM``, or ``undated`` for null."""
    return F.coalesce(
        F.substring(month_start(day).cast("string"), 1, 7), F.lit("undated")
    )


def explode_date_range(start_date: Column | date, end_date: Column | date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def days_until(day: date | str, column: Column | str) -> Column:
    """Return the number of days from a date column to ``day``, given as a date or an ISO string."""
    return F.datediff(F.lit(str(day)).cast("date"), column)


def year_bounds(year: int) -> tuple[date, date]:
    return date(year, 1, 1), date(year, 12, 31)
