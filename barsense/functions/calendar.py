"""Calendar helpers: weekdays, trading-day arithmetic and price formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsense.functions.numeric import col_of


def python_weekday(d: Column | str) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(col_of(d))


def add_weekdays(d: Column | str, n: int = 3) -> Column:
    """The ``n``-th Monday-to-Friday date strictly after date ``d`` (no holiday calendar).

    With ``wd`` the weekday (Monday 0) the answer is
    ``d + n + 2 * floor((min(wd, 4) + n) / 5) - max(wd - 4, 0)``: every passed
    weekend adds two days, and a weekend start first rolls back to Friday.
    """
    day = F.to_date(col_of(d))
    wd = F.weekday(day)
    shift = (
        F.lit(n)
        + F.lit(2) * F.floor((F.least(wd, F.lit(4)) + F.lit(n)) / F.lit(5))
        - F.greatest(wd - F.lit(4), F.lit(0))
    )
    return F.date_add(day, shift.cast("int"))


def format_price(c: Column | str) -> Column:
    """``1234.5`` -> ``'1,234.50'``; null stays null."""
    return F.format_number(col_of(c).cast("double"), 2)
