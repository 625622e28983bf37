"""Null-safe arithmetic.

Spark runs with ANSI mode on, where ``x / 0`` raises.  Every ratio in the
library goes through :func:`safe_div`, which yields null for a zero or null
divisor, and floating inputs are normalised with :func:`clean_double` so that
NaN and infinities behave as SQL nulls (``NaN > 70`` is true in Spark).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when either side is null or ``den`` is 0."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def clean_double(c: Column | str) -> Column:
    """Cast to double and turn NaN, +inf and -inf into null."""
    x = col_of(c).cast("double")
    bad = F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))
    return F.when(bad, F.lit(None).cast("double")).otherwise(x)


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero (Spark's HALF_UP on the decimal text)."""
    return F.round(col_of(c).cast("double"), digits)
