"""Column-expression helpers shared by the operators (pure Spark SQL expressions)."""

from barsense.functions.numeric import (
    clean_double,
    round_half_up,
    safe_div,
)
from barsense.functions.timeparse import parse_wall_clock, utc_day
from barsense.functions.calendar import add_weekdays, format_price, python_weekday

__all__ = [
    "add_weekdays",
    "clean_double",
    "format_price",
    "parse_wall_clock",
    "python_weekday",
    "round_half_up",
    "safe_div",
    "utc_day",
]
