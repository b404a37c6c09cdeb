"""Money and percentage expressions.

Money is summed exactly as a decimal and reported as a double with 2 decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,10)"


def to_money(text: Column) -> Column:
    """Parse an amount sent as text, with up to 10 decimals; null when it is not a number."""
    return text.try_cast(MONEY)


def to_number(text: Column) -> Column:
    """A number sent as text, as a double; null when it is anything else (``NaN`` or ``7d``, say)."""
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"), text.try_cast("double"))


def round_money(amount: Column) -> Column:
    """Round a summed amount half away from zero to 2 decimals, as a double."""
    return F.round(amount, 2).cast("double")


def percent_one_decimal(count: Column, total: Column) -> Column:
    """``floor(count * 1000 / total + 0.5) / 10``: a share rounded half up to one
    decimal; 0.0 when the total is 0."""
    ratio = F.try_divide(count.cast("double") * F.lit(1000.0), total.cast("double"))
    return F.coalesce(F.floor(ratio + F.lit(0.5)) / F.lit(10.0), F.lit(0.0)).cast("double")


def percent_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100, rounded half away from zero to 2 decimals;
    null when previous is null or 0."""
    cur = current.cast("decimal(38,4)")
    prev = previous.cast("decimal(38,4)")
    change = F.try_divide((cur - prev) * F.lit(100), prev)
    return F.when(prev != 0, F.round(change, 2)).cast("double")
