"""Order metrics over decoded orders (``operators.orders.orders``): one row per
order id with ``create_date``, ``create_hour``, ``area`` and ``amount``.

Money is summed as a decimal and rounded half away from zero to 2 decimals at
the end, so totals do not drift with floating-point order of addition.
Gross order value: every status counts, later updates and deletes do not
change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.numbers import round_money
from shoplens.operators.series import fill_days, hour_fill, with_change_pct


def _zero_money() -> F.Column:
    return F.lit(0.0).cast("double")


def _on(order_rows: DataFrame, day: str) -> DataFrame:
    return order_rows.where(F.col("create_date") == F.to_date(F.lit(day)))


def _amount() -> F.Column:
    return round_money(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount")


def order_amount_total(order_rows: DataFrame, day: str) -> DataFrame:
    """Total amount of orders created on ``day``; 0.0 when there are none."""
    return _on(order_rows, day).agg(_amount())


def order_amount_by_hour(order_rows: DataFrame, day: str) -> DataFrame:
    """Amount per creation hour of ``day``, hours with orders only."""
    return (_on(order_rows, day).groupBy(F.col("create_hour").alias("hour")).agg(_amount()))


def order_count(order_rows: DataFrame, day: str) -> DataFrame:
    """Orders per creation hour of ``day`` plus a null-hour row with the day's total.

    The total row is a separate global aggregate so that it exists (with 0)
    even on a day without orders.
    """
    on_day = _on(order_rows, day)
    hourly = on_day.groupBy(F.col("create_hour").alias("hour")).agg(F.count("*").alias("orders"))
    total = on_day.agg(F.count("*").alias("orders")).select(
        F.lit(None).cast("string").alias("hour"), "orders")
    return hourly.unionByName(total)


def orders_by_day_hour(order_rows: DataFrame) -> DataFrame:
    """``(day, hour, orders, amount)`` for every creation day and hour with orders."""
    return (order_rows.groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
            .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount_sum")))


def order_hour_series_filled(spark: SparkSession, order_rows: DataFrame, day: str) -> DataFrame:
    """All 24 hours of ``day`` with orders and amount, zeros for empty hours."""
    hourly = (_on(order_rows, day).groupBy(F.col("create_hour").alias("hour"))
              .agg(F.count("*").alias("orders"), _amount()))
    return hour_fill(spark, hourly, {"orders": F.lit(0).cast("bigint"), "amount": _zero_money()})


def order_daily_series(order_rows: DataFrame) -> DataFrame:
    """Every date between the first and last order date: orders, amount and the
    amount's change on the date before."""
    daily = (order_rows.groupBy(F.col("create_date").alias("day"))
             .agg(F.count("*").alias("orders"), _amount()))
    filled = fill_days(daily, {"orders": F.lit(0).cast("bigint"), "amount": _zero_money()})
    return with_change_pct(filled, "amount").select("day", "orders", "amount", "change_pct")


def sales_by_area(order_rows: DataFrame, day: str, width: int = 100) -> DataFrame:
    """Orders and amount per province on ``day``, with a volume band for map shading."""
    per_area = _on(order_rows, day).groupBy("area").agg(F.count("*").alias("orders"), _amount())
    return per_area.select("area", "orders", "amount",
                           F.floor(F.col("orders") / F.lit(width)).cast("bigint").alias("band"))
