"""Dashboard reports that combine devices and orders: the headline numbers,
yesterday/today hourly series, and per-day and per-day-hour KPI tables.

Each report decodes the topic once per message kind; day and hour
alignment uses gap-free grids bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import round_money
from shoplens.operators import activity, revenue
from shoplens.operators.launches import first_launch_hours
from shoplens.operators.series import fill_day_hours, fill_days, yesterday_today
from shoplens.plans import defaults as d
from shoplens.plans.activity import startup_launches
from shoplens.plans.revenue import topic_orders


def realtime_total(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                   zone: str = d.ZONE) -> DataFrame:
    """Three rows in order: daily active devices, new devices, order amount."""
    devices = activity.dau_and_new(startup_launches(spark, tables_dir, zone, ()), day)
    amount = revenue.order_amount_total(topic_orders(spark, tables_dir), day)
    # Both inputs are one row; the three figures are unpivoted from their product.
    figures = devices.crossJoin(amount)
    def figure(ord_: int, id_: str, name: str, value: str) -> F.Column:
        return F.struct(F.lit(ord_).alias("ord"), F.lit(id_).alias("id"), F.lit(name).alias("name"),
                        F.col(value).cast("double").alias("value"))

    rows = F.array(figure(1, "dau", "Daily active devices", "dau"),
                   figure(2, "new_mid", "New devices", "new_mid"),
                   figure(3, "order_amount", "Order amount", "amount"))
    return figures.select(F.inline(rows)).select(
        F.col("ord").cast("int").alias("ord"), "id", "name", "value")


def realtime_hour_dau(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                      zone: str = d.ZONE) -> DataFrame:
    """First-launch devices per hour of a day next to the day before.

    Both days come from one scan; only first launches of the two days reach
    the pivot.
    """
    target = F.to_date(F.lit(day))
    two_days = startup_launches(spark, tables_dir, zone, ()).where(
        F.col("log_date").between(F.date_sub(target, 1), target))
    per_hour = (first_launch_hours(two_days, zone).groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"))
                .agg(F.count("*").alias("devices")))
    return yesterday_today(per_hour, day, "devices", F.lit(0).cast("bigint"))


def realtime_hour_order_amount(spark: SparkSession, tables_dir: str,
                               day: str = d.REPORT_DAY) -> DataFrame:
    """Order amount per creation hour of a day next to the day before."""
    target = F.to_date(F.lit(day))
    two_days = topic_orders(spark, tables_dir).where(
        F.col("create_date").between(F.date_sub(target, 1), target))
    per_hour = (two_days.groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
                .agg(round_money(F.sum("amount")).alias("amount")))
    return yesterday_today(per_hour, day, "amount", F.lit(0.0).cast("double"))


def daily_kpi_table(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """One row per calendar day between the first and last launch day or order date:
    dau, new devices, launches, orders and order amount (0 for empty days)."""
    summary = activity.device_day_summary(startup_launches(spark, tables_dir, zone, ()))
    devices = summary.groupBy(F.col("log_date").alias("day")).agg(
        F.count("*").alias("dau"), F.count_if("is_new").alias("new_mid"),
        F.sum("launches").cast("bigint").alias("launches"))
    orders = (topic_orders(spark, tables_dir).groupBy(F.col("create_date").alias("day"))
              .agg(F.count("*").alias("orders"), round_money(F.sum("amount")).alias("order_amount")))
    zero = F.lit(0).cast("bigint")
    table = devices.join(orders, "day", "full")
    return fill_days(table, {"dau": zero, "new_mid": zero, "launches": zero, "orders": zero,
                             "order_amount": F.lit(0.0).cast("double")})


def hourly_kpi_table(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """24 rows per calendar day between the first and last launch day or order date:
    first-launch devices, active devices, orders and amount per hour."""
    launch_rows = startup_launches(spark, tables_dir, zone, ())
    order_rows = topic_orders(spark, tables_dir)
    # One aggregate per (day, device, hour) serves both device figures: the
    # hour holding a device's smallest launch is its first-launch hour, found
    # by a window over the device's hours of the day (at most 24 rows).
    per_hour = (launch_rows.groupBy("log_date", "mid", "log_hour")
                .agg(F.min("ts").alias("_first")))
    first_of_day = F.min("_first").over(Window.partitionBy("log_date", "mid"))
    devices = (per_hour.withColumn("_is_first", F.col("_first") == first_of_day)
               .groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"))
               .agg(F.count("*").alias("active_devices"),
                    F.count_if("_is_first").alias("first_launch_devices")))
    orders = (order_rows.groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
              .agg(F.count("*").alias("orders"), round_money(F.sum("amount")).alias("amount")))
    zero = F.lit(0).cast("bigint")
    table = devices.join(orders, ["day", "hour"], "full")
    return fill_day_hours(table, {"first_launch_devices": zero, "active_devices": zero,
                                  "orders": zero, "amount": F.lit(0.0).cast("double")})
