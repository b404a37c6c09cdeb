"""Dashboard reports served from the tables the jobs maintain.

The daily first-launch table (written by ``activity.build_dau_table`` or the
daily-active stream) and the order table (written by the order stream) are
partitioned by day, so a report for one day reads one or two day partitions
instead of decoding the whole message history on every refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.numbers import round_money
from shoplens.operators import activity, revenue
from shoplens.operators.series import yesterday_today
from shoplens.plans import defaults as d
from shoplens.sinks.tables import read_or_empty
from shoplens.streaming.common import with_batch_id
from shoplens.streaming.orders import ORDER_STORE_SCHEMA, current_orders


def read_dau_table(spark: SparkSession, table: str) -> DataFrame:
    """The first-launch table, whether written in one batch or by the stream
    (whose extra ``batch_id`` partitions are dropped)."""
    return read_or_empty(spark, table, with_batch_id(schemas.DAU_TABLE)).drop("batch_id")


def read_order_table(spark: SparkSession, table: str) -> DataFrame:
    """The stream's order table as one row per order id (smallest ``msg_id``)."""
    return current_orders(read_or_empty(spark, table, with_batch_id(ORDER_STORE_SCHEMA)).drop("batch_id"))


def served_dau_total(spark: SparkSession, dau_table: str, day: str = d.REPORT_DAY) -> DataFrame:
    """Devices active on a day: the rows of that day's partition."""
    rows = read_dau_table(spark, dau_table).where(F.col("log_date") == F.to_date(F.lit(day)))
    return rows.agg(F.count("*").alias("dau"))


def served_dau_by_hour(spark: SparkSession, dau_table: str, day: str = d.REPORT_DAY) -> DataFrame:
    """Devices by hour of their first launch on a day."""
    return activity.dau_by_hour(read_dau_table(spark, dau_table), day)


def served_realtime_hour_dau(spark: SparkSession, dau_table: str, day: str = d.REPORT_DAY) -> DataFrame:
    """First-launch devices per hour of a day next to the day before (two partitions)."""
    target = F.to_date(F.lit(day))
    rows = read_dau_table(spark, dau_table).where(
        F.col("log_date").between(F.date_sub(target, 1), target))
    per_hour = (rows.groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"))
                .agg(F.count("*").alias("devices")))
    return yesterday_today(per_hour, day, "devices", F.lit(0).cast("bigint"))


def served_order_amount_by_hour(spark: SparkSession, order_table: str,
                                day: str = d.REPORT_DAY) -> DataFrame:
    """Order amount per creation hour of a day, from that day's partition."""
    rows = read_order_table(spark, order_table).where(F.col("create_date") == F.to_date(F.lit(day)))
    return revenue.order_amount_by_hour(rows, day)


def served_order_amount_total(spark: SparkSession, order_table: str, day: str = d.REPORT_DAY) -> DataFrame:
    """Total order amount created on a day."""
    rows = read_order_table(spark, order_table).where(F.col("create_date") == F.to_date(F.lit(day)))
    return rows.agg(round_money(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount"))
