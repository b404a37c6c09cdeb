"""Order jobs over the new-order topic.

Each job decodes the order messages under ``tables_dir``, keeps every order
id once (its smallest ``msg_id``) and computes one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import revenue
from shoplens.operators.orders import REPORT_COLUMNS, decode_orders, orders, order_rejects as reject_rows
from shoplens.plans import defaults as d
from shoplens.schemas import REJECT
from shoplens.session import run_folder
from shoplens.sinks.tables import overwrite_partitions
from shoplens.sources.topics import ORDER_TOPIC, read_topic


def topic_orders(spark: SparkSession, tables_dir: str,
                 columns: list[str] | None = REPORT_COLUMNS) -> DataFrame:
    """Valid orders of the order topic, each id once, with the report columns
    (``columns=None`` keeps every field)."""
    return orders(read_topic(spark, tables_dir, ORDER_TOPIC), columns)


def order_rejects(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write order messages that are not orders, with the reason, to the quarantine
    table (a new folder under the work folder by default; partitioned by reason,
    each reason written replaced whole) and return it."""
    quarantine = quarantine or run_folder(spark, "order_rejects")
    overwrite_partitions(reject_rows(decode_orders(read_topic(spark, tables_dir, ORDER_TOPIC))),
                         quarantine, ["reason"])
    return spark.read.schema(REJECT).parquet(quarantine)


def order_amount_total(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY) -> DataFrame:
    """Total order amount created on a day."""
    return revenue.order_amount_total(topic_orders(spark, tables_dir), day)


def order_amount_by_hour(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY) -> DataFrame:
    """Order amount per creation hour of a day."""
    return revenue.order_amount_by_hour(topic_orders(spark, tables_dir), day)


def order_count(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY) -> DataFrame:
    """Orders per creation hour of a day, plus the day's total."""
    return revenue.order_count(topic_orders(spark, tables_dir), day)


def order_hour_series_filled(spark: SparkSession, tables_dir: str,
                             day: str = d.REPORT_DAY) -> DataFrame:
    """24-hour series of orders and amount, zeros for empty hours."""
    return revenue.order_hour_series_filled(spark, topic_orders(spark, tables_dir), day)


def order_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and amount for every date, with the change on the date before."""
    return revenue.order_daily_series(topic_orders(spark, tables_dir))


def sales_by_area(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                  width: int = d.AREA_BAND_WIDTH) -> DataFrame:
    """Orders and amount per province on a day, with a volume band."""
    return revenue.sales_by_area(topic_orders(spark, tables_dir), day, width)
