"""Reports that connect orders with what the buyer did before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import text_epoch_ms
from shoplens.operators import purchases
from shoplens.operators.launches import launches
from shoplens.operators.orders import decode_orders, orders_once, valid_orders
from shoplens.plans.activity import startup_launches
from shoplens.sources.topics import EVENT_TOPIC, ORDER_TOPIC, read_topic

# Creation times of orders are on the shop's clock, eight hours ahead of UTC all year.
SHOP_HOURS, SHOP_ZONE = 8, "+08:00"


def timed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose creation time exists, each id once: user_id, ts (epoch ms), create_date, amount."""
    rows = valid_orders(decode_orders(read_topic(spark, tables_dir, ORDER_TOPIC), ["user_id"])).withColumn(
        "ts", text_epoch_ms(F.col("create_time"), SHOP_HOURS)).where("ts is not null")
    return orders_once(rows, ["user_id", "ts", "create_date", "amount"])


def channel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders and amount by the channel of the buyer's last launch before ordering (null without one)."""
    return purchases.channel_revenue(timed_orders(spark, tables_dir), startup_launches(spark, tables_dir, fields=("uid", "ch")))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users a day launch the app, then click a product, fill the cart and order, in that order."""
    def steps(rows: DataFrame) -> DataFrame:
        return rows.where("uid != ''").select(F.col("log_date").alias("day"), F.col("uid").alias("user"), "ts")

    # Clicks and cart events come from one pass over the behaviour log.
    events = launches(read_topic(spark, tables_dir, EVENT_TOPIC), SHOP_ZONE, ["uid", "evid"]).where(
        F.col("evid").isin("item_click", "cart_add")).select("log_date", "uid", "evid", "ts").checkpoint()
    orders = timed_orders(spark, tables_dir).where("user_id != ''").select(
        F.col("create_date").alias("day"), F.col("user_id").alias("user"), "ts")
    return purchases.purchase_funnel(steps(startup_launches(spark, tables_dir, SHOP_ZONE, ("uid",))), steps(events.where("evid = 'item_click'")),
                                     steps(events.where("evid = 'cart_add'")), orders)
