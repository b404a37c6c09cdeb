"""What leads to an order: the launch before it, and the steps on the way to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import round_money
from shoplens.operators.behaviour import SLICE_MS

# Tasks that the messages of one user and day are spread over.
SPREAD = 8


def last_before(asked: DataFrame, states: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """``asked`` (key, ts, item) with ``state``: that of the latest of ``states`` (key, ts, msg_id, state) up to then.

    Equal times go to the smallest ``msg_id``. A row without a key, or without
    an earlier state, gets null. Rows are ordered within a key's time slices
    only, so a key with very many rows is spread over many tasks; one state per
    slice is carried over to the slices after it.
    """
    piece = F.floor(F.col("ts") / slice_ms).alias("slice")
    value = F.struct("state").alias("state")  # tells a null state from none
    once = states.where("key is not null").groupBy("key", "ts").agg(F.min(F.struct("msg_id", "state")).alias("x")).select(
        "key", "ts", piece, F.col("x.state").alias("state")).select("key", "ts", "slice", value)
    rows = once.withColumn("item", F.lit(None).cast(asked.schema["item"].dataType)).withColumn("asks", F.lit(False)).unionByName(
        asked.where("key is not null").select("key", "ts", piece, "item", F.lit(True).alias("asks")), allowMissingColumns=True)
    within = Window.partitionBy("key", "slice").orderBy("ts", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("state", F.last("state", ignorenulls=True).over(within)).where("asks")
    last = once.groupBy("key", "slice").agg(F.max_by("state", "ts").alias("state"))
    slices = last.unionByName(asked.where("key is not null").select("key", piece).distinct(), allowMissingColumns=True).groupBy(
        "key", "slice").agg(F.first("state", ignorenulls=True).alias("state"))
    # A key has few slices, however many rows: the calendar bounds them.
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("key", "slice", F.last("state", ignorenulls=True).over(before).alias("earlier")).where("earlier is not null")
    found = placed.join(carried, ["key", "slice"], "left").select("key", "ts", "item", F.coalesce("state", "earlier")["state"].alias("state"))
    return found.unionByName(asked.where("key is null").select("key", "ts", "item"), allowMissingColumns=True)


def channel_revenue(order_rows: DataFrame, launch_rows: DataFrame) -> DataFrame:
    """Orders and amount per day and store channel of the buyer's last launch before ordering.

    ``order_rows``: one per order, with user_id, ts, create_date and amount.
    """
    asked = order_rows.select(F.expr("nullif(user_id, '')").alias("key"), "ts", F.struct("create_date", "amount").alias("item"))
    states = launch_rows.select(F.expr("nullif(uid, '')").alias("key"), "ts", "msg_id", F.col("ch").alias("state"))
    return last_before(asked, states).groupBy(F.col("item.create_date").alias("day"), F.col("state").alias("ch")).agg(
        F.count("*").alias("orders"), round_money(F.sum("item.amount")).alias("amount"))


def next_step(users: DataFrame, records: DataFrame, reached: str, name: str) -> DataFrame:
    """``users`` with ``name``: the time of the first of ``records`` (day, user, ts) at or after ``reached``, or null."""
    part = F.pmod(F.xxhash64("ts"), F.lit(SPREAD)).cast("int").alias("part")
    spread = users.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    joined = spread.join(records.select("day", "user", "ts", part), ["day", "user", "part"], "left")
    return joined.groupBy(*users.columns).agg(F.min(F.when(F.col("ts") >= F.col(reached), F.col("ts"))).alias(name))


def purchase_funnel(launched: DataFrame, clicks: DataFrame, carts: DataFrame, ordered: DataFrame) -> DataFrame:
    """Per day, users who launched, then clicked, then filled the cart, then ordered; each input has day, user and ts.

    Taking the earliest time for each step leaves the most room for the next,
    so one time per user and step decides.
    """
    users = launched.groupBy("day", "user").agg(F.min("ts").alias("launched"))
    users = next_step(users, clicks, "launched", "clicked")
    users = next_step(users, carts, "clicked", "carted")
    users = next_step(users, ordered, "carted", "ordered")
    return users.groupBy("day").agg(*[F.count(x).alias(x) for x in ("launched", "clicked", "carted", "ordered")])
