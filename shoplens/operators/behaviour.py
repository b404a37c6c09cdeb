"""What devices do between launches, how products are used, and who comes back.

Behaviour records are decoded like launches (``launches.decode_startups`` with
the behaviour fields), so both have ``mid``, ``ts``, ``log_date`` and ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import percent_one_decimal

# Length of the time slices that a device's records are split into, in milliseconds.
SLICE_MS = 6 * 3600 * 1000


def launch_sessions(launch_rows: DataFrame, events: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """One row per device and launch time, with what the device did until its next launch.

    An as-of join without a join: launches and events share one list, and a
    running maximum gives each event the latest launch before it. The list is
    split by device and time slice, so a device that sends a tenth of all
    events is spread over many tasks; each slice starts with the last launch of
    the slices before it (one small row). Events before a device's first
    launch belong to no session; identical messages count once.
    """
    piece = F.floor(F.col("ts") / slice_ms).alias("slice")
    # The list is used twice and decoded once: both uses read the shuffle that merges equal records. As is_launch is a
    # value there and no key, the optimizer can't leave the merge out for the maximum below, which would decode all again.
    records = launch_rows.select(
        "mid", piece, "ts", F.lit(True).alias("is_launch"), F.lit(None).cast("string").alias("item"), F.lit("launch").alias("digest")
    ).unionByName(events.select(
        "mid", piece, "ts", F.lit(False).alias("is_launch"), F.col("itemid").alias("item"), F.sha2("value", 256).alias("digest"))
    ).dropDuplicates(["mid", "slice", "ts", "item", "digest"])
    launch_ts = F.when(F.col("is_launch"), F.col("ts"))
    # A device has few slices, however much it sends: the calendar bounds them.
    before = Window.partitionBy("mid").orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)
    carried = records.groupBy("mid", "slice").agg(F.max(launch_ts).alias("last")).select(
        "mid", "slice", F.max("last").over(before).alias("ts")).where("ts is not null")
    within = Window.partitionBy("mid", "slice").orderBy("ts", F.desc("is_launch")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = records.select("mid", "slice", "ts", "is_launch", "item").unionByName(
        carried.select("*", F.lit(True).alias("is_launch"), F.lit(None).cast("string").alias("item"))).withColumn(
        "start_ts", F.max(launch_ts).over(within)).where("start_ts is not null")
    return placed.groupBy("mid", "start_ts").agg(
        F.count_if(~F.col("is_launch")).alias("events"), F.count_distinct("item").alias("items"), F.max("ts").alias("last_ts"))


def item_engagement(events: DataFrame) -> DataFrame:
    """Events and devices per day, product and kind of event; identical messages count once."""
    per_device = events.select("log_date", "itemid", "evid", "mid", F.sha2("value", 256).alias("digest")).distinct().groupBy(
        "log_date", "itemid", "evid", "mid").agg(F.count("*").alias("events"))
    return per_device.groupBy(F.col("log_date").alias("day"), "itemid", "evid").agg(
        F.sum("events").cast("bigint").alias("events"), F.count("*").alias("devices"))


def device_retention(launch_rows: DataFrame) -> DataFrame:
    """Of the devices first seen on a day, how many are active some days later.

    One pass: each device's active days are merged into a set, which the
    calendar bounds, and every day in it is counted from the earliest.
    """
    days = launch_rows.groupBy("mid").agg(F.collect_set("log_date").alias("days")).withColumn("first_day", F.array_min("days"))
    counted = days.select("first_day", F.explode("days").alias("day")).groupBy(
        "first_day", F.datediff("day", "first_day").alias("days_after")).agg(F.count("*").alias("devices"))
    all_devices = F.max(F.when(F.col("days_after") == 0, F.col("devices"))).over(Window.partitionBy("first_day"))
    return counted.select("first_day", "days_after", "devices", percent_one_decimal(F.col("devices"), all_devices).alias("retained_pct"))
