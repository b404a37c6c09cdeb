"""Active-device metrics over launch records.

Inputs are valid launch rows (``operators.launches.launches``) or the daily
first-launch table (``first_launch_per_day``). Devices are compared exactly
by ``mid``. Distinct counts are exact unless the function says otherwise.

Skew: a single device may own a large share of launches. Every aggregate here
is keyed by a day and/or device and is combined map-side before its shuffle,
so a hot device costs one row per task, never one task holding its launches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.launches import first_launch_per_day
from shoplens.operators.series import fill_days, hour_fill, with_change_pct

# Size of the distinct-count sketches, as a power of two: exact for small groups, within about 1% for large ones.
SKETCH_BITS = 14


def _on(rows: DataFrame, day: str, column: str = "log_date") -> DataFrame:
    return rows.where(F.col(column) == F.to_date(F.lit(day)))


def launch_count(launch_rows: DataFrame, day: str) -> DataFrame:
    """Launches on ``day`` before any per-device dedup; identical messages count once."""
    return _on(launch_rows, day).agg(F.count_distinct("value").alias("launches"))


def dau_total(launch_rows: DataFrame, day: str) -> DataFrame:
    """Distinct devices with a launch on ``day``; 0 when none."""
    return _on(launch_rows, day).agg(F.count_distinct("mid").alias("dau"))


def dau_by_hour(first_rows: DataFrame, day: str) -> DataFrame:
    """Devices by the hour of their first launch on ``day`` (hours with devices only)."""
    return (_on(first_rows, day).groupBy(F.col("log_hour").alias("hour"))
            .agg(F.count("*").alias("dau")))


def dau_top_hours(first_rows: DataFrame, day: str, k: int = 10) -> DataFrame:
    """The ``k`` hours with the most first launches, ties to the earlier hour.

    At most 24 rows reach the ranking window.
    """
    order = Window.orderBy(F.desc("dau"), F.asc("hour"))
    ranked = dau_by_hour(first_rows, day).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("hour", "dau", F.col("rank").cast("int"))


def dau_hour_series_filled(spark: SparkSession, first_rows: DataFrame, day: str) -> DataFrame:
    """All 24 hours of first-launch counts on ``day``, zeros for empty hours."""
    return hour_fill(spark, dau_by_hour(first_rows, day), {"dau": F.lit(0).cast("bigint")})


def dau_cumulative(spark: SparkSession, first_rows: DataFrame, day: str) -> DataFrame:
    """Running count of devices first seen on ``day`` through each of the 24 hours."""
    filled = dau_hour_series_filled(spark, first_rows, day)
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("hour", F.sum("dau").over(running).cast("bigint").alias("dau_so_far"))


def hourly_active(launch_rows: DataFrame, day: str) -> DataFrame:
    """Distinct devices launching in each hour of ``day``; a device counts in every
    hour it launched."""
    return (_on(launch_rows, day).groupBy(F.col("log_hour").alias("hour"))
            .agg(F.count_distinct("mid").alias("devices")))


def device_days(launch_rows: DataFrame) -> DataFrame:
    """Distinct ``(mid, log_date)`` pairs: each device once per day it launched.

    Reports that need both per-day and per-device figures derive them from
    this one aggregate; its shuffle is planned once and reused by both.
    """
    return launch_rows.select("mid", "log_date").distinct()


def device_first_days(launch_rows: DataFrame) -> DataFrame:
    """``(mid, first_day)`` for every device: the earliest day it launched."""
    return device_days(launch_rows).groupBy("mid").agg(F.min("log_date").alias("first_day"))


def dau_and_new(launch_rows: DataFrame, day: str) -> DataFrame:
    """One row for ``day``: ``dau`` (devices active) and ``new_mid`` (devices whose
    first launch day is ``day``), from a single per-device aggregate."""
    target = F.to_date(F.lit(day))
    per_mid = (launch_rows.where(F.col("log_date") <= target).groupBy("mid")
               .agg(F.min("log_date").alias("first_day"),
                    F.max(F.col("log_date") == target).alias("active")))
    return per_mid.agg(F.count_if(F.col("active")).alias("dau"),
                       F.count_if(F.col("first_day") == target).alias("new_mid"))


def new_devices(launch_rows: DataFrame, day: str) -> DataFrame:
    """Devices whose first launch day in the whole table is ``day``."""
    target = F.to_date(F.lit(day))
    first = device_first_days(launch_rows.where(F.col("log_date") <= target))
    return first.agg(F.count_if(F.col("first_day") == target).alias("new_mid"))


def daily_active(launch_rows: DataFrame) -> DataFrame:
    """``(day, dau)`` for every day with a launch."""
    return (device_days(launch_rows).groupBy(F.col("log_date").alias("day"))
            .agg(F.count("*").alias("dau")))


def daily_new(launch_rows: DataFrame) -> DataFrame:
    """``(day, new_mid)``: devices first seen on each day."""
    return (device_first_days(launch_rows).groupBy(F.col("first_day").alias("day"))
            .agg(F.count("*").alias("new_mid")))


def device_day_summary(launch_rows: DataFrame) -> DataFrame:
    """One row per device and day: ``launches`` (distinct messages that day) and
    ``is_new`` (the day is the device's first).

    A single lineage: per-(day, device) aggregate, then a window over each
    device's days (one row per day, bounded by the calendar even for the
    busiest device). Reports built on it decode the messages once.
    """
    per_day = launch_rows.groupBy("log_date", "mid").agg(F.count_distinct("value").alias("launches"))
    first_day = F.min("log_date").over(Window.partitionBy("mid"))
    return per_day.withColumn("is_new", F.col("log_date") == first_day)


def new_devices_daily(launch_rows: DataFrame) -> DataFrame:
    """Per day with launches: active devices and devices seen for the first time."""
    return (device_day_summary(launch_rows).groupBy(F.col("log_date").alias("day"))
            .agg(F.count("*").alias("dau"), F.count_if("is_new").alias("new_mid")))


def dau_daily_series(launch_rows: DataFrame) -> DataFrame:
    """Every day between the first and last launch day: dau and the change on the day before."""
    filled = fill_days(daily_active(launch_rows), {"dau": F.lit(0).cast("bigint")})
    return with_change_pct(filled, "dau").select("day", "dau", "change_pct")


def device_first_seen(launch_rows: DataFrame) -> DataFrame:
    """Per device: first day, first ``ts``, active days, distinct launches, last day.

    One lineage: a per-(device, day) aggregate (identical messages fall on the
    same day, so distinct launches add up across days), then a per-device one.
    """
    per_day = launch_rows.groupBy("mid", "log_date").agg(
        F.min("ts").alias("_ts"), F.count_distinct("value").alias("_launches"))
    return per_day.groupBy("mid").agg(
        F.min("log_date").alias("first_day"),
        F.min("_ts").alias("first_ts"),
        F.count("*").alias("active_days"),
        F.sum("_launches").cast("bigint").alias("launches"),
        F.max("log_date").alias("last_day"),
    ).select("mid", "first_day", "first_ts", "active_days", "launches", "last_day")


def seen_set_members(launch_rows: DataFrame, day: str) -> DataFrame:
    """Distinct devices with a launch on ``day``: the day's seen-device set."""
    return _on(launch_rows, day).select("mid").distinct()


def seen_set_union(seen: DataFrame, additions: DataFrame) -> DataFrame:
    """Add ``(log_date, mid)`` pairs to a seen set; repeats change nothing."""
    return seen.select("log_date", "mid").unionByName(additions.select("log_date", "mid")).distinct()


def drop_seen(first_rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows whose ``(log_date, mid)`` is not yet in the seen set (left anti join).

    The seen side is reduced to distinct pairs first (combined map-side), so a
    device with many launches is one row on the join's build side, not a hot
    partition. The join strategy is left to adaptive execution: a day's seen
    set can be far too large to broadcast.
    """
    return first_rows.join(seen.select("log_date", "mid").distinct(), ["log_date", "mid"], "left_anti")


def dau_new_in_batch(launch_rows: DataFrame, cutoff: str) -> DataFrame:
    """Pairs ``(day, mid)`` of the batch read at or after ``cutoff`` (UTC
    ``yyyy-MM-dd HH:mm:ss``, compared with arrival time ``ktime``) that the earlier
    batch did not hold, with their earliest launch."""
    at = F.to_timestamp(F.lit(f"{cutoff} +00:00"), "yyyy-MM-dd HH:mm:ss XXX")
    earlier = launch_rows.where(F.col("ktime") < at)
    later = launch_rows.where(F.col("ktime") >= at)
    first_later = first_launch_per_day(later, columns=["log_date", "mid", "ts", "msg_id"])
    fresh = drop_seen(first_later, earlier.select("log_date", "mid"))
    return fresh.select(F.col("log_date").alias("day"), "mid", "ts", "msg_id")


def dau_by_area(first_rows: DataFrame) -> DataFrame:
    """Devices per day and province of their first launch of the day (null its own group)."""
    return (first_rows.groupBy(F.col("log_date").alias("day"), "area")
            .agg(F.count("*").alias("devices")))


def dau_by_channel_version(first_rows: DataFrame) -> DataFrame:
    """Devices per day, OS, store channel and app version of their first launch."""
    return (first_rows.groupBy(F.col("log_date").alias("day"), "os", "ch", "vs")
            .agg(F.count("*").alias("devices")))


def approx_devices(launch_rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Estimated distinct devices per ``keys``, from sketches that tasks merge, so devices
    are never shuffled. Null keys are groups of their own."""
    sketch = F.hll_sketch_agg("mid", F.lit(SKETCH_BITS))
    return launch_rows.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def dau_approx_by_day(launch_rows: DataFrame) -> DataFrame:
    """Estimated distinct devices per day."""
    return approx_devices(launch_rows.withColumnRenamed("log_date", "day"), ["day"], "dau_estimate")


def hourly_active_approx(launch_rows: DataFrame) -> DataFrame:
    """Estimated distinct devices per day and hour."""
    rows = launch_rows.withColumnsRenamed({"log_date": "day", "log_hour": "hour"})
    return approx_devices(rows, ["day", "hour"], "devices_estimate")


def dau_by_area_approx(launch_rows: DataFrame) -> DataFrame:
    """Estimated distinct devices per day and reported province."""
    return approx_devices(launch_rows.withColumnRenamed("log_date", "day"), ["day", "area"], "devices_estimate")


def seen_set_rollforward(launch_rows: DataFrame) -> DataFrame:
    """Per day from the first to the last launch day: active devices, devices new
    to the all-time seen set, and the seen set's size after the day.

    seen(d) = seen(d - 1) + active(d), so new_mid(d) counts devices whose first
    day is d and seen_total is the running sum of new_mid.
    """
    per_day = new_devices_daily(launch_rows).withColumnRenamed("dau", "active")
    filled = fill_days(per_day, {"active": F.lit(0).cast("bigint"),
                                 "new_mid": F.lit(0).cast("bigint")})
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("day", "active", "new_mid",
                         F.sum("new_mid").over(running).cast("bigint").alias("seen_total"))
