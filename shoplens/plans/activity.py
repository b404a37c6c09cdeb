"""Active-device jobs over the startup topic.

Each job reads the landed topic messages under ``tables_dir``, decodes the
startup messages into launches and computes one report. Parameters default
to ``plans.defaults``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from shoplens import schemas
from shoplens.operators import activity
from shoplens.operators.launches import (
    DAU_COLUMNS,
    LAUNCH_COLUMNS,
    decode_startups,
    first_launch_hours,
    first_launch_per_day,
    launches,
    startup_rejects as reject_rows,
    valid_launches,
)
from shoplens.operators.series import fill_days
from shoplens.plans import defaults as d
from shoplens.session import run_folder
from shoplens.sinks.tables import overwrite_partitions, read_or_empty
from shoplens.sources.topics import STARTUP_TOPIC, read_topic

# The persisted all-time seen-device set: each device with the day it was added.
SEEN_SET_SCHEMA = StructType([StructField("mid", StringType()), StructField("first_day", DateType())])


def startup_launches(spark: SparkSession, tables_dir: str, zone: str = d.ZONE,
                     fields: Sequence[str] = schemas.LAUNCH_TEXT_FIELDS) -> DataFrame:
    """Valid launches of the startup topic (every message, resends included), with the text ``fields`` named.

    Reading a field costs time for every message, so reports name only what they use.
    """
    return launches(read_topic(spark, tables_dir, STARTUP_TOPIC), zone, fields)


def first_hours(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """Hour of each device's first launch of a day, computed from the whole topic."""
    return first_launch_hours(startup_launches(spark, tables_dir, zone, ()), zone)


# What a first launch is named and ordered by.
FIRST_COLUMNS = ["log_date", "mid", "ts", "msg_id"]


def first_launches(spark: SparkSession, tables_dir: str, zone: str = d.ZONE,
                   fields: Sequence[str] = ()) -> DataFrame:
    """Each device's first launch of a day with the text ``fields`` named, computed from the whole topic."""
    return first_launch_per_day(startup_launches(spark, tables_dir, zone, fields), columns=[*FIRST_COLUMNS, *fields])


def startup_decode(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """Typed launch records, one per valid startup message."""
    return startup_launches(spark, tables_dir, zone).select(*LAUNCH_COLUMNS)


def startup_rejects(spark: SparkSession, tables_dir: str, zone: str = d.ZONE,
                    quarantine: str | None = None) -> DataFrame:
    """Write startup messages that are not launches, with the reason, to the
    quarantine table (a new folder under the work folder by default; partitioned
    by reason, each reason written replaced whole) and return it."""
    quarantine = quarantine or run_folder(spark, "startup_rejects")
    rows = reject_rows(decode_startups(read_topic(spark, tables_dir, STARTUP_TOPIC), zone, ()))
    overwrite_partitions(rows, quarantine, ["reason"])
    return spark.read.schema(schemas.REJECT).parquet(quarantine)


def build_dau_table(spark: SparkSession, tables_dir: str, table: str, quarantine: str,
                    zone: str = d.ZONE) -> None:
    """Write the daily first-launch table partitioned by ``log_date`` and the
    malformed launches to ``quarantine``. Each day present is replaced whole, so
    rerunning leaves one row per device and day."""
    decoded = decode_startups(read_topic(spark, tables_dir, STARTUP_TOPIC), zone)
    overwrite_partitions(reject_rows(decoded), quarantine, ["reason"])
    firsts = first_launch_per_day(valid_launches(decoded)).select(*DAU_COLUMNS)
    overwrite_partitions(firsts, table, ["log_date"])


def dau_daily_table(spark: SparkSession, tables_dir: str, zone: str = d.ZONE,
                    root: str | None = None) -> DataFrame:
    """Build the daily first-launch table (under ``root``, by default a new work
    folder) and return it: each device once per day it launched."""
    root = root or run_folder(spark, "dau_table")
    build_dau_table(spark, tables_dir, f"{root}/dau", f"{root}/startup_rejects", zone)
    return spark.read.schema(schemas.DAU_TABLE).parquet(f"{root}/dau").select(*DAU_COLUMNS)


def launch_count(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                 zone: str = d.ZONE) -> DataFrame:
    """Launches on a day before per-device dedup."""
    return activity.launch_count(startup_launches(spark, tables_dir, zone, ()), day)


def dau_total(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
              zone: str = d.ZONE) -> DataFrame:
    """Distinct devices active on a day."""
    return activity.dau_total(startup_launches(spark, tables_dir, zone, ()), day)


def dau_by_hour(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                zone: str = d.ZONE) -> DataFrame:
    """Devices by hour of their first launch on a day."""
    return activity.dau_by_hour(first_hours(spark, tables_dir, zone), day)


def dau_top_hours(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                  k: int = d.TOP_HOURS, zone: str = d.ZONE) -> DataFrame:
    """The busiest first-launch hours of a day."""
    return activity.dau_top_hours(first_hours(spark, tables_dir, zone), day, k)


def dau_hour_series_filled(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                           zone: str = d.ZONE) -> DataFrame:
    """24-hour first-launch series of a day, zeros for empty hours."""
    return activity.dau_hour_series_filled(spark, first_hours(spark, tables_dir, zone), day)


def dau_cumulative(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                   zone: str = d.ZONE) -> DataFrame:
    """Running device count through a day, hour by hour."""
    return activity.dau_cumulative(spark, first_hours(spark, tables_dir, zone), day)


def hourly_active(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                  zone: str = d.ZONE) -> DataFrame:
    """Distinct devices launching in each hour of a day."""
    return activity.hourly_active(startup_launches(spark, tables_dir, zone, ()), day)


def new_devices(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                zone: str = d.ZONE) -> DataFrame:
    """Devices first seen on a day."""
    return activity.new_devices(startup_launches(spark, tables_dir, zone, ()), day)


def new_devices_daily(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """Active and new devices for every day with launches."""
    return activity.new_devices_daily(startup_launches(spark, tables_dir, zone, ()))


def dau_daily_series(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """Daily devices for every day, with the change on the day before."""
    return activity.dau_daily_series(startup_launches(spark, tables_dir, zone, ()))


def device_first_seen(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """Per device: first day and launch, active days, launches, last day."""
    return activity.device_first_seen(startup_launches(spark, tables_dir, zone, ()))


def seen_set_members(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                     zone: str = d.ZONE) -> DataFrame:
    """Devices in a day's seen set."""
    return activity.seen_set_members(startup_launches(spark, tables_dir, zone, ()), day)


def dau_new_in_batch(spark: SparkSession, tables_dir: str, cutoff: str = d.BATCH_CUTOFF,
                     zone: str = d.ZONE) -> DataFrame:
    """Device-days of the later batch not seen in the earlier one."""
    return activity.dau_new_in_batch(startup_launches(spark, tables_dir, zone, ()), cutoff)


def dau_by_area(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """Devices per day and province of their first launch."""
    return activity.dau_by_area(first_launches(spark, tables_dir, zone, ["area"]))


def dau_by_channel_version(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """Devices per day, OS, channel and version of their first launch."""
    return activity.dau_by_channel_version(
        first_launches(spark, tables_dir, zone, ["os", "ch", "vs"]))


def dau_approx_by_day(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """Estimated daily devices for every day."""
    return activity.dau_approx_by_day(startup_launches(spark, tables_dir, zone, ()))


def hourly_active_approx(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """Estimated distinct devices per day and hour."""
    return activity.hourly_active_approx(startup_launches(spark, tables_dir, zone, ()))


def dau_by_area_approx(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """Estimated distinct devices per day and reported province."""
    return activity.dau_by_area_approx(startup_launches(spark, tables_dir, zone, ["area"]))


def roll_seen_set(launch_rows: DataFrame, store: str) -> None:
    """Bring the persisted all-time seen set at ``store`` up to date with ``launch_rows``.

    The store holds ``(mid, first_day)`` partitioned by ``first_day``. Devices
    not yet stored, and stored devices whose first day moves earlier (a launch
    that arrived late), are merged into the partitions of their first days;
    those partitions are replaced whole, so a rerun changes nothing. A moved
    device also stays in its old partition; ``seen_devices`` reads each
    device's earliest day.
    """
    spark = launch_rows.sparkSession
    seen = seen_devices(spark, store)
    firsts = activity.device_first_days(launch_rows)
    changes = (firsts.join(seen.withColumnRenamed("first_day", "_stored"), "mid", "left")
               .where(F.col("_stored").isNull() | (F.col("first_day") < F.col("_stored")))
               .select("mid", "first_day"))
    stored = read_or_empty(spark, store, SEEN_SET_SCHEMA)
    merged = (stored.join(changes.select("first_day").distinct(), "first_day", "left_semi")
              .select("mid", "first_day").unionByName(changes).checkpoint())
    overwrite_partitions(merged, store, ["first_day"], max_rows_per_file=None)


def seen_devices(spark: SparkSession, store: str) -> DataFrame:
    """The persisted seen set: each device once, with the earliest day stored for it."""
    return (read_or_empty(spark, store, SEEN_SET_SCHEMA).groupBy("mid")
            .agg(F.min("first_day").alias("first_day")))


def seen_set_rollforward(spark: SparkSession, tables_dir: str, zone: str = d.ZONE,
                         store: str | None = None) -> DataFrame:
    """Roll the all-time seen-device set forward day by day and report per day.

    The seen set is persisted at ``store`` (by default a new work folder) as
    ``(mid, first_day)`` partitioned by ``first_day``: the partition of day d
    holds the devices added on d, so seen(d) is every partition up to d. A run
    brings the store up to date (``roll_seen_set``) and reports active, new and
    cumulative devices per day from it.
    """
    store = store or run_folder(spark, "seen_set")
    launch_rows = startup_launches(spark, tables_dir, zone, ())
    roll_seen_set(launch_rows, store)
    seen = seen_devices(spark, store)
    active = activity.daily_active(launch_rows).withColumnRenamed("dau", "active")
    new = seen.groupBy(F.col("first_day").alias("day")).agg(F.count("*").alias("new_mid"))
    per_day = active.join(new, "day", "full")
    filled = fill_days(per_day, {"active": F.lit(0).cast("bigint"),
                                 "new_mid": F.lit(0).cast("bigint")})
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("day", "active", "new_mid",
                         F.sum("new_mid").over(running).cast("bigint").alias("seen_total"))
