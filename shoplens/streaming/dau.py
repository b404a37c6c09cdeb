"""Streaming daily-active jobs over the startup topic.

``dau_job`` keeps each device once per day across micro-batches: the
earliest launch of the first micro-batch in which the (day, device) pair
appears. The daily-active table itself is the seen-device set: a batch is
anti-joined against the rows earlier batches wrote for the same days, so
state never has to be evicted and a launch arriving days late still lands
under its own day. The hourly counts of the first launches a batch
gained are added to running totals, exactly once per micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplens import schemas
from shoplens.operators.launches import (
    DAU_COLUMNS,
    decode_startups,
    first_launch_per_day,
    startup_rejects,
    valid_launches,
)
from shoplens.session import run_folder
from shoplens.sinks.tables import read_or_empty, write_batch
from shoplens.sources.topics import STARTUP_TOPIC, stream_topic
from shoplens.streaming.common import (
    add_to_totals,
    batch_days,
    earlier_rows,
    read_result,
    run_to_end,
    start,
    unseen,
)

HOURLY_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "hour", "type": "string", "nullable": True, "metadata": {}},
    {"name": "devices", "type": "long", "nullable": True, "metadata": {}},
    {"name": "as_of_batch", "type": "long", "nullable": True, "metadata": {}},
    {"name": "log_date", "type": "date", "nullable": True, "metadata": {}},
]})

ENRICH_COLUMNS = ["msg_id", "mid", "uid", "ts", "event_time", "log_date", "log_hour",
                  "log_hour_minute"]
ENRICH_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("msg_id", "long"), ("mid", "string"), ("uid", "string"), ("ts", "long"),
        ("event_time", "timestamp"), ("log_date", "date"), ("log_hour", "string"),
        ("log_hour_minute", "string")]]})

# Allowed lateness of the watermark-based dedup: longer than a day, so a device
# cannot be emitted twice for one day, and state of finished days is released.
DEDUP_LATENESS = "26 hours"


@dataclass
class DauTables:
    """Where the daily-active job keeps its output, quarantine and checkpoint."""

    root: str

    @property
    def dau(self) -> str:
        return f"{self.root}/dau"

    @property
    def hourly(self) -> str:
        return f"{self.root}/dau_hourly"

    @property
    def rejects(self) -> str:
        return f"{self.root}/startup_rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def dau_job(spark: SparkSession, tables_dir: str, tables: DauTables, zone: str = "UTC",
            available_now: bool = False, max_files_per_trigger: int | None = None,
            trigger: str | None = "5 seconds") -> StreamingQuery:
    """Start the daily-active stream; see the module docstring."""
    messages = stream_topic(spark, tables_dir, STARTUP_TOPIC, max_files_per_trigger)

    def handle(raw: DataFrame, batch_id: int) -> None:
        session = raw.sparkSession
        batch = decode_startups(raw, zone).persist()
        write_batch(startup_rejects(batch), tables.rejects, batch_id, [])
        firsts = first_launch_per_day(valid_launches(batch))
        days = batch_days(valid_launches(batch), "log_date")
        earlier = earlier_rows(session, tables.dau, schemas.DAU_TABLE, batch_id, "log_date", days)
        fresh = unseen(firsts, earlier, ["log_date", "mid"]).checkpoint()
        write_batch(fresh, tables.dau, batch_id, ["log_date"])
        increments = (fresh.groupBy("log_date", F.col("log_hour").alias("hour"))
                      .agg(F.count("*").alias("devices")))
        add_to_totals(increments, tables.hourly, HOURLY_SCHEMA, "log_date", ["hour"], ["devices"],
                      batch_id)
        batch.unpersist()

    return start(messages, handle, tables.checkpoint, trigger=trigger,
                 available_now=available_now)


def _run_dau(spark: SparkSession, tables_dir: str, zone: str, root: str | None) -> DauTables:
    tables = DauTables(root or run_folder(spark, "dau_stream"))
    run_to_end(dau_job(spark, tables_dir, tables, zone, available_now=True))
    return tables


def dau_stream(spark: SparkSession, tables_dir: str, zone: str = "UTC",
               root: str | None = None) -> DataFrame:
    """Run the daily-active stream over everything landed, then return its table."""
    tables = _run_dau(spark, tables_dir, zone, root)
    return read_result(spark, tables.dau, schemas.DAU_TABLE).select(
        "log_date", "mid", "log_hour", "log_hour_minute", "ts", "msg_id")


def stream_hourly_dau(spark: SparkSession, tables_dir: str, zone: str = "UTC",
                      root: str | None = None) -> DataFrame:
    """Run the daily-active stream, then return its hourly first-launch counts."""
    tables = _run_dau(spark, tables_dir, zone, root)
    return read_or_empty(spark, tables.hourly, HOURLY_SCHEMA).select("log_date", "hour", "devices")


def enrich_job(spark: SparkSession, tables_dir: str, out: str, rejects: str, checkpoint: str,
               zone: str = "UTC", available_now: bool = False,
               max_files_per_trigger: int | None = None,
               trigger: str | None = "5 seconds") -> StreamingQuery:
    """Stateless stream: launch records with date, hour and minute; rejects quarantined."""
    messages = stream_topic(spark, tables_dir, STARTUP_TOPIC, max_files_per_trigger)

    def handle(raw: DataFrame, batch_id: int) -> None:
        batch = decode_startups(raw, zone).persist()
        write_batch(startup_rejects(batch), rejects, batch_id, [])
        write_batch(valid_launches(batch).select(*ENRICH_COLUMNS), out, batch_id, ["log_date"])
        batch.unpersist()

    return start(messages, handle, checkpoint, trigger=trigger, available_now=available_now)


def stream_startup_enrich(spark: SparkSession, tables_dir: str, zone: str = "UTC",
                          root: str | None = None) -> DataFrame:
    """Run the enrich stream over everything landed, then return its launch records."""
    root = root or run_folder(spark, "startup_enrich")
    run_to_end(enrich_job(spark, tables_dir, f"{root}/launches", f"{root}/rejects",
                          f"{root}/_checkpoint", zone, available_now=True))
    return read_result(spark, f"{root}/launches", ENRICH_SCHEMA).select(*ENRICH_COLUMNS)


def dedup_job(spark: SparkSession, tables_dir: str, out: str, checkpoint: str,
              zone: str = "UTC", lateness: str = DEDUP_LATENESS, available_now: bool = False,
              max_files_per_trigger: int | None = None,
              trigger: str | None = "5 seconds") -> StreamingQuery:
    """Stateful dedup: each (day, device) at most once, state released once the
    watermark (largest event time seen minus ``lateness``) passes the day."""
    launches = valid_launches(decode_startups(
        stream_topic(spark, tables_dir, STARTUP_TOPIC, max_files_per_trigger), zone))
    deduped = (launches.withWatermark("event_time", lateness)
               .dropDuplicatesWithinWatermark(["log_date", "mid"])
               .select("log_date", "mid", "ts"))
    writer = (deduped.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def stream_daily_dedup(spark: SparkSession, tables_dir: str, zone: str = "UTC",
                       root: str | None = None) -> DataFrame:
    """Run the watermark dedup stream over everything landed, then return its rows."""
    root = root or run_folder(spark, "daily_dedup")
    run_to_end(dedup_job(spark, tables_dir, f"{root}/out", f"{root}/_checkpoint", zone,
                         available_now=True))
    return spark.read.schema("log_date date, mid string, ts bigint").parquet(f"{root}/out")


__all__ = ["DAU_COLUMNS", "DauTables", "dau_job", "dau_stream", "dedup_job", "enrich_job",
           "stream_daily_dedup", "stream_hourly_dau", "stream_startup_enrich"]
