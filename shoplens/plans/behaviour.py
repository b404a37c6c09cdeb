"""Reports that read the behaviour log next to the launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import behaviour
from shoplens.operators.launches import launches
from shoplens.plans import defaults as d
from shoplens.plans.activity import startup_launches
from shoplens.sources.topics import EVENT_TOPIC, read_topic


def behaviour_events(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """Valid behaviour records of the event topic (every message, resends included)."""
    return launches(read_topic(spark, tables_dir, EVENT_TOPIC), zone, ["itemid", "evid"])


def launch_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each device did between one launch and its next."""
    return behaviour.launch_sessions(startup_launches(spark, tables_dir, fields=()), behaviour_events(spark, tables_dir))


def item_engagement_daily(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """Events and devices per day, product and kind of event."""
    return behaviour.item_engagement(behaviour_events(spark, tables_dir, zone))


def device_retention(spark: SparkSession, tables_dir: str, zone: str = d.ZONE) -> DataFrame:
    """Of the devices first seen on a day, how many are active again some days later."""
    return behaviour.device_retention(startup_launches(spark, tables_dir, zone, ()))
