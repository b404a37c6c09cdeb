"""Batch jobs over the change feed and the collector requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cdc, intake
from shoplens.sources.changelog import read_change_log
from shoplens.sources.collector import read_collector_requests


def cdc_row_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per changed row of the feed, with before and after maps."""
    return cdc.row_changes(read_change_log(spark, tables_dir))


def cdc_order_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, masked orders from inserted order rows of the feed."""
    return cdc.order_records(read_change_log(spark, tables_dir))


def cdc_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted order rows as camelCase JSON messages (batch form of the relay)."""
    return cdc.order_messages(read_change_log(spark, tables_dir))


def collector_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamped, routed messages of every landed request (batch form of the intake)."""
    return intake.stamp(intake.decode_requests(read_collector_requests(spark, tables_dir)))


def collector_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests without a parsable log object, with the reason."""
    return intake.intake_rejects(intake.decode_requests(read_collector_requests(spark, tables_dir)))
