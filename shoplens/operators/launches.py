"""Startup messages -> launch records, and the daily first-launch table.

A message is a valid launch when its value is a JSON object with a non-empty
string ``mid`` and a ``ts`` (epoch milliseconds) that is a JSON integer or a
digit-only string, from year 1 to 9999. Every other startup message is a reject with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.json import decode_once, field_kind, field_text, parse_json_object
from shoplens.functions.time import epoch_time_parts
from shoplens.schemas import LAUNCH_TEXT_FIELDS

# Reasons a startup message is not a launch, checked in this order.
UNPARSABLE = "unparsable"
NO_MID = "no_mid"
BAD_TS = "bad_ts"

# The first millisecond of year 1 and the last of year 9999; a ts beyond them (in nanoseconds, say) is no time.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999

LAUNCH_COLUMNS = [
    "msg_id", "log_type", "mid", *LAUNCH_TEXT_FIELDS, "ts", "event_time",
    "log_date", "log_hour", "log_hour_minute",
]

DAU_COLUMNS = [
    "log_date", "mid", "log_hour", "log_hour_minute", "ts", "msg_id", *LAUNCH_TEXT_FIELDS,
    "log_type",
]


def _epoch_ms(variant: Column) -> Column:
    """``ts`` as bigint when it is a JSON integer or a digit-only string, else null."""
    kind = field_kind(variant, "ts")
    text = field_text(variant, "ts")
    value = (F.when(kind == "BIGINT", F.try_variant_get(variant, "$.ts", "bigint"))
             .when((kind == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")))
    return F.when(value.between(FIRST_MS, LAST_MS), value)


def decode_startups(messages: DataFrame, zone: str = "UTC", fields: Sequence[str] = LAUNCH_TEXT_FIELDS) -> DataFrame:
    """Decode startup messages; ``reason`` is null for a valid launch.

    Behaviour messages follow the same rule. ``fields`` names the text fields to
    read besides ``mid``; each costs time for every message, so reports name
    only those they need. Keeps ``msg_id``, ``ktime`` and the raw ``value`` next to the decoded
    fields, so one pass serves both the launch table and the rejects table.
    The JSON is parsed once per message.
    """
    parsed = messages.select(
        "msg_id", "ktime", "value", parse_json_object(F.col("value")).alias("_v"))
    v = F.col("_v")
    typed = decode_once(parsed, ["msg_id", "ktime", "value"], {
        "_object": v.isNotNull(),
        "_mid_is_text": field_kind(v, "mid") == "STRING",
        "mid": field_text(v, "mid"),
        "ts": _epoch_ms(v),
        "log_type": field_text(v, "type"),
        **{name: field_text(v, name) for name in fields},
    })
    reason = (F.when(~F.col("_object"), F.lit(UNPARSABLE))
              .when(~F.coalesce(F.col("_mid_is_text"), F.lit(False)) | (F.col("mid") == ""),
                    F.lit(NO_MID))
              .when(F.col("ts").isNull(), F.lit(BAD_TS)))
    parts = epoch_time_parts(F.col("ts"), zone)
    return typed.select(
        "msg_id", "ktime", "value", reason.alias("reason"),
        "log_type", "mid", *fields, "ts",
        F.timestamp_millis("ts").alias("event_time"),
        parts["date"].alias("log_date"),
        parts["hour"].alias("log_hour"),
        parts["hour_minute"].alias("log_hour_minute"),
    )


def valid_launches(decoded: DataFrame) -> DataFrame:
    """Launch records of valid messages (``value`` and ``ktime`` kept for dedup and batching)."""
    return decoded.where(F.col("reason").isNull()).drop("reason")


def launches(messages: DataFrame, zone: str = "UTC", fields: Sequence[str] = LAUNCH_TEXT_FIELDS) -> DataFrame:
    """Valid launch records of startup messages."""
    return valid_launches(decode_startups(messages, zone, fields))


def first_launch_hours(launch_rows: DataFrame, zone: str = "UTC") -> DataFrame:
    """log_date, mid, ts and log_hour of each device's first launch of a day.

    Only numbers are aggregated, so this stays a hash aggregate.
    """
    first = launch_rows.groupBy("log_date", "mid").agg(F.min("ts").alias("ts"))
    return first.withColumn("log_hour", epoch_time_parts(F.col("ts"), zone)["hour"])


def startup_rejects(decoded: DataFrame) -> DataFrame:
    """Startup messages that are not launches: ``msg_id, value, reason``."""
    return decoded.where(F.col("reason").isNotNull()).select("msg_id", "value", "reason")


def first_launch_per_day(launch_rows: DataFrame, keys: tuple[str, ...] = ("log_date", "mid"),
                         columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the launch with the smallest ``ts``, ties to the smallest ``msg_id``.

    Written as ``min`` over a struct led by ``(ts, msg_id)``, an ordinary
    aggregate: each task first keeps one row per key (map-side), so a device
    with a huge number of launches costs one row per task in the shuffle.
    """
    columns = columns or DAU_COLUMNS
    carried = [c for c in columns if c not in keys and c not in ("ts", "msg_id")]
    best = F.min(F.struct("ts", "msg_id", *carried)).alias("_first")
    return (launch_rows.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in ("ts", "msg_id", *carried)])
            .select(*columns))
