"""New-order messages -> order records.

A message is a valid order when its value is a JSON object with a non-empty
``id`` and a ``createTime`` of form ``yyyy-MM-dd HH:mm:ss`` whose date exists. The amount is
``totalAmount`` as a number; a non-numeric amount is not a reject.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.json import decode_once, field_text, parse_json_object
from shoplens.functions.numbers import MONEY, to_money, to_number
from shoplens.functions.text import mask_phone
from shoplens.functions.time import DATETIME_TEXT, text_time_parts
from shoplens.schemas import ORDER_FIELDS

UNPARSABLE = "unparsable"
NO_ID = "no_id"
BAD_TIME = "bad_time"


def snake_name(camel: str) -> str:
    """``consigneeTel`` -> ``consignee_tel``."""
    return re.sub(r"(?<!^)([A-Z])", r"_\1", camel).lower()


ORDER_COLUMNS = [snake_name(f) for f in ORDER_FIELDS]

ORDER_TABLE_COLUMNS = [
    *ORDER_COLUMNS[:6], "total_amount", *ORDER_COLUMNS[7:],
    "create_date", "create_hour", "create_hour_minute",
]


# Fields that every decoded order has: they tell whether it is valid, and its amount.
KEY_FIELDS = ["id", "total_amount", "create_time"]


def decode_orders(messages: DataFrame, fields: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Decode order messages; ``reason`` is null for a valid order.

    Columns: ``msg_id, ktime, value, reason``, the 18 fields (or, of them, the
    key fields and those in ``fields``) as text under snake_case names, ``amount`` (decimal, 0 when not numeric) and the text
    parts of ``create_time``.
    """
    wanted = [name for name in ORDER_COLUMNS if name in KEY_FIELDS or name in fields]
    parsed = messages.select(
        "msg_id", "ktime", "value", parse_json_object(F.col("value")).alias("_v"))
    v = F.col("_v")
    typed = decode_once(parsed, ["msg_id", "ktime", "value"], {
        "_object": v.isNotNull(),
        **{snake_name(name): field_text(v, name) for name in ORDER_FIELDS if snake_name(name) in wanted},
    })
    parts = text_time_parts(F.col("create_time"))
    reason = (F.when(~F.col("_object"), F.lit(UNPARSABLE))
              .when(F.coalesce(F.col("id"), F.lit("")) == "", F.lit(NO_ID))
              .when(~F.coalesce(F.col("create_time").rlike(DATETIME_TEXT), F.lit(False))
                    | parts["date"].isNull(), F.lit(BAD_TIME)))
    return typed.select(
        "msg_id", "ktime", "value", reason.alias("reason"), *wanted,
        F.coalesce(to_money(F.col("total_amount")), F.lit(0).cast(MONEY)).alias("amount"),
        parts["date"].alias("create_date"),
        parts["hour"].alias("create_hour"),
        parts["hour_minute"].alias("create_hour_minute"),
    )


def order_rejects(decoded: DataFrame) -> DataFrame:
    """Order messages that are not orders: ``msg_id, value, reason``."""
    return decoded.where(F.col("reason").isNotNull()).select("msg_id", "value", "reason")


def valid_orders(decoded: DataFrame) -> DataFrame:
    """Valid order messages, every copy of a resent order kept."""
    return decoded.where(F.col("reason").isNull()).drop("reason")


# Columns the revenue reports read; the dedup carries nothing else.
REPORT_COLUMNS = ["create_date", "create_hour", "area", "amount"]


def orders_once(order_rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per order id: the message with the smallest ``msg_id``.

    An aggregate over ``min(struct(msg_id, ...))``, combined map-side before
    the shuffle on ``id``. Fields inside the struct cannot be pruned later,
    so callers name the ``columns`` they need (default: all).
    """
    wanted = columns if columns is not None else order_rows.columns
    carried = [c for c in wanted if c not in ("id", "msg_id")]
    return (order_rows.groupBy("id")
            .agg(F.min(F.struct("msg_id", *carried)).alias("_o"))
            .select("id", *[F.col(f"_o.{c}").alias(c) for c in ("msg_id", *carried)]))


def orders(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid orders, each id once (with ``columns``, only those are kept)."""
    return orders_once(valid_orders(decode_orders(messages, columns or ORDER_COLUMNS)), columns)


def order_table(order_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Serving shape of an order: text fields, numeric amount, masked phone, time parts
    (plus the ``keep`` columns)."""
    return order_rows.select(
        "id", "msg_id", *ORDER_COLUMNS[1:4],
        mask_phone(F.col("consignee_tel")).alias("consignee_tel"),
        "delivery_address",
        to_number(F.col("total_amount")).alias("total_amount"),
        *ORDER_COLUMNS[7:],
        "create_date", "create_hour", "create_hour_minute", *keep,
    )
