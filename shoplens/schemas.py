"""Explicit schemas of the raw inputs and of the serving tables.

Reading with a fixed schema keeps scans cheap (no inference pass over the
files) and makes a drifting producer fail loudly instead of silently changing
column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


_SIMPLE_TYPES = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "timestamp": TimestampType(), "date": DateType(), "boolean": BooleanType(),
}


def _struct(spec: str) -> StructType:
    """Flat schema from ``"name type, name type"`` with simple types only."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _SIMPLE_TYPES[type_name]))
    return StructType(fields)


# Messages read from the message bus: one JSON object per message.
TOPIC_MESSAGE = _struct(
    "msg_id bigint, topic string, kpart int, koffset bigint, ktime timestamp, value string"
)

# Raw requests landed by the log collector.
COLLECTOR_REQUEST = _struct(
    "req_id bigint, received_at timestamp, remote_addr string, body string"
)

_COLUMN_VALUE = StructType([
    StructField("name", StringType()),
    StructField("value", StringType()),
    StructField("is_null", BooleanType()),
])

# One database change entry: a transaction marker or a batch of row images.
CHANGE_ENTRY = StructType([
    StructField("entry_id", LongType()),
    StructField("log_file", StringType()),
    StructField("log_pos", LongType()),
    StructField("exec_time", TimestampType()),
    StructField("entry_type", StringType()),
    StructField("db_name", StringType()),
    StructField("table_name", StringType()),
    StructField("event_type", StringType()),
    StructField("rows", ArrayType(StructType([
        StructField("before", ArrayType(_COLUMN_VALUE)),
        StructField("after", ArrayType(_COLUMN_VALUE)),
    ]))),
])

# The warehouse's daily sale table: one row per user, SKU and day.
SALE_DETAIL = _struct(
    "user_id string, sku_id string, user_gender string, user_age int, user_level string, "
    "sku_price double, sku_name string, sku_tm_id string, sku_category1_id string, "
    "sku_category2_id string, sku_category3_id string, sku_category1_name string, "
    "sku_category2_name string, sku_category3_name string, spu_id string, sku_num bigint, "
    "order_count bigint, order_amount double, dt string"
)

SALE_COLUMNS = [f.name for f in SALE_DETAIL.fields]

# Order fields in message order: camelCase on the wire, snake_case in tables.
ORDER_FIELDS = [
    "id", "userId", "area", "consignee", "consigneeTel", "deliveryAddress", "totalAmount",
    "orderStatus", "paymentWay", "orderComment", "outTradeNo", "tradeBody", "trackingNo",
    "parentOrderId", "imgUrl", "createTime", "operateTime", "expireTime",
]

# Fields of a launch record kept as text, as sent.
LAUNCH_TEXT_FIELDS = ["uid", "os", "appid", "area", "ch", "vs"]

# The daily first-launch (DAU) serving table.
DAU_TABLE = StructType([
    StructField("log_date", DateType()),
    StructField("mid", StringType()),
    StructField("log_hour", StringType()),
    StructField("log_hour_minute", StringType()),
    StructField("ts", LongType()),
    StructField("msg_id", LongType()),
    StructField("uid", StringType()),
    StructField("os", StringType()),
    StructField("appid", StringType()),
    StructField("area", StringType()),
    StructField("ch", StringType()),
    StructField("vs", StringType()),
    StructField("log_type", StringType()),
])

# Messages that could not be decoded, with the reason.
REJECT = _struct("msg_id bigint, value string, reason string")

SALE_EXPORT = StructType(SALE_DETAIL.fields + [StructField("tokens", ArrayType(StringType()))])

__all__ = [
    "CHANGE_ENTRY", "COLLECTOR_REQUEST", "DAU_TABLE", "LAUNCH_TEXT_FIELDS", "ORDER_FIELDS",
    "REJECT", "SALE_COLUMNS", "SALE_DETAIL", "SALE_EXPORT", "TOPIC_MESSAGE",
]
