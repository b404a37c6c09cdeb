"""Streaming order job over the new-order topic.

Each micro-batch decodes order messages, quarantines malformed ones, keeps
each id once (smallest ``msg_id`` in the batch), masks the phone and writes
the order table partitioned by ``create_date``. A resent copy carries the same
creation time, so it falls in the same day; it is stored only when its
``msg_id`` is smaller than the one stored by an earlier micro-batch (copies
do not always arrive in ``msg_id`` order), and every reader of the table sees
one row per id, the smallest ``msg_id`` (``current_orders``). Hourly revenue
is kept as running totals that each micro-batch updates exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplens.functions.numbers import MONEY, round_money
from shoplens.operators.orders import (
    decode_orders,
    order_rejects,
    order_table,
    orders_once,
    valid_orders,
)
from shoplens.session import run_folder
from shoplens.sinks.tables import read_or_empty, write_batch
from shoplens.sources.topics import ORDER_TOPIC, stream_topic
from shoplens.streaming.common import (
    add_to_totals,
    batch_days,
    earlier_rows,
    read_result,
    run_to_end,
    start,
)

ORDER_STREAM_COLUMNS = [
    "id", "msg_id", "user_id", "area", "consignee", "consignee_tel", "delivery_address",
    "total_amount", "order_status", "payment_way", "order_comment", "out_trade_no", "trade_body",
    "tracking_no", "parent_order_id", "img_url", "create_time", "operate_time", "expire_time",
    "create_date", "create_hour", "create_hour_minute",
]

_TYPES = {"msg_id": "long", "total_amount": "double", "create_date": "date", "amount": MONEY}

# The stored order table: the serving columns plus the exact amount used by revenue.
ORDER_STORE_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": _TYPES.get(n, "string"), "nullable": True, "metadata": {}}
    for n in [*ORDER_STREAM_COLUMNS, "amount"]]})

# Running hourly totals; the amount is an exact decimal sum, rounded when read.
HOURLY_REVENUE_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "hour", "type": "string", "nullable": True, "metadata": {}},
    {"name": "orders", "type": "long", "nullable": True, "metadata": {}},
    {"name": "amount", "type": "decimal(38,4)", "nullable": True, "metadata": {}},
    {"name": "as_of_batch", "type": "long", "nullable": True, "metadata": {}},
    {"name": "create_date", "type": "date", "nullable": True, "metadata": {}},
]})


@dataclass
class OrderTables:
    """Where the order job keeps its output, quarantine and checkpoint."""

    root: str

    @property
    def orders(self) -> str:
        return f"{self.root}/orders"

    @property
    def hourly(self) -> str:
        return f"{self.root}/order_hourly"

    @property
    def rejects(self) -> str:
        return f"{self.root}/order_rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def order_job(spark: SparkSession, tables_dir: str, tables: OrderTables,
              available_now: bool = False, max_files_per_trigger: int | None = None,
              trigger: str | None = "3 seconds") -> StreamingQuery:
    """Start the order stream; see the module docstring."""
    messages = stream_topic(spark, tables_dir, ORDER_TOPIC, max_files_per_trigger)

    def handle(raw: DataFrame, batch_id: int) -> None:
        session = raw.sparkSession
        batch = decode_orders(raw).persist()
        write_batch(order_rejects(batch), tables.rejects, batch_id, [])
        once = orders_once(valid_orders(batch))
        stored = order_table(once, keep=("amount",))
        days = batch_days(valid_orders(batch), "create_date")
        earlier = (earlier_rows(session, tables.orders, ORDER_STORE_SCHEMA, batch_id, "create_date", days)
                   .groupBy("create_date", "id").agg(F.min("msg_id").alias("_stored")))
        fresh = (stored.join(earlier, ["create_date", "id"], "left")
                 .where(F.col("_stored").isNull() | (F.col("msg_id") < F.col("_stored")))
                 .checkpoint())
        write_batch(fresh.select(*ORDER_STREAM_COLUMNS, "amount"), tables.orders, batch_id,
                    ["create_date"])
        # Only ids new to their day add to the totals; a better copy of a stored
        # order replaces nothing in them (copies share hour and amount).
        increments = (fresh.where(F.col("_stored").isNull())
                      .groupBy("create_date", F.col("create_hour").alias("hour"))
                      .agg(F.count("*").alias("orders"),
                           F.sum("amount").cast("decimal(38,4)").alias("amount")))
        add_to_totals(increments, tables.hourly, HOURLY_REVENUE_SCHEMA, "create_date", ["hour"],
                      ["orders", "amount"], batch_id)
        batch.unpersist()

    return start(messages, handle, tables.checkpoint, trigger=trigger, available_now=available_now)


def current_orders(rows: DataFrame, keys: tuple[str, ...] = ("create_date", "id")) -> DataFrame:
    """One row per order id and creation day: the stored copy with the smallest ``msg_id``.

    A reader of one day needs only that day's partition this way. A reader of
    the whole table groups by ``id`` alone, as copies may name different days.
    """
    carried = [c for c in rows.columns if c not in (*keys, "msg_id")]
    return (rows.groupBy(*keys).agg(F.min(F.struct("msg_id", *carried)).alias("_o"))
            .select(*keys, *[F.col(f"_o.{c}").alias(c) for c in ("msg_id", *carried)]))


def _run(spark: SparkSession, tables_dir: str, root: str | None) -> OrderTables:
    tables = OrderTables(root or run_folder(spark, "order_stream"))
    run_to_end(order_job(spark, tables_dir, tables, available_now=True))
    return tables


def order_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the order stream over everything landed, then return the order table."""
    tables = _run(spark, tables_dir, root)
    return current_orders(read_result(spark, tables.orders, ORDER_STORE_SCHEMA), ("id",)).select(
        *ORDER_STREAM_COLUMNS)


def stream_hourly_revenue(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the order stream, then return orders and amount per creation day and hour."""
    tables = _run(spark, tables_dir, root)
    return read_or_empty(spark, tables.hourly, HOURLY_REVENUE_SCHEMA).select(
        "create_date", "hour", "orders", round_money(F.col("amount")).alias("amount"))
