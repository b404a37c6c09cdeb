"""Topic messages, from the message bus or from landed message tables.

Jobs see every message as ``(msg_id, topic, kpart, koffset, ktime, value)``.
On a cluster the stream comes from Kafka through Spark's connector; offline it
comes from Parquet files of landed messages with the same columns. Filtering
on ``topic`` is pushed down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table, stream_table

STARTUP_TOPIC = "startup_log"
EVENT_TOPIC = "event_log"
ORDER_TOPIC = "order_new"


def read_topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Batch read of one topic's landed messages."""
    return read_table(spark, tables_dir, "topic_msgs").where(F.col("topic") == topic)


def read_topic_after(spark: SparkSession, tables_dir: str, topic: str,
                     position: dict[str, int]) -> tuple[DataFrame | None, dict[str, int]]:
    """Landed messages behind ``position`` (last offset read per topic partition), and the position behind them.

    The messages end at the returned position, whatever lands meanwhile. There are none (``None``) if nothing is new.
    """
    unread = ~F.col("kpart").cast("string").isin(list(position))
    for part, offset in position.items():
        unread = unread | ((F.col("kpart") == int(part)) & (F.col("koffset") > offset))
    messages = read_topic(spark, tables_dir, topic).where(unread)
    last = {str(row.kpart): row.last for row in messages.groupBy("kpart").agg(F.max("koffset").alias("last")).collect()}
    if not last:
        return None, position
    inside = F.lit(False)
    for part, offset in last.items():
        inside = inside | ((F.col("kpart") == int(part)) & (F.col("koffset") <= offset))
    return messages.where(inside), {**position, **last}


def stream_topic(spark: SparkSession, tables_dir: str, topic: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one topic's landed messages, file by file."""
    return (stream_table(spark, tables_dir, "topic_msgs",
                         max_files_per_trigger=max_files_per_trigger)
            .where(F.col("topic") == topic))


def stream_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "latest") -> DataFrame:
    """Streaming read of one Kafka topic in the landed-message shape.

    Needs the spark-sql-kafka connector on the classpath. Without a stored
    checkpoint the query starts at ``starting_offsets``; with one it resumes
    from the stored offsets. ``msg_id`` packs partition and offset, which
    name a message uniquely within a topic.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("topic"),
        F.col("partition").alias("kpart"),
        F.col("offset").alias("koffset"),
        F.col("timestamp").alias("ktime"),
        F.col("value").cast("string").alias("value"),
    )
