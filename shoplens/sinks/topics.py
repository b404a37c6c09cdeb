"""Publishing messages to bus topics.

On a cluster messages go to Kafka through Spark's connector (needs the
spark-sql-kafka package); offline they are written as text folders, one per
topic, which the file-based topic readers consume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.sinks.tables import write_json_lines


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Send ``value`` (JSON text) without a key; the topic comes from ``topic`` or from
    a ``topic`` column of the rows."""
    cols = ["value"] if topic else ["topic", "value"]
    writer = messages.select(*cols).write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def publish_folders(messages: DataFrame, root: str) -> None:
    """Write ``value`` under ``root/topic=<name>/``, one JSON message per line."""
    write_json_lines(messages, root, ["topic"])
