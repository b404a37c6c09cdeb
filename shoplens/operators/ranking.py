"""Global 1-based ranks without funnelling all rows into one task.

``row_number()`` over a window with no partition key sorts every row in a
single task. Here the rows are range-partitioned on the sort key and sorted
within each range; a row's position in its range comes from
``monotonically_increasing_id`` (whose low 33 bits count the rows of a
partition in order), and a per-range offset (one row per range) is added.
One shuffle; only the range counts are combined, never the rows. The ranged
rows are checkpointed, so counts and positions come from one partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order``, which must be a total
    order (end it with a unique key)."""
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    # Materialized once: the range counts and the rows must come from the same
    # partitioning, and range bounds are drawn from a sample of the input.
    local = ranged.select("*", F.spark_partition_id().alias("_range"),
                          (position + 1).alias("_local")).checkpoint()
    sizes = local.groupBy("_range").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per range: a broadcast whose size is bounded by the partition count.
    ranked = local.join(F.broadcast(offsets), "_range")
    return ranked.withColumn(name, F.col("_offset") + F.col("_local")).drop(
        "_range", "_local", "_offset")
