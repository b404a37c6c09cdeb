"""Writers for serving tables, archives and topic folders.

All writers are idempotent: a rerun replaces exactly the partitions it
writes (dynamic partition overwrite), so a retried job or a replayed
micro-batch never leaves a second copy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows per output file; bounded files keep readers' tasks even (the chunked
# export of the source system used 100 rows, far too small for a cluster).
DEFAULT_MAX_ROWS_PER_FILE = 1_000_000


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str],
                         max_rows_per_file: int | None = DEFAULT_MAX_ROWS_PER_FILE,
                         fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions
    present in ``df``; other partitions are untouched."""
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_cols))
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.format(fmt).save(path)


def replace_partition(df: DataFrame, path: str, column: str, value: str,
                      max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE) -> None:
    """Write ``df`` as the partition ``column=value`` of the table at ``path``, replacing what was there, also if
    ``df`` is empty (which ``overwrite_partitions`` would not notice)."""
    df.drop(column).write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file).parquet(f"{path}/{column}={value}")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str],
                fmt: str = "parquet") -> None:
    """Write one micro-batch under ``batch_id=<n>`` partitions, replacing what a
    failed earlier attempt of the same batch wrote."""
    overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path,
                         [*partition_cols, "batch_id"], fmt=fmt)


def append_rows(df: DataFrame, path: str, partition_cols: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Plain append (no ids, no upsert)."""
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.format(fmt).save(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str,
                  fmt: str = "parquet", base_path: str | None = None) -> DataFrame:
    """Read a table written by these writers, or an empty frame when it does not
    exist yet. Partition columns come back with the types in ``schema``;
    ``base_path`` is the table root when ``path`` names some of its partitions."""
    reader = spark.read.schema(schema).format(fmt)
    if base_path:
        reader = reader.option("basePath", base_path)
    try:
        return reader.load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_json_lines(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """One JSON document per line in ``value``, foldered by ``partition_cols``;
    reruns replace the folders they write."""
    (df.select(*partition_cols, "value").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).text(path))
