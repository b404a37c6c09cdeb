"""Named Parquet tables in a folder, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens import schemas

# Schema of each raw input table, by table name.
RAW_SCHEMAS: dict[str, StructType] = {
    "topic_msgs": schemas.TOPIC_MESSAGE,
    "log_posts": schemas.COLLECTOR_REQUEST,
    "binlog_entries": schemas.CHANGE_ENTRY,
    "sale_detail_daycount": schemas.SALE_DETAIL,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Batch read of a named table with its explicit schema."""
    schema = schema or RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a named table: each new Parquet file is new input.

    The location is given as a one-element glob, which the file source
    accepts for a single file as well as for a folder of files.
    """
    schema = schema or RAW_SCHEMAS[name]
    parent, _, leaf = table_path(tables_dir, name).rpartition("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{parent}/{{{leaf}}}")
