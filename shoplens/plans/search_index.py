"""Inverted index of product names, and keyword searches that read nothing else.

The index has one folder per day. Within it, rows are ordered by token, so
each file holds a narrow range of tokens and a search skips the files (and
row groups) without its own. Row counts per day lie beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import search
from shoplens.plans import defaults as d
from shoplens.session import run_folder
from shoplens.sinks.tables import overwrite_partitions, replace_partition
from shoplens.sources.warehouse import SALE_KEY, read_sale_day, read_sales

ENTRY = "token string, user_id string, sku_id string, freq bigint, length bigint, dt string"
DAY_STATISTICS = "rows bigint, token_total bigint, dt string"


def index_sales(sales: DataFrame, index: str, day: str | None = None) -> None:
    """Write the index entries of ``sales``, replacing those of the days it holds.

    With ``day``, ``sales`` holds that day's rows, and entries of rows that are
    gone disappear even if no row is left.
    """
    def write(rows: DataFrame, path: str) -> None:
        if day is None:
            overwrite_partitions(rows, path, ["dt"])
        else:
            replace_partition(rows, path, "dt", day)

    named = search.with_tokens(sales.select(*SALE_KEY, "sku_name"))
    # Ranges over token and user: a token that a third of all names hold is still split over many tasks.
    entries = search.postings(named).repartitionByRange("dt", "token", "user_id").sortWithinPartitions("dt", "token", "user_id")
    write(entries, f"{index}/entries")
    write(search.day_statistics(named), f"{index}/days")


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """All index entries."""
    return spark.read.schema(ENTRY).parquet(f"{index}/entries").select("token", "dt", "user_id", "sku_id", "freq", "length")


def indexed_rank(spark: SparkSession, index: str, day: str = d.REPORT_DAY, keyword: str = d.KEYWORD) -> DataFrame:
    """A day's keyword matches ranked by relevance, from the index alone: dt, user_id, sku_id, score, rank."""
    wanted = spark.range(1).select(search.keyword_tokens(keyword)).first()[0]
    days = spark.read.schema(DAY_STATISTICS).parquet(f"{index}/days")
    return search.relevance_rank(search.scores_from_postings(read_index(spark, index), days, day, wanted))


def sale_search_index(spark: SparkSession, tables_dir: str, index: str | None = None) -> DataFrame:
    """Index the product names of every warehouse day and return all entries."""
    index = index or run_folder(spark, "sale_index")
    index_sales(read_sales(spark, tables_dir), index)
    return read_index(spark, index)


def index_sale_day(spark: SparkSession, tables_dir: str, index: str, day: str = d.REPORT_DAY) -> None:
    """Index one warehouse day again, to run with its export."""
    index_sales(read_sale_day(spark, tables_dir, day), index, day)
