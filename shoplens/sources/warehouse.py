"""The warehouse's daily sale table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import SALE_COLUMNS
from shoplens.sources.tables import read_table

# Columns that name one sale row; rows equal on them are copies of one row.
SALE_KEY = ["dt", "user_id", "sku_id"]


def read_sales(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """All days of the sale table, one copy of a day loaded twice."""
    sales = read_table(spark, tables_dir, "sale_detail_daycount").select(*SALE_COLUMNS)
    return sales.dropDuplicates(SALE_KEY) if distinct else sales


def read_sale_day(spark: SparkSession, tables_dir: str, day: str,
                  distinct: bool = True) -> DataFrame:
    """One day of the sale table. The ``dt`` filter reaches the scan: a partition
    filter on a ``dt``-partitioned table, a row-group filter otherwise."""
    sales = (read_table(spark, tables_dir, "sale_detail_daycount")
             .where(F.col("dt") == F.lit(day))
             .select(*SALE_COLUMNS))
    return sales.dropDuplicates(SALE_KEY) if distinct else sales
