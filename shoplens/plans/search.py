"""Keyword-search jobs over the warehouse sale table, and its export to the
searchable sale table.

Day searches read one ``dt`` (the filter reaches the scan); relevance needs
corpus statistics over every day, taken in one pass over ``sku_name`` only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import search
from shoplens.plans import defaults as d
from shoplens.schemas import SALE_COLUMNS, SALE_EXPORT
from shoplens.session import run_folder
from shoplens.sinks.tables import DEFAULT_MAX_ROWS_PER_FILE, overwrite_partitions, replace_partition
from shoplens.sources.warehouse import SALE_KEY, read_sale_day, read_sales


# Copies of a sale row are identical in every column, so rows are matched
# first and copies dropped after: the dedup shuffle carries only matches.


def _matches(spark: SparkSession, tables_dir: str, day: str, keyword: str) -> DataFrame:
    rows = read_sale_day(spark, tables_dir, day, distinct=False)
    return search.matches_keyword(rows, keyword).dropDuplicates(SALE_KEY)


def _all_matches(spark: SparkSession, tables_dir: str, keyword: str) -> DataFrame:
    rows = read_sales(spark, tables_dir, distinct=False)
    return search.matches_keyword(rows, keyword).dropDuplicates(SALE_KEY)


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct sale row, reduced to its key and name before the dedup shuffle."""
    rows = read_sales(spark, tables_dir, distinct=False)
    return rows.select(*SALE_KEY, "sku_name").dropDuplicates(SALE_KEY)


def _scored(spark: SparkSession, tables_dir: str, day: str, keyword: str) -> DataFrame:
    stats = search.corpus_stats(_corpus(spark, tables_dir), keyword)
    return search.bm25_scores(_matches(spark, tables_dir, day, keyword), stats, keyword)


def sale_search(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                keyword: str = d.KEYWORD) -> DataFrame:
    """Rows of a day whose product name holds every word of the keyword."""
    return _matches(spark, tables_dir, day, keyword).select(
        "dt", "user_id", "sku_id", "sku_name", "user_gender", "user_age")


def keyword_filter(spark: SparkSession, tables_dir: str, keyword: str = d.KEYWORD) -> DataFrame:
    """Rows of every day whose product name holds every word of the keyword."""
    return _all_matches(spark, tables_dir, keyword).select("dt", "user_id", "sku_id", "sku_name")


def sale_match_count(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                     keyword: str = d.KEYWORD) -> DataFrame:
    """Number of a day's matches."""
    return search.match_count(_matches(spark, tables_dir, day, keyword))


def sale_gender_share(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                      keyword: str = d.KEYWORD) -> DataFrame:
    """Male and female shares of a day's matches."""
    return search.gender_share(_matches(spark, tables_dir, day, keyword))


def sale_age_band_count(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                        keyword: str = d.KEYWORD) -> DataFrame:
    """Matches per buyer age band."""
    return search.age_band_count(_matches(spark, tables_dir, day, keyword))


def sale_age_share(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                   keyword: str = d.KEYWORD) -> DataFrame:
    """Age-band shares of a day's matches."""
    return search.age_share(_matches(spark, tables_dir, day, keyword))


def sale_search_summary(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                        keyword: str = d.KEYWORD) -> DataFrame:
    """Match count with gender and age-band shares, in one row."""
    return search.search_summary(_matches(spark, tables_dir, day, keyword))


def sale_terms_facet(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                     keyword: str = d.KEYWORD, column: str = d.FACET_COLUMN,
                     size: int = d.FACET_SIZE) -> DataFrame:
    """Most frequent values of one column among a day's matches."""
    if column not in SALE_COLUMNS:
        raise ValueError(f"unknown column {column!r}")
    return search.terms_facet(_matches(spark, tables_dir, day, keyword), column, size)


def sale_filter_level(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                      keyword: str = d.KEYWORD, level: str = d.LEVEL) -> DataFrame:
    """A day's matches of buyers at one membership level."""
    return search.filter_level(_matches(spark, tables_dir, day, keyword), level).select(
        "dt", "user_id", "sku_id", "user_level", "sku_name", "order_amount")


def sale_keyword_daily(spark: SparkSession, tables_dir: str, keyword: str = d.KEYWORD) -> DataFrame:
    """Day-by-day matches, buyers, units and money of a keyword."""
    return search.keyword_daily(_all_matches(spark, tables_dir, keyword))


def sale_relevance_rank(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                        keyword: str = d.KEYWORD) -> DataFrame:
    """A day's matches ranked by BM25 relevance of the product name."""
    ranked = search.relevance_rank(_scored(spark, tables_dir, day, keyword))
    return ranked.select("dt", "user_id", "sku_id", "sku_name", "score", "rank")


def sale_page(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
              keyword: str = d.KEYWORD, page: int = d.PAGE,
              size: int = d.PAGE_SIZE) -> DataFrame:
    """One page of a day's matches by relevance, as whole rows."""
    rows = search.page(_scored(spark, tables_dir, day, keyword), page, size)
    return rows.select(*search.page_columns())


def sale_detail_report(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                       keyword: str = d.KEYWORD, page: int = d.PAGE,
                       size: int = d.PAGE_SIZE) -> DataFrame:
    """The search response in one row: ``total``; ``stat``, the gender and age-band
    option groups; ``detail``, one relevance-ranked page of whole rows."""
    summary = search.search_summary(_matches(spark, tables_dir, day, keyword))
    rows = search.page(_scored(spark, tables_dir, day, keyword), page, size)
    return _detail_report(summary, rows)


def _detail_report(summary: DataFrame, rows: DataFrame) -> DataFrame:
    """One row: ``total``, the gender and age-band option groups, and the page."""

    def option(name: str, column: str) -> F.Column:
        return F.struct(F.lit(name).alias("name"), F.col(column).alias("value"))

    stat = F.array(
        F.struct(F.lit("gender").alias("title"),
                 F.array(option("M", "male_pct"), option("F", "female_pct")).alias("options")),
        F.struct(F.lit("age").alias("title"),
                 F.array(option("under_20", "age_under_20_pct"), option("20_29", "age_20_29_pct"),
                         option("30_plus", "age_30_plus_pct")).alias("options")),
    )
    head = summary.select("total", stat.alias("stat"))
    # At most one page of rows is gathered into the page array.
    detail = rows.agg(F.array_sort(F.collect_list(F.struct(
        F.col("rank"), *[F.col(c) for c in SALE_COLUMNS], F.col("score")))).alias("detail"))
    return head.crossJoin(detail).select(
        "total", "stat", F.coalesce("detail", F.array()).alias("detail"))


def export_sales(sales: DataFrame, table: str,
                 max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE, day: str | None = None) -> None:
    """Write typed sale rows with search tokens to the searchable table at ``table``,
    partitioned by ``dt``; each day written replaces that day only. With ``day``, ``sales``
    holds that day's rows, and the day is replaced even if there are none.

    Beside the rows (in ``_day_stats`` and ``_token_counts``, folders that
    readers of the table skip) go each day's search statistics, so relevance
    ranking never re-tokenizes the whole table.
    """
    def write(rows: DataFrame, path: str) -> None:
        if day is None:
            overwrite_partitions(rows, path, ["dt"], max_rows_per_file=max_rows_per_file)
        else:
            replace_partition(rows, path, "dt", day, max_rows_per_file)

    typed = search.with_tokens(sales.select(*[F.col(f.name).cast(f.dataType) for f in SALE_EXPORT.fields
                                              if f.name != "tokens"]))
    write(typed.select(*[f.name for f in SALE_EXPORT.fields]), table)
    # Statistics come from the rows as written (tokens stored); only the days
    # just written are recounted, reading the day list through the ``dt`` column.
    written = read_exported(sales.sparkSession, table)
    written = written.join(typed.select("dt").distinct(), "dt", "left_semi") if day is None else written.where(F.col("dt") == day)
    write(search.day_statistics(written), f"{table}/_day_stats")
    write(search.token_document_counts(written), f"{table}/_token_counts")


def read_exported(spark: SparkSession, table: str) -> DataFrame:
    """The searchable sale table (``dt`` read back as text)."""
    return spark.read.schema(SALE_EXPORT).parquet(table).select(*[f.name for f in SALE_EXPORT.fields])


def read_exported_stats(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """Per-day statistics and per-day token document counts stored by ``export_sales``."""
    days = spark.read.schema("rows bigint, token_total bigint, dt string").parquet(f"{table}/_day_stats")
    tokens = spark.read.schema("token string, rows bigint, dt string").parquet(f"{table}/_token_counts")
    return days, tokens


def _served_scored(spark: SparkSession, table: str, day: str, keyword: str) -> tuple[DataFrame, DataFrame]:
    """A day's matches on the searchable table (stored tokens) and their BM25 scores
    from the stored per-day statistics."""
    rows = read_exported(spark, table).where(F.col("dt") == F.lit(day))
    q = search.keyword_tokens(keyword)
    matches = rows.where((F.size(q) > 0) & F.forall(q, lambda t: F.array_contains(F.col("tokens"), t)))
    days, tokens = read_exported_stats(spark, table)
    return matches, search.bm25_scores(matches, search.corpus_stats_from_days(days, tokens, keyword), keyword)


def served_relevance_rank(spark: SparkSession, table: str, day: str = d.REPORT_DAY,
                          keyword: str = d.KEYWORD) -> DataFrame:
    """Rank a day's matches on the searchable table: one ``dt`` partition of stored
    tokens, corpus statistics summed from the stored per-day figures."""
    _, scored = _served_scored(spark, table, day, keyword)
    return search.relevance_rank(scored).select("dt", "user_id", "sku_id", "sku_name", "score", "rank")


def served_detail_report(spark: SparkSession, table: str, day: str = d.REPORT_DAY,
                         keyword: str = d.KEYWORD, page: int = d.PAGE,
                         size: int = d.PAGE_SIZE) -> DataFrame:
    """``sale_detail_report`` answered from the searchable table and its statistics."""
    matches, scored = _served_scored(spark, table, day, keyword)
    return _detail_report(search.search_summary(matches), search.page(scored, page, size))


def sale_export_day(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                    table: str | None = None,
                    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE) -> DataFrame:
    """Export one warehouse day to the searchable table and return that day's rows."""
    table = table or run_folder(spark, "sale_table")
    export_sales(read_sale_day(spark, tables_dir, day), table, max_rows_per_file, day)
    return read_exported(spark, table).where(F.col("dt") == F.lit(day))


def sale_export_backfill(spark: SparkSession, tables_dir: str, table: str | None = None,
                         max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE) -> DataFrame:
    """Export every warehouse day at once and return the searchable table."""
    table = table or run_folder(spark, "sale_table")
    export_sales(read_sales(spark, tables_dir), table, max_rows_per_file)
    return read_exported(spark, table)


def served_rank(spark: SparkSession, tables_dir: str, day: str = d.REPORT_DAY,
                keyword: str = d.KEYWORD, table: str | None = None) -> DataFrame:
    """Export every warehouse day, then rank a day's matches from the served table
    and its stored statistics (equal to ``sale_relevance_rank``)."""
    table = table or run_folder(spark, "sale_table")
    export_sales(read_sales(spark, tables_dir), table)
    return served_relevance_rank(spark, table, day, keyword)
