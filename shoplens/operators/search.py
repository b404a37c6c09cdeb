"""Keyword search over the sale table.

A row matches keyword K when its ``sku_name`` tokens include every token of
K, in any order (tokens: ``functions.text.tokens``); K without tokens
matches nothing. Relevance is BM25 (k1 = 1.2, b = 0.75) with corpus
statistics over the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import percent_one_decimal
from shoplens.functions.text import tokens
from shoplens.operators.ranking import global_rank
from shoplens.schemas import SALE_COLUMNS

# BM25 parameters: term-frequency saturation and length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75

# Age bands of buyers, in report order: (ord, band, lower bound, upper bound).
AGE_BANDS = [(1, "under_20", None, 20), (2, "20_29", 20, 30), (3, "30_plus", 30, None)]

# Genders reported as shares, in report order.
GENDERS = [(1, "M"), (2, "F")]


def keyword_tokens(keyword: str) -> Column:
    """Distinct tokens of the keyword, as a constant array column."""
    return F.array_distinct(tokens(F.lit(keyword)))


def with_tokens(sales: DataFrame) -> DataFrame:
    """Add ``tokens``: the row's ``sku_name`` tokens in text order, repeats kept."""
    return sales.withColumn("tokens", tokens(F.col("sku_name")))


def matches_keyword(sales: DataFrame, keyword: str) -> DataFrame:
    """Rows whose name holds every keyword token; adds ``tokens``.

    A cheap substring test on the lower-cased name runs first and skips the
    tokenizer for rows that cannot match.
    """
    q = keyword_tokens(keyword)
    name = F.lower(F.col("sku_name"))
    maybe = (F.size(q) > 0) & F.forall(q, lambda t: name.contains(t))
    candidates = sales.where(maybe)
    full = with_tokens(candidates)
    return full.where(F.forall(q, lambda t: F.array_contains(F.col("tokens"), t)))


def day_matches(sales: DataFrame, day: str, keyword: str) -> DataFrame:
    """Matches of one day."""
    return matches_keyword(sales.where(F.col("dt") == F.lit(day)), keyword)


def match_count(matches: DataFrame) -> DataFrame:
    """``total``: the number of matches (0 when none)."""
    return matches.agg(F.count("*").alias("total"))


def _age_band_condition(lo: int | None, hi: int | None) -> Column:
    age = F.col("user_age")
    cond = age.isNotNull()
    if lo is not None:
        cond = cond & (age >= lo)
    if hi is not None:
        cond = cond & (age < hi)
    return cond


def _counts(matches: DataFrame) -> DataFrame:
    """One row: total matches, per-gender and per-age-band counts (one pass)."""
    return matches.agg(
        F.count("*").alias("total"),
        *[F.count_if(F.col("user_gender") == g).alias(f"g_{g}") for _, g in GENDERS],
        *[F.count_if(_age_band_condition(lo, hi)).alias(f"a_{band}") for _, band, lo, hi in AGE_BANDS],
    )


def search_summary(matches: DataFrame) -> DataFrame:
    """One row: total, male and female shares, and three age-band shares."""
    c = _counts(matches)
    total = F.col("total")
    return c.select(
        "total",
        percent_one_decimal(F.col("g_M"), total).alias("male_pct"),
        percent_one_decimal(F.col("g_F"), total).alias("female_pct"),
        percent_one_decimal(F.col("a_under_20"), total).alias("age_under_20_pct"),
        percent_one_decimal(F.col("a_20_29"), total).alias("age_20_29_pct"),
        percent_one_decimal(F.col("a_30_plus"), total).alias("age_30_plus_pct"),
    )


def _unpivot(one_row: DataFrame, entries: list[tuple[int, str, Column]], label: str,
             value: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(o).cast("int").alias("ord"), F.lit(n).alias(label),
                             v.alias(value)) for o, n, v in entries])
    return one_row.select(F.inline(arr))


def gender_share(matches: DataFrame) -> DataFrame:
    """Two rows (M, F): each gender's share of all matches."""
    c = _counts(matches)
    return _unpivot(c, [(o, g, percent_one_decimal(F.col(f"g_{g}"), F.col("total")))
                        for o, g in GENDERS], "name", "value")


def age_band_count(matches: DataFrame) -> DataFrame:
    """Three rows: matches per buyer age band; a null age is in no band."""
    c = _counts(matches)
    return _unpivot(c, [(o, b, F.col(f"a_{b}")) for o, b, _, _ in AGE_BANDS], "band", "matches")


def age_share(matches: DataFrame) -> DataFrame:
    """Three rows: each age band's share of all matches."""
    c = _counts(matches)
    return _unpivot(c, [(o, b, percent_one_decimal(F.col(f"a_{b}"), F.col("total")))
                        for o, b, _, _ in AGE_BANDS], "band", "value")


def terms_facet(matches: DataFrame, column: str, size: int) -> DataFrame:
    """The ``size`` most frequent non-null values of ``column``; ties to the lower
    value (numbers numerically, text by code point). At most ``size`` rows
    reach the final ordering (a top-k)."""
    counted = (matches.where(F.col(column).isNotNull())
               .groupBy(F.col(column).alias("_key")).agg(F.count("*").alias("count")))
    top = counted.orderBy(F.desc("count"), F.asc("_key")).limit(size)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("count"), F.asc("_key"))).cast("int"))
    return ranked.select(F.col("_key").cast("string").alias("value"), "count", "rank")


def filter_level(matches: DataFrame, level: str) -> DataFrame:
    """Matches of buyers at membership ``level`` (exact)."""
    return matches.where(F.col("user_level") == F.lit(level))


def keyword_daily(matches: DataFrame) -> DataFrame:
    """Per day with matches: rows, distinct buyers, units and money."""
    return matches.groupBy("dt").agg(
        F.count("*").alias("matches"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("sku_num").cast("bigint").alias("units"),
        F.round(F.sum(F.col("order_amount").cast("decimal(38,10)")), 2).cast("double").alias("amount"),
    )


def corpus_stats(all_sales: DataFrame, keyword: str) -> DataFrame:
    """One row of BM25 corpus statistics over every row of the table: ``N`` (rows),
    ``avg_len`` (mean token count) and ``df_map`` (rows holding each keyword token)."""
    q = keyword_tokens(keyword)
    tok = with_tokens(all_sales.select("sku_name")).select("tokens")
    totals = tok.agg(F.count("*").alias("N"), F.avg(F.size("tokens")).alias("avg_len"))
    per_token = (tok.select(F.explode(F.array_intersect(F.array_distinct("tokens"), q)).alias("t"))
                 .groupBy("t").agg(F.count("*").alias("n")))
    df_map = per_token.agg(F.map_from_entries(F.collect_list(F.struct("t", "n"))).alias("df_map"))
    # Two one-row aggregates: the product is one row.
    return totals.crossJoin(df_map)


def day_statistics(rows: DataFrame) -> DataFrame:
    """Per ``dt``: rows and total token count of distinct rows with ``tokens``."""
    return rows.groupBy("dt").agg(F.count("*").alias("rows"),
                                  F.sum(F.size("tokens")).cast("bigint").alias("token_total"))


def token_document_counts(rows: DataFrame) -> DataFrame:
    """Per ``(dt, token)``: rows whose tokens hold the token (map-side combined)."""
    return (rows.select("dt", F.explode(F.array_distinct("tokens")).alias("token"))
            .groupBy("dt", "token").agg(F.count("*").alias("rows")))


def corpus_stats_from_days(day_stats: DataFrame, token_counts: DataFrame, keyword: str) -> DataFrame:
    """The one-row statistics of ``corpus_stats`` summed from stored per-day figures,
    reading only the keyword's tokens."""
    q = keyword_tokens(keyword)
    totals = day_stats.agg(F.sum("rows").alias("N"),
                           (F.sum("token_total") / F.sum("rows")).alias("avg_len"))
    per_token = (token_counts.where(F.array_contains(q, F.col("token")))
                 .groupBy(F.col("token").alias("t")).agg(F.sum("rows").alias("n")))
    df_map = per_token.agg(F.map_from_entries(F.collect_list(F.struct("t", "n"))).alias("df_map"))
    return totals.crossJoin(df_map)


def bm25_scores(matches: DataFrame, stats: DataFrame, keyword: str) -> DataFrame:
    """Add ``score``: BM25 of the keyword's distinct tokens against ``tokens``,
    rounded to 6 decimals."""
    return _with_score(matches, stats, keyword_tokens(keyword), F.size("tokens"),
                       lambda t: F.size(F.filter(F.col("tokens"), lambda x: x == t)))


def _with_score(matches: DataFrame, stats: DataFrame, q: Column, length: Column,
                frequency: Callable[[Column], Column]) -> DataFrame:
    """Add ``score``, given a match's token count and how often it holds a token."""
    # ``stats`` is one row (a global aggregate), so the broadcast is bounded.
    joined = matches.crossJoin(F.broadcast(stats))
    big_n = F.col("N").cast("double")
    norm = F.lit(BM25_K1) * (F.lit(1 - BM25_B) + F.lit(BM25_B) * length.cast("double") / F.col("avg_len"))

    def term(acc: Column, t: Column) -> Column:
        n = F.coalesce(F.element_at(F.col("df_map"), t), F.lit(0)).cast("double")
        idf = F.log(F.lit(1.0) + (big_n - n + F.lit(0.5)) / (n + F.lit(0.5)))
        f = frequency(t).cast("double")
        return acc + idf * f * F.lit(BM25_K1 + 1) / (f + norm)

    score = F.aggregate(q, F.lit(0.0).cast("double"), term)
    return joined.withColumn("score", F.round(score, 6)).drop("N", "avg_len", "df_map")


def postings(rows: DataFrame) -> DataFrame:
    """Index entries of rows with ``tokens``: one per distinct token of a row, with the
    token's frequency in it and the row's token count."""
    length = F.size("tokens").cast("bigint").alias("length")
    return (rows.select("dt", "user_id", "sku_id", length, F.explode("tokens").alias("token"))
            .groupBy("token", "dt", "user_id", "sku_id", "length").agg(F.count("*").alias("freq"))
            .select("token", "dt", "user_id", "sku_id", "freq", "length"))


def scores_from_postings(entries: DataFrame, day_stats: DataFrame, day: str, wanted: list[str]) -> DataFrame:
    """dt, user_id, sku_id and score of a day's rows that hold every token in ``wanted``.

    Only entries of the wanted tokens are read: those of all days for the
    number of rows with each token, those of the day for its matches.
    """
    own = entries.where(F.col("token").isin(wanted))
    counts = own.groupBy("token").agg(F.count("*").alias("n")).agg(
        F.map_from_entries(F.collect_list(F.struct("token", "n"))).alias("df_map"))
    totals = day_stats.agg(F.sum("rows").alias("N"), (F.sum("token_total") / F.sum("rows")).alias("avg_len"))
    matches = (own.where(F.col("dt") == F.lit(day)).groupBy("dt", "user_id", "sku_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("token", "freq"))).alias("freqs"), F.max("length").alias("length"))
               .where((F.size("freqs") == len(wanted)) & (F.size("freqs") > 0)))
    q = F.array(*[F.lit(t) for t in wanted]).cast("array<string>")
    scored = _with_score(matches, totals.crossJoin(counts), q, F.col("length"), lambda t: F.element_at("freqs", t))
    return scored.select("dt", "user_id", "sku_id", "score")


def relevance_order() -> list[Column]:
    """Score descending, then user and SKU: a total order within one day."""
    return [F.desc("score"), F.asc("user_id"), F.asc("sku_id")]


def relevance_rank(scored: DataFrame) -> DataFrame:
    """Add ``rank`` over all scored matches (distributed; see ``ranking``)."""
    return global_rank(scored, relevance_order()).withColumn("rank", F.col("rank").cast("int"))


def page(scored: DataFrame, page_no: int, size: int) -> DataFrame:
    """Matches ranked ``(page_no - 1) * size + 1`` to ``page_no * size``, with ``rank``.

    Every page filters the distributed rank, so no task holds more than its
    own range of matches, however deep the page.
    """
    if page_no < 1 or size < 1:
        raise ValueError("page and size start at 1")
    offset = (page_no - 1) * size
    return relevance_rank(scored).where((F.col("rank") > offset) & (F.col("rank") <= offset + size))


def page_columns() -> list[str]:
    return [*SALE_COLUMNS, "score", "rank"]
