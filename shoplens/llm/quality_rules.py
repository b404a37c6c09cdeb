"""Quality rules whose thresholds follow the data.

Text statistics become signals. For each language and source a mergeable
quantile sketch (KLL) of every signal is built, so the thresholds are right
for that group's own style instead of being fixed for the whole corpus. A
document is dropped when a signal lies far above what its group shows. How far
is also bounded by the spread in its language and in the whole corpus, so a
group with much junk doesn't widen its own limits, and small groups are judged
by their language or the corpus. All of it is column expressions: the documents are read once, and only their
statistics are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import WHITE, let, row_key, spare_name, stored, whole_text, words

SHORTEST = 50  # words
MOST_REPEATED = 50  # percent of the words

# Signals, and the least distance from the group's median at which a value can count as far out.
SIGNALS = {"symbol_share": 0.05, "capital_share": 0.30, "mark_share": 0.10, "repeat_share": 0.35,
           "dup_line_share": 0.50}
# How many times the distance between median and upper quartile a value may lie above the median.
FAR_OUT = 8.0
# A group's quantiles count as much as those of the next larger group when it has this many documents; with more
# documents they count for more, with fewer for less.
EVEN = 100
SKETCH_K = 400  # accuracy of the sketches: ranks within about 0.7%


def repeated_words(own: Column) -> Column:
    """Words that lie in a 3-word window found twice or more, in time n log n for n words."""
    def pairs(values: Column, body) -> Column:
        """``body`` of each element and the next, which is null for the last."""
        return F.zip_with(values, F.slice(values, F.lit(2), F.size(values)), body)

    nowhere = F.array().cast("array<int>")
    windows = F.transform(
        F.slice(own, F.lit(1), F.greatest(F.size(own) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(own, i + 1), F.get(own, i + 2)).alias("hash"), i.alias("at")))
    repeated = let(F.sort_array(windows), lambda x: F.sort_array(F.array_distinct(F.flatten(pairs(
        x, lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(nowhere))))))
    # Each window adds its three words, or fewer where the next one begins inside it.
    return let(repeated, lambda x: F.aggregate(
        pairs(x, lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))), F.lit(0).cast("bigint"),
        lambda total, n: total + n))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and key with the counts that the rules use; a null text has no words."""
    text = whole_text()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("bigint")

    own = words(text)
    return docs.select(
        "doc_id", "lang", "source", row_key().alias("key"), F.size(own).cast("bigint").alias("n_words"),
        F.length(F.regexp_replace(text, WHITE, "")).cast("bigint").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        let(own, repeated_words).alias("n_repeat_words"),
        let(lines, F.size).cast("bigint").alias("n_lines"),
        count(r"\p{Lu}").alias("n_capitals"), count(r"[!?]").alias("n_marks"))


def with_signals(statistics: DataFrame) -> DataFrame:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return statistics.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "capital_share": share("n_capitals", "word_chars"),
        "mark_share": share("n_marks", "word_chars"), "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines")})


def spreads(signals: DataFrame, level: str, *by: str) -> DataFrame:
    """``by`` with one struct, ``level``: n, and the median and spread (to the upper quartile) of each signal."""
    sketches = signals.groupBy(*by).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name, F.lit(SKETCH_K)).alias(name) for name in SIGNALS])

    def middle(name: str) -> Column:
        median, upper = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.5, 0.75))
        return F.struct(median.alias("median"), (upper - median).alias("spread")).alias(name)

    return sketches.select(*by, F.struct("n", *[middle(name) for name in SIGNALS]).alias(level))


def thresholds(signals: DataFrame, far_out: float = FAR_OUT) -> DataFrame:
    """The highest value allowed of each signal (``most_<signal>``) for every lang and source."""
    languages = spreads(signals, "language", "lang").withColumnRenamed("lang", "of_lang")
    levels = spreads(signals, "own", "lang", "source").join(
        F.broadcast(languages), F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(F.broadcast(spreads(signals, "corpus")))

    def highest(name: str, least: float) -> Column:
        own, language, corpus = (F.col(f"{level}.{name}") for level in ("own", "language", "corpus"))

        def blended(level: str, figure: str, own: Column, larger: Column) -> Column:
            weight = F.col(f"{level}.n") / (F.col(f"{level}.n") + EVEN)
            return weight * own[figure] + (1 - weight) * larger

        medians, spreads = ([corpus[figure], blended("language", figure, language, corpus[figure])] for figure in ("median", "spread"))
        median = blended("own", "median", own, medians[1])
        # Junk that is common in a group must not widen its own limits.
        spread = F.least(blended("own", "spread", own, spreads[1]), *spreads)
        return median + F.greatest(spread * far_out, F.lit(least))

    return levels.select("lang", "source", *[highest(*x).alias(f"most_{x[0]}") for x in SIGNALS.items()])


def judge(docs: DataFrame, far_out: float = FAR_OUT) -> DataFrame:
    """One row per document: its statistics, base_failed, broken_rules, key and kept.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated windows; such documents are never kept. The others are kept
    unless a signal exceeds its group's threshold. Null lang or source is a
    group of its own. Repeated rows are judged alike; an empty table gives no
    rows; other columns are ignored.
    """
    signals = stored(with_signals(text_statistics(docs)), "quality-rules")
    limits = thresholds(signals, far_out).withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    joined = signals.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang"))
                          & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    failed = ((F.col("n_words") < SHORTEST)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    broken = [F.when(F.col(name) > F.col(f"most_{name}"), F.lit(name)) for name in SIGNALS]
    return joined.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.array_compact(F.array(*broken)).alias("broken_rules"), "key").withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def good_documents(docs: DataFrame, far_out: float = FAR_OUT) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    same_id, same_key = spare_name(docs, "id"), spare_name(docs, "key")
    rejected = judge(docs, far_out).where("not kept").select(
        F.col("doc_id").alias(same_id), F.col("key").alias(same_key)).distinct()
    return docs.join(rejected, (row_key() == F.col(same_key)) & docs["doc_id"].eqNullSafe(F.col(same_id)), "left_anti")
