"""Repeated and nearly repeated lines, kept once in the whole corpus.

Lines are normalised (lower case, no white space around them). Two lines are
near copies when at most a tenth of the longer one's words has to be replaced,
added or taken out, at any length. Candidates come from a SimHash whose blocks are voted
on by different words: a word's hash names the block, and its other bits vote
on the block's bits. An edited word leaves all blocks but one or two as they
were, so lines that differ in a few words agree in some block (the pigeonhole
principle), while a phrase that many lines share decides a whole block only
where no other word falls into it. The number of blocks grows with the line.

Lines that met and have about as many words are compared by edit distance, and
of each group that the matches connect, the first occurrence stays. All of it
is column expressions. Lines travel as hashes; their text is shuffled once to
hash their words, and once more for lines that met others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import let, row_key, spare_name, stored, whole_text, words
from shoplens.llm.linking import groups_of, link_buckets, shared_buckets

MOST_EDITS = 0.1  # of the longer line's words
WORDS_PER_BLOCK = 3.0  # at least, on average
# Long lines have blocks to spare. Theirs are wider, log2(words) - WIDENING words at least on average: a block of few
# words often holds only common ones, and then agrees between lines that have nothing else in common.
WIDENING = 2.0
LEAST_VOTES = 3  # words that a block needs to tell lines apart; from 16 blocks on, one more for each doubling
SIMILAR_COUNT = 0.07  # by which the word counts of near copies may differ and still give the same number of blocks
# Votes on 36 bits of a block are counted in 6 numbers with six counters of ten bits each. Blocks have a few words
# on average at any length of the line, so none comes near the thousand words that would overflow a counter.
COUNTERS, LANES = 6, sum(1 << 10 * i for i in range(6))
ROUNDS = 3  # in which lines are compared with a central line of a block, before pairs are formed
SPACES = "".join(x for x in map(chr, range(0x3001)) if x.isspace())


def placed_lines(docs: DataFrame) -> DataFrame:
    """doc_id, key, at, line (normalised) and line_key of every line that is not blank."""
    lines = docs.select("doc_id", row_key().alias("key"), F.posexplode(F.split(whole_text(), "\n")).alias("at", "raw"))
    # Trimming reads the whole line, so only lines with white space at an end are trimmed.
    loose = F.left("raw", F.lit(1)).isin(*SPACES) | F.right("raw", F.lit(1)).isin(*SPACES)
    line = F.when(loose, F.trim("raw", F.lit(SPACES))).otherwise(F.col("raw"))
    return (lines.select("doc_id", "key", "at", F.lower(line).alias("line"))
            .where("line != ''").withColumn("line_key", F.xxhash64("line")))


def majority(counters: list[Column], votes: Column) -> Column:
    """The bits that more than half of the votes set."""
    room = (F.lit((1 << 9) - 1) - F.shiftright(votes, 1)) * F.lit(LANES)  # carries into a counter's highest bit if it is above half
    return reduce(Column.bitwiseOR, [F.shiftright((counter + room).bitwiseAND(F.lit(LANES << 9)), 9 - i)
                                     for i, counter in enumerate(counters)])


def line_buckets(docs: DataFrame) -> DataFrame:
    """bucket, node (line_key) and mark (number of words) of each distinct line that has room for an edit.

    The lines are shuffled once, by line_key; all counting happens where they then are.
    """
    lines = placed_lines(docs).select("line_key", "line").dropDuplicates(["line_key"]).select(
        "line_key", words(F.col("line")).alias("all")).where(F.size("all") * MOST_EDITS >= 1).select(
        "line_key", F.size("all").alias("mark"), F.array_distinct("all").alias("words"))

    def level(factor: float) -> Column:
        doublings = F.log2(F.size("words") * factor)
        return F.greatest(F.floor(doublings - F.log2(F.greatest(F.lit(WORDS_PER_BLOCK), doublings - WIDENING))), F.lit(0)).cast("int")

    levels = F.array_distinct(F.array(level(1 - SIMILAR_COUNT), level(1 + SIMILAR_COUNT)))
    votes = (lines.select("line_key", "mark", "words", F.explode(levels).alias("level"))
             .select("line_key", "mark", "level", F.explode("words").alias("word"))
             .select("line_key", "mark", "level", F.xxhash64("word").alias("vote")))
    block = F.col("vote").bitwiseAND(F.expr("shiftleft(1L, level) - 1"))
    names = [f"c{i}" for i in range(COUNTERS)]
    counted = votes.groupBy("line_key", "mark", "level", block.alias("block")).agg(F.count("*").alias("votes"), *[
        F.sum(F.shiftright("vote", i + 8).bitwiseAND(F.lit(LANES))).alias(x) for i, x in enumerate(names)])
    return counted.where(F.col("votes") >= F.greatest(F.lit(LEAST_VOTES), "level")).select(
        F.xxhash64("level", "block", majority([F.col(x) for x in names], F.col("votes"))).alias("bucket"),
        F.col("line_key").alias("node"), "mark")


def as_letters(line: Column) -> Column:
    """The line with one letter for each word, so that an edit distance counts words."""
    codes = F.transform(words(line), lambda word: F.lpad(F.hex(F.xxhash64(word).bitwiseAND(F.lit(0x7FFF)) + 0x100), 4, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def line_groups(docs: DataFrame) -> DataFrame:
    """node (line_key) and root for lines that have near copies."""
    shared = shared_buckets(stored(line_buckets(docs), "line-blocks"))
    # All comparisons read these; lines that met no other are not among them.
    met = stored(shared.select(F.col("node").alias("line_key")).distinct(), "met-lines")
    texts = stored(placed_lines(docs).select("line_key", "line").join(met, "line_key").groupBy("line_key").agg(
        F.any_value("line").alias("line")).select("line_key", as_letters(F.col("line")).alias("line")), "line-words")

    def confirm(pairs: DataFrame) -> DataFrame:
        a, b = (texts.select(F.col("line_key").alias(x), F.col("line").alias(f"line_{x}")) for x in "ab")
        # The edit distance is -1 beyond the limit, which also keeps the comparison near the diagonal.
        allowed = f"cast({MOST_EDITS} * greatest(length(line_a), length(line_b)) as int)"
        return pairs.join(a, "a").join(b, "b").where(
            f"levenshtein(line_a, line_b, {allowed}) >= 0").select("a", "b")

    def could_match(a: Column, b: Column) -> Column:
        return F.abs(a - b) <= MOST_EDITS * F.greatest(a, b)

    return groups_of(link_buckets(shared, confirm, could_match, rounds=ROUNDS))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus n_lines and n_removed.

    Of lines that are equal or nearly equal after normalising, only the
    occurrence in the smallest doc_id (there, the first) stays. Blank lines
    always stay. A document may end up with an empty text, but keeps its row. A
    null text stays null. Equal rows (same doc_id, text and source) count as one
    document and lose the same lines. An empty table gives no rows. Other
    columns stay as they are, whatever their names, but earlier columns n_lines
    and n_removed are replaced.
    """
    places = stored(placed_lines(docs).select("doc_id", "key", "at", "line_key"), "line-places")
    grouped = places.join(line_groups(docs), F.col("line_key") == F.col("node"), "left").select(
        "doc_id", "key", "at", F.coalesce("root", "line_key").alias("root"))
    place = F.struct("doc_id", "key", "at")
    first = grouped.groupBy("root").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    same_id, same_key, gone = (spare_name(docs, name) for name in ("id", "key", "gone"))
    repeats = (grouped.join(first, "root").where(place != F.col("first"))
               .groupBy(F.col("doc_id").alias(same_id), F.col("key").alias(same_key)).agg(F.collect_set("at").alias(gone)))
    joined = docs.join(repeats, (row_key() == F.col(same_key)) & docs["doc_id"].eqNullSafe(F.col(same_id)), "left")
    lines = F.split("text", "\n")
    kept = let(lines, lambda x: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col(gone)), lambda i: F.get(x, i)), "\n"))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(kept)
    return joined.select(
        *[text.alias("text") if name == "text" else docs[name] for name in docs.columns
          if name.lower() not in ("n_lines", "n_removed")],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size(gone), F.lit(0)).alias("n_removed"))
