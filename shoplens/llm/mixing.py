"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight, which sets its share of the words to train on, and
a schedule: its weight over training time, from 0 to 1. The documents of a
source stand in a fixed random order, repeated as often as its target needs.
The words that a source has delivered up to time t are the integral of its
schedule; inverting that integral at a document's place in the order gives
the time at which it is trained on. Sorting by time yields the curriculum.

Only sizes are shuffled to plan a mix. Each source's order is cut into slices
by hash, so a source that holds a third of all documents is spread out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import row_key, spare_name, stored, whole_text

WEIGHTS = (3, 1, 2)  # dealt to the sources in order, over and over
DRIFTS = (-0.5, 0.0, 0.5)  # how a source's weight changes: from 1 - drift times it at the start to 1 + drift at the end
SHARE = 1.5  # words to take, as a multiple of all words
MOST_REPEATS = 2
SLICES = 1024  # of each source's order
WORD = r"[^\x20\x09-\x0D]+"


def cycle(values: Sequence[float], place: Column) -> Column:
    """The value at ``place`` (0-based) of ``values`` repeated without end."""
    return F.element_at(F.array(*[F.lit(float(x)) for x in values]), (place % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, drifts: Sequence[float] = DRIFTS,
                   share: float = SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """source, source_size, target and drift from rows (source, size).

    Weights go to the sources in code point order, null last. Targets divide
    ``share`` times all words by weight and stop at ``most_repeats`` times the
    source's size; the excess is shared again by weight. With the sources in
    the order in which they reach that limit, the words that one unit of
    weight gets are the largest of (all - limits so far) / (weights left).
    This works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("bigint").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumns({"weight": cycle(weights, place), "drift": cycle(drifts, place),
                                  "most": F.col("source_size") * F.lit(float(most_repeats))})
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest, before = by_limit.rowsBetween(0, Window.unboundedFollowing), by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    unit = ((F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            / F.sum("weight").over(rest))
    return weighed.withColumn("unit", unit).withColumn("unit", F.max("unit").over(everyone)).select(
        "source", "source_size", F.least("most", F.col("unit") * F.col("weight")).alias("target"), "drift")


def delivery_time(share: Column, drift: Column) -> Column:
    """When a source has delivered ``share`` of its words.

    With the schedule 1 + drift * (2t - 1), the share delivered by t is
    t + drift * (t * t - t); this is its inverse.
    """
    return 2 * share / ((1 - drift) + F.sqrt((1 - drift) * (1 - drift) + 4 * drift * share))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, drifts: Sequence[float] = DRIFTS,
             share: float = SHARE, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per document: key, doc_id, source, size, source_size, target, taken and positions.

    ``positions`` holds the training time (0 to 1) of each repeat that the mix
    takes, and ``taken`` the words of all repeats. A source's repeats go on
    while at least half of the next document fits its target, so it misses
    the target by at most half a document. A null text has size 0 and is never
    taken. Equal rows (same doc_id, source and text) are planned as one and
    get the same positions. The plan depends on the rows alone, so a rerun
    agrees. An empty table gives no rows; other columns are ignored.
    """
    sizes = stored(docs.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("bigint").alias("size"),
                               row_key().alias("key"))
                   .groupBy("key", "doc_id", "source", "size").agg(F.count("*").alias("rows")), "mix-sizes")
    targets = source_targets(sizes.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, drifts,
                             share, most_repeats).withColumnRenamed("source", "of")
    order = F.xxhash64("key", F.lit("order"))
    placed = sizes.withColumns({"order": order, "slice": F.pmod(F.shiftright(order, 40), F.lit(SLICES)),
                                "words": F.col("size") * F.col("rows")})
    slices = placed.groupBy("source", "slice").agg(F.sum("words").alias("slice_words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = slices.select(F.col("source").alias("in"), F.col("slice").alias("part"),
                           F.coalesce(F.sum("slice_words").over(earlier), F.lit(0)).alias("begin"))
    within = (Window.partitionBy("source", "slice").orderBy("order", "doc_id", "key")
              .rowsBetween(Window.unboundedPreceding, -1))
    offset = F.col("begin") + F.coalesce(F.sum("words").over(within), F.lit(0)) + F.col("words") / 2
    middles = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)),
                                   lambda n: F.col("offset") + n * F.col("source_size")),
                       lambda x: (x <= F.col("target")) & (F.col("size") > 0))
    return (placed.join(begins, F.col("source").eqNullSafe(F.col("in")) & (F.col("slice") == F.col("part")))
            .withColumn("offset", offset)
            .join(targets, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("positions", F.transform(middles, lambda x: delivery_time(x / F.col("target"), F.col("drift"))))
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("key", "doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * F.size("positions")).alias("taken"), "positions"))


def in_training_order(docs: DataFrame, **mix) -> DataFrame:
    """The documents as the mix takes them, repeats included, range-sorted by training time.

    Takes the arguments of ``plan_mix`` and returns the columns of ``docs``.
    """
    same_key, same_id, times, time = (spare_name(docs, name) for name in ("key", "id", "positions", "position"))
    plan = plan_mix(docs, **mix).where("taken > 0").select(
        F.col("key").alias(same_key), F.col("doc_id").alias(same_id), F.col("positions").alias(times)).distinct()
    placed = docs.join(plan, (row_key() == F.col(same_key)) & docs["doc_id"].eqNullSafe(F.col(same_id))).select(
        *[docs[x] for x in docs.columns], F.explode(times).alias(time))
    return placed.repartitionByRange(time).sortWithinPartitions(time).drop(time)


def mix_report(docs: DataFrame) -> DataFrame:
    """The plan of the default mix, one row per document, range-sorted by first training time."""
    plan = plan_mix(docs).withColumn("first_position", F.get("positions", F.lit(0)))
    return (plan.repartitionByRange("first_position", "doc_id").sortWithinPartitions("first_position", "doc_id")
            .select("doc_id", "size", "source_size", "target", "taken", "source", "positions"))
