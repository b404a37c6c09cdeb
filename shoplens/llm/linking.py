"""Linking rows that share a bucket, and the groups that links form.

Locality-sensitive hashing puts similar items into a common bucket. Comparing
all pairs of a bucket would take time with the square of its size, so each item
is first compared with the central item of one of its buckets; that joins most
near copies. Pairs are then formed between items of a bucket that are still in
different groups, and no such pair is left out. Everything stays in tables;
nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import stored


def groups_of(links: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) for every node of ``links`` (a, b).

    Alternates two steps that keep groups whole and flatten them: neighbours
    larger than a node move to the smallest node it knows, then each node
    keeps one link, to its smallest neighbour, and passes that on to its other
    smaller neighbours. The rounds grow with the logarithm of the group size.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                 "links")
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = moved.groupBy("a").agg(F.min("b").alias("low"))
        passed = moved.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(lowest.select("a", F.col("low").alias("b")).unionByName(passed).distinct(), "links")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == mark:
            break
        mark = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def shared_buckets(members: DataFrame) -> DataFrame:
    """bucket, node, mark and hub (the smallest node) of the buckets that hold more than one node."""
    # Most buckets have one member. The first shuffle carries numbers only, to find the others.
    shared = stored(members.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("high"))
                    .where("hub != high").select("bucket", "hub"), "shared-buckets")
    return stored(members.join(shared, "bucket").select("bucket", "node", "mark", "hub"), "buckets")


def link_buckets(shared: DataFrame, confirm: Callable[[DataFrame], DataFrame],
                 could_match: Callable[[Column, Column], Column],
                 compare: Callable[[DataFrame], DataFrame] | None = None, rounds: int = 1) -> DataFrame:
    """Confirmed links (a, b) that join every group of similar items.

    ``shared`` comes from ``shared_buckets``. ``could_match`` tells from two marks
    whether their items can be similar at all; ``confirm`` takes pairs (a, b)
    and returns those that are links. Any two items that share a bucket and
    would be confirmed end in one group. ``compare`` may replace the join that
    forms the remaining pairs: it takes bucket, node, mark and root, and
    returns pairs (a, b) with different roots. More ``rounds`` compare items
    with other central items first, which leaves fewer pairs in large groups
    whose members differ more from each other.
    """
    hubs = shared.where("node = hub").select("bucket", F.col("mark").alias("hub_mark"))
    near = shared.where("node != hub").join(hubs, "bucket").where(could_match(F.col("mark"), F.col("hub_mark"))).groupBy(
        F.col("node").alias("a"), F.col("hub").alias("b")).agg(F.count("*").alias("common"))
    # The more buckets two items share, the more similar they are: each item tries its best pair.
    best = near.groupBy("a").agg(F.max(F.struct("common", "b")).alias("best")).select("a", "best.b")
    links = stored(confirm(stored(best, "pairs")), "links")
    rest = unconnected(shared, highest(links))
    for number in range(1, rounds):
        item = F.struct(F.xxhash64("node", F.lit(number)), "node", "mark", "root")
        hubs = rest.groupBy("bucket").agg(F.min(item).alias("hub"))
        near = rest.join(hubs, "bucket").where((F.col("root") != F.col("hub.root")) & could_match(F.col("mark"), F.col("hub.mark")))
        best = near.groupBy(F.col("node").alias("a"), F.col("hub.node").alias("b")).agg(F.count("*").alias("common")).groupBy("a").agg(
            F.max(F.struct("common", "b")).alias("best")).select("a", "best.b")
        links = stored(links.unionByName(confirm(stored(best, "pairs"))), "links")
        rest = unconnected(rest, groups_of(links))
    pairs = compare(rest) if compare else pairs_in_buckets(rest, could_match)
    return links.unionByName(stored(confirm(stored(pairs, "pairs")), "links"))


def unconnected(members: DataFrame, groups: DataFrame) -> DataFrame:
    """bucket, node, mark and root of the members of buckets that hold more than one group."""
    placed = members.select("bucket", "node", "mark").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return stored(placed.join(mixed.select("bucket"), "bucket"), "buckets")


def highest(links: DataFrame) -> DataFrame:
    """node and root for links (a, b) that lead each a to one smaller b, followed up to eight links far.

    A longer chain gets several roots, which costs comparisons but loses nothing.
    """
    now = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    for _ in range(3):
        onward = now.select(F.col("node").alias("root"), F.col("root").alias("next"))
        now = stored(now.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots")
    return now


def pairs_in_buckets(rest: DataFrame, could_match: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs (a, b) of items that share a bucket, have different roots and could match."""
    left, right = (rest.select("bucket", *[F.col(x).alias(f"{x}_{side}") for x in ("node", "mark", "root")])
                   for side in ("a", "b"))
    possible = (F.col("root_a") < F.col("root_b")) & could_match(F.col("mark_a"), F.col("mark_b"))
    return left.join(right, (left["bucket"] == right["bucket"]) & possible).select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
