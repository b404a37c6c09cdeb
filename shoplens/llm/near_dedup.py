"""Near duplicates by circulant MinHash.

A document's set is its distinct runs of five words. MinHash usually needs one
permutation for each coordinate of a signature. Here two are enough: the first
shuffles the shingles, and coordinate k is the smallest value that the second
gives to the shuffled shingles shifted by k places around the circle of 32-bit
numbers. Coordinates are hashed in bands; documents that agree in a band are
compared on their full sets.

With 80 bands of 7, a pair at the threshold of 0.75 shares no band with a
probability of 1 in 100,000, and a pair at 0.4 shares one with 12%.

Documents with equal sets form one class, compared once through its
representative, so thousands of copies cost no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import FILTER_BEFORE_SHUFFLE, lower_ascii, spare_name, spark_settings, stored, whole_text, words
from shoplens.llm.linking import groups_of, link_buckets, shared_buckets

SHINGLE = 5
SIMILARITY = 75  # percent of the union that two sets share
BANDS, ROWS = 80, 7
# Four bits of each coordinate make a fingerprint. At the threshold 131 of the 560 differ on average, with a standard
# deviation of 10; more than 180 differ in 1 of 900,000 such pairs, and in half of the pairs with a similarity of 0.66.
MOST_DIFFERENT = 180
# The smallest members of each set are a sample of it, and the whole set if it has no more. Two samples tell how similar
# the sets are up to SLACK standard deviations, so pairs just below the threshold needn't be compared on full sets.
SAMPLE, SLACK = 512, 5
BLOCK = 1024  # rows of a bucket that are compared at once with each other, or with another block
AT_ONCE = 1 << 16  # hash values in work at a time, so they stay in the processor's cache

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                    0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * FACTORS[3]
    x = (x ^ (x >> np.uint64(29))) * FACTORS[4]
    return x ^ (x >> np.uint64(32))


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words, from word hashes; a shorter text is one run."""
    own = hashes.astype(np.uint64)
    if not len(own):
        return own
    width = min(SHINGLE, len(own))
    total = np.full(len(own) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = mixed(total + own[i:len(own) - width + 1 + i] * FACTORS[0])
    return np.unique(total)


def permuted(x: np.ndarray) -> np.ndarray:
    """The second permutation of 32-bit numbers, in place."""
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    return x


def signature(own: np.ndarray, length: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash coordinates of a non-empty set."""
    first = (mixed(own) >> np.uint64(32)).astype(np.uint32)
    out = np.full(length, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(first), AT_ONCE):
        part = first[start:start + AT_ONCE]
        step = max(1, AT_ONCE // len(part))
        for k in range(0, length, step):
            shifts = np.arange(k, min(k + step, length), dtype=np.uint32)
            lowest = permuted(part[None, :] + shifts[:, None]).min(axis=1)
            np.minimum(out[k:k + step], lowest, out=out[k:k + step])
    return out


def band_hashes(coordinates: np.ndarray) -> np.ndarray:
    rows = coordinates.reshape(BANDS, ROWS).astype(np.uint64)
    total = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        total = mixed(total + rows[:, i] * FACTORS[0])
    return total.view(np.int64)


def fingerprint(coordinates: np.ndarray) -> np.ndarray:
    """The lowest four bits of each coordinate, sixteen coordinates to a number."""
    low = (coordinates & np.uint32(15)).astype(np.uint8)
    return (low[::2] | low[1::2] << 4).view(np.int64)


def differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many coordinates the fingerprints in each row of ``a`` and ``b`` differ."""
    differ = (a ^ b).view(np.uint64)
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    return np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)


def sample(own: np.ndarray) -> np.ndarray:
    """The smallest members of a set after scrambling, in ascending order."""
    return np.sort((mixed(own ^ FACTORS[6]) >> np.uint64(32)).astype(np.uint32))[:SAMPLE]


def alike_samples(own: np.ndarray, others: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sets sampled in ``others`` may reach the threshold with the one sampled in ``own``, and which surely do.

    Both samples hold all members of their sets up to some value, and are
    compared up to there. If both are whole, the answer is sure.
    """
    lengths = np.array([len(x) for x in others])
    members = np.concatenate(others)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    cut = np.where(lengths == SAMPLE, members[starts + lengths - 1], np.uint32(0xFFFFFFFF))
    if len(own) == SAMPLE:
        cut = np.minimum(cut, own[-1])
    inside = members <= np.repeat(cut, lengths)
    place = np.searchsorted(own, members)
    common = inside & (own[np.minimum(place, len(own) - 1)] == members)
    n_common = np.add.reduceat(common, starts, dtype=np.int64)
    union = np.searchsorted(own, cut, side="right") + np.add.reduceat(inside, starts, dtype=np.int64) - n_common
    whole = (lengths < SAMPLE) & (len(own) < SAMPLE)
    share = SIMILARITY / 100
    slack = np.where(whole, 0, SLACK * np.sqrt(share * (1 - share) * union))
    alike = n_common >= share * union - slack
    return alike, alike & whole


def word_hashes():
    """Hashes of a text's words after lower-casing A-Z."""
    return F.transform(words(lower_ascii(whole_text())), lambda word: F.xxhash64(word))


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (of the text), n_shingles, set_id (of the set) and bands."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, bands = [], [], []
            for row in batch.column("words"):
                own = shingles(row.values.to_numpy(zero_copy_only=False))
                counts.append(len(own))
                # Order doesn't matter to a sum, and each member is scrambled on its own.
                total = mixed(own ^ FACTORS[5]).sum(dtype=np.uint64) + np.uint64(len(own))
                ids.append(int(total.astype(np.int64)))
                bands.append(band_hashes(signature(own)) if len(own) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                 pa.array(ids, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "set_id", "bands"])

    own = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(whole_text()).alias("text_key"),
                      word_hashes().alias("words"))
    return own.mapInArrow(sketch, "doc_id bigint, text_key bigint, n_shingles bigint, set_id bigint, bands array<bigint>")


def close_sketches(sets: DataFrame) -> DataFrame:
    """node, print (a fingerprint), bands and sample of each set, to compare sets closely; ``sets`` has set_id and words."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, bands, samples = [], [], []
            for row in batch.column("words"):
                own = shingles(row.values.to_numpy(zero_copy_only=False))
                coordinates = signature(own)
                prints.append(fingerprint(coordinates))
                bands.append(band_hashes(coordinates))
                samples.append(sample(own).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), pa.array(prints, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(samples, pa.list_(pa.int32()))], names=["node", "print", "bands", "sample"])

    return sets.select("set_id", "words").mapInArrow(
        sketch, "node bigint, print array<bigint>, bands array<bigint>, sample array<int>")


def alike_in_unit(bucket: int, across: bool, sizes: np.ndarray, roots: np.ndarray, blocks: np.ndarray, prints: np.ndarray,
                  bands: np.ndarray, samples: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs that connect the sets of a unit that look alike.

    A unit holds one or two blocks of a bucket; with two, only pairs across
    them count. Pairs with an earlier bucket in common are left to that. A pair
    is not needed if sure pairs already connect its sets, so a unit of near
    copies gives fewer pairs than it has sets.
    """
    possible = (roots[:, None] < roots) & (100 * sizes[:, None] >= SIMILARITY * sizes) & (
        100 * sizes >= SIMILARITY * sizes[:, None])
    if across:
        possible &= blocks[:, None] != blocks
    found, groups = [], roots.copy()
    a, b = np.nonzero(possible)
    for start in range(0, len(a), AT_ONCE):
        x, y = a[start:start + AT_ONCE], b[start:start + AT_ONCE]
        alike = differences(prints[x], prints[y]) <= MOST_DIFFERENT
        x, y = x[alike], y[alike]
        first = (bands[x] == bands[y]).argmax(axis=1)
        here = bands[x, first] == bucket
        x, y = x[here], y[here]
        for one in np.unique(x):  # x ascends
            others = y[slice(*np.searchsorted(x, [one, one + 1]))]
            others = others[groups[others] != groups[one]]
            if not len(others):
                continue
            alike, sure = alike_samples(samples[one], [samples[i] for i in others])
            joined, at = np.unique(groups[others[sure]], return_index=True)
            groups[np.isin(groups, joined)] = groups[one]
            needed = np.concatenate([others[sure][at], others[alike & ~sure]])
            found.append((np.full(len(needed), one), needed))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (a[:0], b[:0])


def alike_pairs(rest: DataFrame, prints: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect the sets which share a bucket, have different roots and look alike.

    Each pair comes once. A large bucket is cut into blocks, and each pair of
    blocks is a unit of work of its own, so no task holds a whole bucket.
    """
    counts = rest.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    units = (rest.join(counts, "bucket").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "node", "mark", "root").join(prints, "node"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
            bucket, low, high, nodes, sizes, roots, blocks = (
                table.column(x).to_numpy() for x in ("bucket", "low", "high", "node", "mark", "root", "block"))
            prints, bands = (table.column(x).combine_chunks().flatten().to_numpy().reshape(len(table), -1)
                             for x in ("print", "bands"))
            samples = [x.values.to_numpy().view(np.uint32) for x in table.column("sample").combine_chunks()]
            found = [(nodes[:0], nodes[:0])]
            for start, end in zip(starts, starts[1:]):
                own = slice(start, end)
                a, b = alike_in_unit(bucket[start], low[start] != high[start], sizes[own], roots[own], blocks[own],
                                     prints[own], bands[own], samples[own])
                found.append((nodes[own][a], nodes[own][b]))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], names=["a", "b"])

        waiting = None  # rows of the last unit seen, which may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            keys = np.stack([table.column(x).to_numpy() for x in ("bucket", "low", "high")])
            starts = np.concatenate([[0], 1 + np.nonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))[0]])
            if starts[-1]:
                yield pairs(table.slice(0, starts[-1]), starts)
            waiting = table.slice(starts[-1])
        if waiting is not None and len(waiting):
            yield pairs(waiting, np.array([0, len(waiting)]))

    tasks = int(rest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return units.repartition(tasks, "bucket", "low", "high").sortWithinPartitions("bucket", "low", "high").mapInArrow(
        compare, "a bigint, b bigint")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar; ``sets`` has set_id and words (hashes)."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, one = [], None, None
            for i, (name, left, right) in enumerate(zip(batch.column("b").to_pylist(), batch.column("words_b"),
                                                        batch.column("words_a"))):
                if name != last:  # rows of one b follow each other
                    last, one = name, shingles(left.values.to_numpy(zero_copy_only=False))
                other = shingles(right.values.to_numpy(zero_copy_only=False))
                common = len(np.intersect1d(one, other, assume_unique=True))
                if 100 * common >= SIMILARITY * (len(one) + len(other) - common):
                    keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("words").alias(f"words_{name}"))

    # Pairs are tiny but costly to verify: without this, few tasks would get them all.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = pairs.repartition(tasks, "a", "b").sortWithinPartitions("b")
    return spread.join(side("a"), "a").join(side("b"), "b").select("a", "b", "words_a", "words_b").mapInArrow(
        verify, "a bigint, b bigint")


def texts_of(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """set_id and text of the sets, found in the documents by text_key.

    The documents are searched once, for all sets that met another; every
    comparison reads these texts. Copies of a text are merged before the
    shuffle. No set is empty; the condition lets Spark filter the documents
    by the keys of the sets, as most texts are not needed.
    """
    return docs.select(whole_text().alias("text")).withColumn("text_key", F.xxhash64("text")).join(
        sets.where("n_shingles > 0"), "text_key").groupBy("set_id").agg(F.any_value("text").alias("text"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, group_id, text_key.

    Documents are linked when they share 75% or more of the union of their
    sets; component_id is the smallest doc_id reachable over links, and that
    document is kept. A text without words, or null, has an empty set and is
    linked with nothing. Rows that repeat a doc_id get the component of their
    own text each; group_id (null for an empty set) and text_key tell them
    apart. An empty table gives no rows; other columns are ignored.
    """
    rows = stored(sketches(docs), "sketches")
    filled = rows.where("n_shingles > 0")
    classes = filled.groupBy("set_id").agg(F.min("text_key").alias("text_key"))
    # Equal sets have equal sketches, so any row will do.
    chosen = filled.groupBy(F.col("set_id").alias("node")).agg(
        F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands"))
    members = chosen.select(F.explode("bands").alias("bucket"), "node", F.col("n_shingles").alias("mark"))

    shared = shared_buckets(members)
    needed = stored(shared.select(F.col("node").alias("set_id"), F.col("mark").alias("n_shingles")).distinct().join(
        classes, "set_id").select("set_id", "text_key", "n_shingles"), "needed-sets")
    with spark_settings(docs.sparkSession, FILTER_BEFORE_SHUFFLE):
        texts = stored(texts_of(needed, docs), "set-texts")

    def words_of(set_ids: DataFrame) -> DataFrame:
        """set_id and words of the sets."""
        return texts.join(set_ids.distinct(), "set_id").select("set_id", word_hashes().alias("words"))

    def confirm(pairs: DataFrame) -> DataFrame:
        return similar_pairs(pairs, words_of(pairs.select(F.explode(F.array("a", "b")).alias("set_id"))))

    def compare(rest: DataFrame) -> DataFrame:
        return alike_pairs(rest, stored(close_sketches(words_of(rest.select(F.col("node").alias("set_id")))), "sketches"))

    def could_match(a: Column, b: Column) -> Column:
        return 100 * F.least(a, b) >= SIMILARITY * F.greatest(a, b)

    groups = groups_of(link_buckets(shared, confirm, could_match, compare))
    linked = rows.select("doc_id", "n_shingles", "set_id", "text_key").join(
        groups, (F.col("set_id") == F.col("node")) & (F.col("n_shingles") > 0), "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    # Documents without a set stand alone: they keep their own doc_id.
    lowest = linked.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    component = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id"))
    return linked.join(lowest, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.when(F.col("n_shingles") > 0, F.col("root")).alias("group_id"), "text_key")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: the document with the smallest doc_id of each group stays.

    Documents without words all stay.
    """
    kept = near_duplicates(docs).where("kept")
    chosen = kept.where("group_id is not null").groupBy("group_id").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*").unionByName(
        kept.where("group_id is null").select("doc_id", "text_key"))
    same_id, same_text, key = (spare_name(docs, name) for name in ("id", "text_key", "key"))
    chosen = chosen.distinct().withColumnsRenamed({"doc_id": same_id, "text_key": same_text})
    return docs.withColumn(key, F.xxhash64(whole_text())).join(
        chosen, (F.col(key) == F.col(same_text)) & F.col("doc_id").eqNullSafe(F.col(same_id)), "left_semi").dropDuplicates(
        ["doc_id", key]).drop(key)
