"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

Scores are inner products of vectors in whole numbers. Each anchor has
positives, the best-scored rows of its own label, and for each positive there
is a window of scores just below it, in which the best rows of other labels are
its hard negatives. Results are exact.

The search uses an inverted multi-index. Two codebooks, one for each half of
the vectors, cut the space into cells. For an anchor, the score of a half is at
most that of its code's centre plus the anchor half's length times the code's
radius. A heap walks the two sorted lists of half bounds together and visits
cells in descending order of their sum, until no further cell can hold a row
that would enter a window.

Rows are dealt to blocks of neighbouring cells of one label, and every anchor
searches every block that may matter to it. Blocks bound the memory of a task,
however common a label or a vector is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import stored

CODES = 8  # in each of the two codebooks
FITTED_ON = 20_000  # rows that codebooks are fitted on, those with the smallest hash
BLOCK = 1 << 14  # rows; neighbouring cells are put together up to about this size, larger cells are split
ANCHORS = 1 << 16  # that search a block in one task
ROW = "vec_id bigint, label bigint, a int, b int, vector array<bigint>"


def whole_numbers(vector: str, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if one is null or not finite."""
    exact = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(exact, lambda x: F.floor(x * scale)))


def fit_codebook(half: np.ndarray, codes: int = CODES, steps: int = 12) -> np.ndarray:
    """Centres of at most that many clusters of the rows (k-means, started from evenly spaced rows)."""
    rows = np.unique(half, axis=0)
    centres = rows[np.linspace(0, len(rows) - 1, min(codes, len(rows))).astype(int)]
    for _ in range(steps):
        own = nearest(half, centres)
        centres = np.stack([half[own == i].mean(axis=0) if (own == i).any() else centre
                            for i, centre in enumerate(centres)])
    return centres


def nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.sum(centres ** 2, axis=1) - 2 * half @ centres.T).argmin(axis=1)


class Cells:
    """Rows of a block, sorted by cell, with what is needed to bound the scores of a cell."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        order = np.lexsort((codes[:, 1], codes[:, 0]))
        self.ids, codes, vectors = ids[order], codes[order], vectors[order]
        changes = np.nonzero((codes[1:] != codes[:-1]).any(axis=1))[0] + 1
        starts = np.concatenate([[0], changes])
        self.cells = {tuple(codes[start]): (start, end)
                      for start, end in zip(starts.tolist(), [*changes.tolist(), len(ids)])}
        middle = codebooks[0].shape[1]
        self.halves = []
        for side, part in enumerate((vectors[:, :middle], vectors[:, middle:])):
            distance = np.linalg.norm(part - codebooks[side][codes[:, side]], axis=1)
            present = np.unique(codes[:, side])
            radius = np.array([distance[codes[:, side] == code].max() for code in present])
            self.halves.append((present, codebooks[side][present], radius))
        # Products of doubles are exact up to 2^53.
        largest = np.abs(vectors).max(initial=0)
        self.vectors = vectors.astype(np.float64) if largest < 2 ** 20 else vectors

    def visits(self, anchor: np.ndarray) -> Iterator[tuple[float, tuple[int, int]]]:
        """Cells (start and end) in descending order of the bound on their rows' scores, with the bound."""
        middle = self.halves[0][1].shape[1]
        order, bounds = [], []
        for (present, centres, radius), part in zip(self.halves, (anchor[:middle], anchor[middle:])):
            bound = centres @ part + np.linalg.norm(part) * radius
            order.append(present[np.argsort(-bound)].tolist())
            bounds.append(np.sort(bound)[::-1].tolist())
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(order[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if not j and i + 1 < len(order[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))
            if cell := self.cells.get((order[0][i], order[1][j])):
                yield 1 - bound + 1e-9 * abs(bound), cell  # room for rounding

    def best(self, anchor: np.ndarray, lows: list[int], highs: list[int], wanted: int,
             but: int) -> list[list[tuple[int, int]]]:
        """For each window of scores its first rows as (-score, id); the row named ``but`` is left out."""
        found: list[list[tuple[int, int]]] = [[] for _ in lows]
        needed = list(lows)  # scores below this can't enter the window any more
        own = anchor.astype(self.vectors.dtype)
        for bound, (start, end) in self.visits(anchor):
            if bound < min(needed):
                break
            scores = self.vectors[start:end] @ own
            near = np.nonzero(scores >= min(needed))[0]
            if not len(near):
                continue
            rows = [(-int(score), i) for score, i in zip(scores[near].tolist(), self.ids[start + near].tolist()) if i != but]
            for i, high in enumerate(highs):
                new = [row for row in rows if needed[i] <= -row[0] <= high]
                if new:
                    found[i] = heapq.nsmallest(wanted, found[i] + new)
                    if len(found[i]) == wanted:
                        needed[i] = -found[i][-1][0]
        return found


def search_blocks(rows: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], wanted: int) -> DataFrame:
    """anchor_id, place (of the window), vec_id and score of the best rows of each block, for each window of an anchor.

    ``rows`` has block and the columns of an indexed row; ``anchors`` has
    block, vec_id, vector, lows and highs. Each block is read once, then its
    anchors pass by, so a task holds one block and no more.
    """
    slices = max(1, -(-anchors.select("vec_id").distinct().count() // ANCHORS))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int")
    none = F.array().cast("array<bigint>")
    both = rows.select("block", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.lit(0).alias("kind"),
                       "vec_id", "a", "b", "vector", none.alias("lows"), none.alias("highs")).unionByName(
        anchors.select("block", part.alias("slice"), F.lit(1).alias("kind"), "vec_id", F.lit(0).alias("a"),
                       F.lit(0).alias("b"), "vector", "lows", "highs"))
    shared = rows.sparkSession.sparkContext.broadcast(codebooks)
    width = sum(book.shape[1] for book in codebooks)

    def vectors_of(table: pa.Table) -> np.ndarray:
        """The vectors as rows of equal length; what a shorter one lacks is zero."""
        column = table.column("vector").combine_chunks()
        sizes, out = column.value_lengths().to_numpy(), np.zeros((len(column), width), dtype=np.int64)
        out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
        return out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, cells = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(x).to_numpy() for x in ("block", "slice", "kind")])
            starts = np.concatenate([[0], 1 + np.nonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))[0], [batch.num_rows]])
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if start == end:
                    continue
                unit, kind = tuple(keys[:2, start].tolist()), keys[2, start]
                if unit != key:
                    key, waiting, cells = unit, [], None
                piece = pa.Table.from_batches([batch.slice(start, end - start)])
                if not kind:
                    waiting.append(piece)
                    continue
                if cells is None:
                    own = pa.concat_tables(waiting)
                    codes = np.stack([own.column(x).to_numpy() for x in "ab"], axis=1)
                    cells, waiting = Cells(own.column("vec_id").to_numpy(), codes, vectors_of(own), shared.value), []
                out = [(anchor, place, row, -score)
                       for anchor, vector, lows, highs in zip(piece.column("vec_id").to_pylist(), vectors_of(piece),
                                                              piece.column("lows").to_pylist(), piece.column("highs").to_pylist())
                       for place, found in enumerate(cells.best(vector, lows, highs, wanted, anchor))
                       for score, row in found]
                columns = np.array(out, dtype=np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor_id", "place", "vec_id", "score"])

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return both.repartition(tasks, "block", "slice").sortWithinPartitions("block", "slice", "kind").mapInArrow(
        search, "anchor_id bigint, place bigint, vec_id bigint, score bigint")


def first_rows(found: DataFrame, keys: list[str], wanted: int) -> DataFrame:
    """The best-scored rows of each key, with their rank; ties go to the smaller vec_id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def index_rows(rows: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame, list[np.ndarray]]:
    """``rows`` with their codes and block, the table of blocks (block, label), and the codebooks."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_ON).select("vector").toPandas().vector
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 2)
    known = np.zeros((max(len(sample), 1), width))
    for i, vector in enumerate(sample):
        known[i, :len(vector)] = vector
    codebooks = [fit_codebook(half) for half in (known[:, :width // 2], known[:, width // 2:])]
    shared = rows.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.zeros((batch.num_rows, width))
            sizes = batch.column("vector").value_lengths().to_numpy()
            vectors[np.arange(width) < sizes[:, None]] = batch.column("vector").flatten().to_numpy()
            codes = [pa.array(nearest(half, book).astype(np.int32)) for half, book in zip(
                (vectors[:, :width // 2], vectors[:, width // 2:]), shared.value)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *codes, batch.column("vector")],
                                             names=["vec_id", "label", "a", "b", "vector"])

    coded = stored(rows.mapInArrow(encode, ROW), "coded-vectors")
    cells = coded.groupBy("label", "a", "b").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("label").orderBy("a", "b")) - F.col("n")
    cells = cells.select("label", "a", "b", F.floor(before / block).alias("first"), F.ceil(F.col("n") / block).alias("parts"))
    placed = coded.join(cells, ["label", "a", "b"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    # One row per block: a short table.
    blocks = stored(placed.select("label", "first", "part").distinct().withColumn("block", F.row_number().over(
        Window.orderBy("label", "first", "part"))), "vector-blocks")
    indexed = placed.join(blocks, ["label", "first", "part"]).select("block", "vec_id", "label", "a", "b", "vector")
    return stored(indexed, "vector-index"), blocks.select("block", "label"), codebooks


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding and label. Components become whole
    numbers after multiplying by ``scale``. An anchor's positives are its
    best-scored other rows of the same label; the hard negatives of each are
    the best-scored rows of other labels that reach ``percent`` of the
    positive's score and don't exceed it. Ties go to the smaller vec_id.

    Rows without vec_id, label or vector, or with a component that is null or
    not finite, take no part. A shorter vector counts as if it ended in zeros.
    Rows that repeat a vec_id count one by one as partners, and as one anchor.
    An anchor without positives, or a positive without negatives, gives no
    rows, and so does an empty table. Other columns are ignored. Scores must fit in 64 bits.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), whole_numbers("embedding", scale).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where("vector is not null")
    rows = stored(rows, "vectors")
    indexed, blocks, codebooks = index_rows(rows.drop("is_anchor"))
    anchors = stored(rows.where("is_anchor").dropDuplicates(["vec_id"]).select("vec_id", "label", "vector"), "anchors")
    lowest, highest = -(1 << 62), 1 << 62
    same = anchors.join(blocks, "label").select("block", "vec_id", "vector", F.array(F.lit(lowest)).alias("lows"),
                                                F.array(F.lit(highest)).alias("highs"))
    chosen = stored(first_rows(search_blocks(indexed, same, codebooks, positives), ["anchor_id"], positives)
                    .select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
                            F.col("score").alias("positive_score")), "positives")
    highs = F.transform(F.array_sort(F.collect_list(F.struct("place", "positive_score"))), lambda x: x["positive_score"])
    windows = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(highs.alias("highs")).withColumn(
        "lows", F.transform("highs", lambda x: F.ceil(x * percent / 100)))
    # Every anchor meets every block of another label, by the blocks' numbers.
    n_blocks = blocks.count()
    others = (anchors.join(windows, "vec_id").withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(max(n_blocks, 1)))))
              .join(blocks.withColumnRenamed("label", "other"), "block").where("label != other")
              .select("block", "vec_id", "vector", "lows", "highs"))
    found = first_rows(search_blocks(indexed, others, codebooks, negatives), ["anchor_id", "place"], negatives)
    return found.join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
