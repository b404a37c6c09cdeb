"""Toxicity scores learnt from confirmed toxic documents and unlabelled text.

Reviewers confirm toxic documents, but nobody confirms that all others are
clean, so the rest counts as unlabelled: a mixture that holds toxic documents
at a known rate, the class prior. The risk of taking clean text for toxic is
the risk on unlabelled text less what its toxic part adds by that rate. This
difference can't really be negative; where fitting pushes it below zero, the
classifier has begun to learn single documents by heart, and the step is taken
back (non-negative positive-unlabelled learning).

The classifier is linear over the distinct words of a whole text. It is fitted
on a bounded sample (``per_side`` confirmed and as many unlabelled documents,
those with the smallest hash); every document is scored in one pass.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import whole_text

PER_SIDE = 6000
CUT = 0.3  # scores from here on count as toxic
BUCKETS = 1 << 20  # that words are hashed to
TELLING = 4.5  # standard errors by which a word's shares of confirmed and unlabelled documents must differ to have a weight
WORD = re.compile(r"[^\W\d_]+")


def word_buckets(text: str) -> np.ndarray:
    """The buckets of the distinct words of a text, in ascending order."""
    own = set(WORD.findall(text.lower()))
    coded = np.fromiter((zlib.crc32(word.encode("utf-8", "replace")) for word in own), dtype=np.int64, count=len(own))
    return np.unique(coded % BUCKETS)


class Sparse:
    """Rows of ones, given as the columns that hold them."""

    def __init__(self, rows: list[np.ndarray], columns: np.ndarray):
        place = np.full(BUCKETS, -1)
        place[columns] = np.arange(len(columns))
        known = [(own := place[row])[own >= 0] for row in rows]
        self.row = np.repeat(np.arange(len(rows)), [len(x) for x in known])
        self.column = np.concatenate([*known, np.zeros(0, dtype=np.int64)])
        self.shape = len(rows), len(columns)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], minlength=self.shape[0])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per column, the sum of ``values`` over the rows that hold it."""
        return np.bincount(self.column, values[self.row], minlength=self.shape[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def clean_risk(toxic: np.ndarray, mixed: np.ndarray, prior: float) -> float:
    """The estimated risk on clean text: that on unlabelled text less the toxic part in it."""
    return np.logaddexp(0, mixed).mean() - prior * np.logaddexp(0, toxic).mean()


def telling_buckets(toxic: list[np.ndarray], mixed: list[np.ndarray]) -> np.ndarray:
    """Buckets whose words are more or less common in confirmed documents than chance explains.

    Few words tell toxic text. The weights of all others would only add noise, most of it to long texts.
    """
    counts = [np.bincount(np.concatenate([*rows, np.zeros(0, dtype=np.int64)]), minlength=BUCKETS) for rows in (toxic, mixed)]
    share = (counts[0] + counts[1]) / (len(toxic) + len(mixed))
    error = np.sqrt(share * (1 - share) * (1 / len(toxic) + 1 / len(mixed)))
    return np.nonzero(np.abs(counts[0] / len(toxic) - counts[1] / len(mixed)) > TELLING * error)[0]


def fit(toxic: list[np.ndarray], mixed: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.05,
        penalty: float = 5e-4) -> tuple[np.ndarray, np.ndarray, float]:
    """Columns (buckets) with their weights, and the offset, from confirmed and unlabelled rows of buckets."""
    columns = telling_buckets(toxic, mixed)
    p, u = Sparse(toxic, columns), Sparse(mixed, columns)
    weights, mean, spread = np.zeros((3, len(columns) + 1))
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):  # Adam
        at_p, at_u = p.dot(weights[:-1]) + weights[-1], u.dot(weights[:-1]) + weights[-1]
        slope_p, slope_u = prior * sigmoid(at_p) / p.shape[0], sigmoid(at_u) / u.shape[0]
        clean = np.append(u.sums(slope_u) - p.sums(slope_p), slope_u.sum() - slope_p.sum())
        if clean_risk(at_p, at_u, prior) < 0:
            gradient = -clean
        else:
            found = prior * (sigmoid(at_p) - 1) / p.shape[0]
            gradient = clean + np.append(p.sums(found), found.sum())
            gradient[:-1] += penalty * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return columns, weights[:-1], weights[-1]


def score_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None, per_side: int = PER_SIDE) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (1 if the score reaches 0.3).

    ``labels`` has doc_id and toxic (1 confirmed; others are ignored) and should
    hold only rows that may be learnt from. ``prior`` is the share of toxic
    documents among all; if it is not given, it is their share among those that
    ``labels`` marks 1 or 0, at most a half. A null or empty text is scored as
    one without words. If no document is confirmed, every score is 0. Repeated
    rows get equal scores; an empty table gives no rows; other columns are
    ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    confirmed = known.where("toxic = 1").select("doc_id")
    if prior is None:
        share = known.agg(F.avg("toxic")).first()[0]
        prior = min(share or 0.0, 0.5)

    def first(ids: DataFrame, toxic: bool) -> DataFrame:
        return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_side).select("doc_id", F.lit(toxic).alias("toxic"))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch.toxic, "buckets": [word_buckets(text) for text in batch.text]})

    model = None
    if prior:
        ids = docs.select("doc_id").where("doc_id is not null").distinct()
        chosen = first(confirmed.join(ids, "doc_id", "left_semi"), True).unionByName(first(ids, False))
        sample = (docs.join(F.broadcast(chosen), "doc_id").select("toxic", "text")
                  .mapInPandas(measured, "toxic boolean, buckets array<int>").toPandas())
        toxic, mixed = ([np.array(x, dtype=np.int64) for x in sample.buckets[sample.toxic == side]] for side in (True, False))
        if toxic and mixed:
            model = fit(toxic, mixed, prior)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.zeros(BUCKETS)
        if shared.value is not None:
            columns, own, offset = shared.value
            weights[columns] = own
        for batch in batches:
            values = np.zeros(len(batch))
            if shared.value is not None:
                values = sigmoid(offset + np.array([weights[word_buckets(text)].sum() for text in batch.text]))
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "score": values,
                                "predicted": (values >= CUT).astype("int32")})

    return docs.mapInPandas(score, "doc_id bigint, score double, predicted int")


def held_out() -> Column:
    """A quarter of the documents, by a checksum of the doc_id, is kept for judging the scores."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, learnt without the held-out ones."""
    return score_toxicity(docs, labels.where(~held_out())).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
