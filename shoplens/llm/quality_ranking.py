"""Quality scores learnt from pairwise preferences (Bradley-Terry model).

A document labelled good is preferred to one labelled poor. The model gives
each document a score, a weighted sum of its text features, such that the
score difference of a pair predicts the preference; weights minimise the
logistic loss on feature differences. The threshold is a quantile of the
scores: the share of labelled documents that are poor lies below it.

All labelled documents are learnt from. They are dealt into small groups, and
each document is compared with every one of the other label in its group. A
step of the fit is one pass over the groups; only sums reach the driver. The
threshold comes from the scores of all labelled documents. Features are
measured once, from the whole text and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import stored, whole_text

SIDE = 64  # documents of the commoner label in a group, on average
LEAST_SIDE = 32  # of the rarer label; its documents join several groups if there are too few
STEPS, PENALTY = 25, 1e-4
CUT = 0.3  # the score at the threshold
BYTES = 256


def features(text: str) -> np.ndarray:
    """Shares of each byte value, and shape and repetition of the words; an empty text gives zeros."""
    out = np.zeros(BYTES + 7, dtype=np.float64)
    own = text.split()
    if not own:
        return out
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    out[:BYTES] = np.sqrt(np.bincount(raw, minlength=BYTES) / len(raw))
    lengths = np.fromiter(map(len, own), dtype=np.float64, count=len(own))
    triples = len(set(zip(own, own[1:], own[2:])))
    lines = [line for line in text.split("\n") if line.strip()]
    out[BYTES:] = (np.log1p(len(own)) / 10, lengths.mean() / 10, lengths.std() / 10, len(set(own)) / len(own),
                   triples / max(len(own) - 2, 1), len(set(lines)) / len(lines), text.isupper())
    return out


def packed(rows: pd.Series) -> bytes:
    return np.array(rows.tolist(), dtype=np.float32).tobytes()


def unpacked(rows: bytes) -> np.ndarray:
    return np.frombuffer(rows, dtype=np.float32).reshape(-1, BYTES + 7).astype(np.float64)


def comparison_groups(labelled: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Groups of labelled documents with the features of their good and poor ones, packed into one row each."""
    n_groups = -(-max(counts.values()) // SIDE)
    copies = {label: min(n_groups, -(-LEAST_SIDE * n_groups // n)) for label, n in counts.items()}
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("quality") == 1, copies[1] - 1).otherwise(copies[0] - 1)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        return pd.DataFrame({side: [packed(rows.features[rows.quality == label])] for label, side in enumerate(("poor", "good"))})

    return labelled.withColumn("copy", copy).withColumn(
        "group", F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(n_groups))).groupBy("group").applyInPandas(
        pack, "poor binary, good binary")


def slopes(good: np.ndarray, poor: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of pairs, their loss, its gradient and its curvature, in one flat array, over all pairs of a group."""
    margin = np.clip((good @ weights)[:, None] - poor @ weights, -30, 30)
    miss = 1 / (1 + np.exp(margin))
    curve = miss * (1 - miss)
    mixed = good.T @ curve @ poor
    curvature = (good.T * curve.sum(axis=1)) @ good + (poor.T * curve.sum(axis=0)) @ poor - mixed - mixed.T
    gradient = poor.T @ miss.sum(axis=0) - good.T @ miss.sum(axis=1)
    return np.concatenate([[margin.size, np.logaddexp(0, -margin).sum()], gradient, curvature.ravel()])


def fit(groups: DataFrame, scale: np.ndarray) -> np.ndarray | None:
    """Weights of the features divided by ``scale``, by Newton's method; None if no two documents can be compared."""
    size = len(scale)

    def at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray] | None:
        total = groups.rdd.treeAggregate(
            np.zeros(2 + size + size * size),
            lambda known, row: known + slopes(unpacked(row.good) / scale, unpacked(row.poor) / scale, weights), np.add)
        if not total[0]:
            return None
        loss, gradient, curvature = total[1], total[2:2 + size], total[2 + size:].reshape(size, size)
        return (loss / total[0] + PENALTY / 2 * weights @ weights, gradient / total[0] + PENALTY * weights,
                curvature / total[0] + PENALTY * np.eye(size))

    weights = np.zeros(size)
    now = at(weights)
    if now is None:
        return None
    step = np.linalg.solve(now[2], -now[1])
    for _ in range(STEPS):
        new = at(weights + step)
        if new[0] > now[0]:
            step = step / 2
            continue
        gain, weights, now = now[0] - new[0], weights + step, new
        if gain < 1e-4 * now[0]:
            break
        step = np.linalg.solve(now[2], -now[1])
    return weights


def rank_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (1 if the score reaches 0.3).

    ``labels`` has doc_id and quality (1 good, 0 poor; others are ignored) and
    should hold only rows that may be learnt from. A null or empty text is
    scored on features of zero. If a label is missing altogether nothing can
    be compared, and every score is 0.5. Repeated rows get equal scores; an
    empty table gives no rows; other columns are ignored.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), F.col("quality").cast("int").alias("quality")).distinct()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"),
                                "features": [features(text).astype(np.float32) for text in batch.text]})

    measured = stored(docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text")).mapInPandas(
        measure, "doc_id bigint, features array<float>"), "text-features")
    # Of rows that repeat a doc_id, one is learnt from.
    labelled = measured.join(known, "doc_id").groupBy("doc_id", "quality").agg(F.min("features").alias("features"))
    model = learnt(stored(labelled, "labelled-features"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.full(len(batch), 0.5)
            if model is not None and len(batch):
                weights, threshold, spread = model
                above = (np.array(batch.features.tolist()) @ weights - threshold) / spread
                values = 1 / (1 + np.exp(-np.clip(above, -30, 30)) * (1 / CUT - 1))
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "score": values,
                                "predicted": (values >= CUT).astype("int32")})

    return measured.mapInPandas(score, "doc_id bigint, score double, predicted int")


def learnt(labelled: DataFrame) -> tuple[np.ndarray, float, float] | None:
    """Weights, threshold and spread of the scores from doc_id, quality and features; None without both labels."""
    counts = {row.quality: row["count"] for row in labelled.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return None
    groups = stored(comparison_groups(labelled, counts), "comparison-groups")

    def moments(known: np.ndarray, row) -> np.ndarray:
        own = np.vstack([unpacked(row.good), unpacked(row.poor)])
        return known + np.stack([np.full(own.shape[1], len(own)), own.sum(axis=0), (own ** 2).sum(axis=0)])

    n, total, squares = groups.rdd.treeAggregate(np.zeros((3, BYTES + 7)), moments, np.add)
    scale = np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0)) + 1e-2
    weights = fit(groups, scale)
    if weights is None:
        return None
    weights = weights / scale

    def value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch.quality, "value": np.array(batch.features.tolist()).reshape(len(batch), -1) @ weights})

    # Scores to three decimals are few, however many documents there are.
    found = labelled.select("quality", "features").mapInPandas(value, "quality int, value double").groupBy(
        F.round("value", 3).alias("value")).agg(
        F.count_if(F.col("quality") == 0).alias("poor"), F.count_if(F.col("quality") == 1).alias("good")).toPandas().sort_values("value")
    values = found.value.to_numpy()
    at = np.searchsorted((found.poor + found.good).cumsum(), counts[0])
    middle = [values[np.searchsorted(found[side].cumsum(), counts[label] / 2)] for label, side in enumerate(("poor", "good"))]
    return weights, values[at:at + 2].mean(), max(middle[1] - middle[0], 1e-6) / 8


def held_out() -> F.Column:
    """A fifth of the documents, by a checksum of the doc_id, is kept for judging the scores."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, learnt without the held-out ones."""
    return rank_quality(docs, labels.where(~held_out())).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
