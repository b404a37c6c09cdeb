"""Hard negatives against a search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives

COLUMNS = "vec_id bigint, embedding array<float>, label int, score string"


def by_hand(rows, is_anchor, scale=256):
    """The same result from every pair of rows."""
    usable = {i: ([math.floor(x * scale) for x in vector], label) for i, vector, label, *_ in rows
              if i is not None and label is not None and vector is not None
              and all(x is not None and math.isfinite(x) for x in vector)}
    out = []
    for anchor, (own, label) in usable.items():
        if is_anchor(anchor):
            scores = sorted((-sum(a * b for a, b in zip(own, vector)), i) for i, (vector, _) in usable.items() if i != anchor)
            positives = [x for x in scores if usable[x[1]][1] == label][:5]
            for high, positive in positives:
                fits = [x for x in scores if usable[x[1]][1] != label and -80 * high <= -100 * x[0] <= -100 * high][:5]
                out += [(anchor, positive, rank, i, -high, -score) for rank, (score, i) in enumerate(fits, 1)]
    return sorted(out)


def mined(spark, rows):
    found = hard_negatives.mine_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 10 == 0)
    return sorted(tuple(row) for row in found.collect())


@pytest.mark.parametrize("block", [40, 1 << 14])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives.index_rows, "__defaults__", (block,))
    monkeypatch.setattr(hard_negatives, "ANCHORS", 15)
    random_numbers, source = np.random.default_rng(1), random.Random(1)
    # Clusters of vectors, a common label, ties, and repeated vectors under several labels.
    centres = random_numbers.normal(size=(6, 8)) / 3
    vectors = [np.round(centres[i % 6] + random_numbers.normal(size=8) / 10, 2).tolist() for i in range(300)]
    rows = [(i, vector if i % 9 else vectors[0], source.choice([0, 0, 0, 1, 2]), "x") for i, vector in enumerate(vectors)]
    rows += [(1000, None, 1, "x"), (1010, [0.5] * 8, None, "x"), (1020, [float("nan")] * 8, 1, "x"),
             (1030, [None, *[0.5] * 7], 1, "x"), (1040, [0.5, 0.25], 1, "x"), (1050, [], 1, "x"), (None, [0.5] * 8, 1, "x")]
    expected = by_hand(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300 and mined(spark, rows) == expected


def test_nothing_to_mine(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(10, [1.0, 0.0], 1, "x")] * 2) == []


def test_cells_come_in_order_of_their_bounds():
    random_numbers = np.random.default_rng(2)
    vectors = random_numbers.integers(-200, 200, (2000, 6))
    halves = vectors[:, :3], vectors[:, 3:]
    codebooks = [hard_negatives.fit_codebook(half.astype(float)) for half in halves]
    codes = np.stack([hard_negatives.nearest(half, book) for half, book in zip(halves, codebooks)], axis=1)
    cells = hard_negatives.Cells(np.arange(2000), codes, vectors, codebooks)
    anchor = vectors[0]
    visits = list(cells.visits(anchor))
    assert [bound for bound, _ in visits] == sorted((bound for bound, _ in visits), reverse=True)
    assert sum(end - start for _, (start, end) in visits) == 2000
    assert all((cells.vectors[start:end] @ anchor).max() <= bound for bound, (start, end) in visits)
