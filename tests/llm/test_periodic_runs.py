"""Periodic runs against a search for every period."""

from __future__ import annotations

import random

import numpy as np

from shoplens.llm import periodic_runs


def every_run(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(seed):
    """Made-up words from a small vocabulary, parts of which repeat with some period."""
    source = random.Random(seed)
    words = [str(source.randrange(source.choice([1, 2, 3, 8, 50]))) for _ in range(source.randint(0, 150))]
    for _ in range(source.randint(0, 3)):
        start, period = source.randrange(len(words) + 1), source.randint(1, 14)
        for i in range(start + period, min(len(words), start + source.randint(2, 8) * period + source.randrange(period))):
            words[i] = words[i - period]
    return words


def test_runs_equal_a_search_for_every_period():
    texts = [repetitive(seed) for seed in range(1500)]
    found, shorter = periodic_runs.runs_of_texts(texts)
    assert found == [every_run(words) for words in texts] and sum(map(len, found)) > 500
    for words, runs, text in zip(texts, found, shorter):
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert text == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_wavelet_tree_finds_the_next_number():
    source = np.random.default_rng(3)
    numbers = source.permutation(100)[:60]
    tree = periodic_runs.WaveletTree(numbers, 100)
    low, bound = source.integers(0, 60, 500), source.integers(0, 101, 500)
    high = low + source.integers(1, 20, 500).clip(max=60 - low)
    expected = [min((x for x in numbers[a:b].tolist() if x >= c), default=-1) for a, b, c in zip(low, high, bound)]
    assert tree.next_from(low, high, bound).tolist() == expected


def test_odd_rows_and_other_columns(documents, odd_rows, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 500)
    rows = [*odd_rows, (50, "a b " * 30_000), (51, "x\ty\nx y\rx y x y")]
    docs = documents(rows).selectExpr("*", "1 as runs", "2 as start")
    result = periodic_runs.run_report(docs).collect()
    assert len(result) == len(rows)
    found = {row.doc_id: row for row in result}
    assert (found[50].n_runs, found[50].start, found[50].length, found[50].period) == (1, 0, 60_000, 2)
    assert (found[51].n_runs, found[51].length, found[51].exponent_milli) == (1, 8, 4000)
    assert all(found[i].n_runs == 0 and found[i].start is None for i in (1, 2, 7, 8))
    assert periodic_runs.run_report(documents([])).count() == 0
