"""Periodic runs: stretches of text that repeat a few words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal)
that holds at least four periods and six words, and that no neighbouring word
extends. Generated junk, broken templates and stuck models leave such runs.

They are found by internal pattern matching. A run holds an aligned block of
2^k words with q <= 2^k < 2q, and the same words again exactly q before or
after it. Occurrences of a block within a window of its own length form an
arithmetic progression, so its step, the candidate period, follows from the
nearest one. The suffix array keeps all occurrences of a block together, and
a wavelet tree over it tells the first occurrence from some place on. Each
candidate is then extended to both sides as far as the words agree.

Many texts share one suffix array; words of different texts count as
different, so no match crosses from one to the next.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import whole_text

PERIODS, LEAST_WORDS = 4, 6  # that a run must hold
WORDS_AT_ONCE = 1 << 19  # in one suffix array; a longer text has its own
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Answers which number comes next from a bound on, among those at some places of a list."""

    def __init__(self, numbers: np.ndarray, limit: int):
        self.bits = range(max(limit.bit_length(), 1) - 1, -1, -1)
        self.zeros = []  # per bit from the highest: how many numbers before a place have a zero there
        for bit in self.bits:
            one = (numbers >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            numbers = np.concatenate([numbers[~one], numbers[one]])

    def count_below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many numbers at places low..high-1 are smaller than ``bound``."""
        count = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            one = (bound >> bit & 1).astype(bool)
            zero_low, zero_high = zeros[low], zeros[high]
            count += np.where(one, zero_high - zero_low, 0)
            low = np.where(one, zeros[-1] + low - zero_low, zero_low)
            high = np.where(one, zeros[-1] + high - zero_high, zero_high)
        return count

    def next_from(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The smallest number at places low..high-1 that is not below ``bound``; -1 if there is none."""
        rank = self.count_below(low, high, bound)
        none, value = rank >= high - low, np.zeros(len(low), dtype=np.int64)
        rank = np.where(none, 0, rank)
        for bit, zeros in zip(self.bits, self.zeros):
            zero_low, zero_high = zeros[low], zeros[high]
            one = rank >= zero_high - zero_low
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - (zero_high - zero_low), rank)
            low = np.where(one, zeros[-1] + low - zero_low, zero_low)
            high = np.where(one, zeros[-1] + high - zero_high, zero_high)
        return np.where(none, -1, value)


def group_sizes(starts: np.ndarray) -> np.ndarray:
    """For each element of ascending group names, the size of its group."""
    _, first, counts = np.unique(starts, return_index=True, return_counts=True)
    return np.repeat(counts, counts) if len(first) else starts


def repeated_blocks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that occur more than once, and the part of the suffix array that holds their occurrences.

    A row of the first result has a block's place, its length, and where its
    occurrences begin and end in the second. ``symbols`` must hold a unique
    one at the end of each text.
    """
    suffixes = np.argsort(symbols, kind="stable")
    ordered = symbols[suffixes]
    starts = np.concatenate([[0], 1 + np.nonzero(ordered[1:] != ordered[:-1])[0]])
    names = np.repeat(starts, np.diff(np.append(starts, len(symbols))))  # a group is named by its first place
    rank = np.empty(len(symbols), dtype=np.int64)
    rank[suffixes] = names
    places, length, blocks, kept = np.arange(len(symbols)), 1, [], None
    while True:
        sizes = group_sizes(names)
        places, names, sizes = (x[sizes > 1] for x in (places, names, sizes))
        own = suffixes[places]
        if length > 1:
            kept = places if kept is None else kept
            aligned = own % length == 0
            first = np.searchsorted(kept, names[aligned])
            blocks.append(np.stack([own[aligned], np.full(len(first), length), first, first + sizes[aligned]]))
        if not len(places):
            return np.concatenate(blocks, axis=1) if blocks else np.zeros((4, 0), dtype=np.int64), suffixes[
                places if kept is None else kept]
        # Suffixes that agree in this many symbols are ordered by as many again, whose order is known.
        after = rank[own + length]
        order = np.lexsort((after, names))
        own, after = own[order], after[order]
        suffixes[places] = own
        new = np.concatenate([[True], (names[1:] != names[:-1]) | (after[1:] != after[:-1])])
        names = places[np.nonzero(new)[0]][np.cumsum(new) - 1]
        rank[own] = names
        length *= 2


def candidates(symbols: np.ndarray) -> np.ndarray:
    """Periods and places at which a run may be, in ascending order."""
    (place, length, low, high), occurrences = repeated_blocks(symbols)
    if not len(place):
        return np.zeros((0, 2), dtype=np.int64)
    tree = WaveletTree(occurrences, len(symbols))
    after = tree.next_from(low, high, place + 1) - place
    before = place - tree.next_from(low, high, np.maximum(place - length, 0))
    found = []
    for step in (after, before):
        # Shorter periods come from shorter blocks.
        fits = (step > np.where(length == 2, 0, length // 2)) & (step <= length)
        found.append(np.stack([step[fits], place[fits]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements from the start on are equal."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done:done + step] != b[done:done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 4
    return len(a)


def find_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start, then period."""
    runs, last, end = {}, 0, 0
    for period, place in candidates(symbols).tolist():
        if period == last and place < end:
            continue  # in the stretch just seen
        right = agreeing(symbols[place:-period], symbols[place + period:])
        left = agreeing(symbols[:place][::-1], symbols[period:place + period][::-1])
        start, last, end = place - left, period, place + right + period
        if end - start >= max(LEAST_WORDS, PERIODS * period):
            runs[start, end - start] = min(period, runs.get((start, end - start), period))
    return sorted((start, length, period) for (start, length), period in runs.items())


def runs_of_texts(texts: list[list[str]]) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """Per text, given as its words, its runs and the text with each run cut to one period."""
    numbers: dict[str, int] = {}
    counts = np.array([len(own) for own in texts])
    coded = np.fromiter((numbers.setdefault(word, len(numbers)) for own in texts for word in own), dtype=np.int64,
                        count=counts.sum())
    ends = np.cumsum(counts + 1)  # behind the end mark of each text
    starts = ends - counts - 1
    symbols = np.full(ends[-1], len(numbers), dtype=np.int64)
    symbols[np.arange(len(coded)) + np.repeat(np.arange(len(texts)), counts)] = coded
    symbols += np.repeat(np.arange(len(texts)), counts + 1) * (len(numbers) + 1)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(symbols):
        text = int(np.searchsorted(ends, start, side="right"))
        runs[text].append((start - int(starts[text]), length, period))
    shorter = []
    for own, found in zip(texts, runs):
        if found:
            stays = np.ones(len(own), dtype=bool)
            for start, length, period in found:
                stays[start + period:start + length] = False
            own = [own[i] for i in np.nonzero(stays)[0]]
        shorter.append(" ".join(own))
    return runs, shorter


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, runs (array of start, length and period, in words) and text.

    ``text`` has the words of the document joined by single spaces, without
    those that lie in a run after its first period. A null text is empty; an
    empty text has no runs. Repeated rows each give a row; an empty table gives
    none; other columns are ignored. A task's memory grows with its longest
    text.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(ids: pa.Array, texts: list[list[str]]) -> pa.RecordBatch:
            runs, shorter = runs_of_texts(texts)
            flat = np.array([run for own in runs for run in own], dtype=np.int64).reshape(-1, 3)
            offsets = np.concatenate([[0], np.cumsum([len(own) for own in runs])])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(flat[:, i]) for i in range(3)], fields=list(RUN)))
            return pa.RecordBatch.from_arrays([ids, lists, pa.array(shorter, pa.string())], names=["doc_id", "runs", "text"])

        for batch in batches:
            first, size, texts = 0, 0, []
            for text in batch.column("text"):
                own = WORD.findall(text.as_py())
                if texts and size + len(own) > WORDS_AT_ONCE:
                    yield result(batch.column("doc_id").slice(first, len(texts)), texts)
                    first, size, texts = first + len(texts), 0, []
                texts.append(own)
                size += len(own)
            if texts:
                yield result(batch.column("doc_id").slice(first), texts)

    return docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text")).mapInArrow(
        search, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Number, longest and digests of every document's runs, and a digest of its text without repetition."""
    runs = F.col("runs")
    longest = F.array_max(F.transform(runs, lambda x: F.struct(
        x["length"].alias("length"), (-x["start"]).alias("back"), (-x["period"]).alias("slow"))))

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", *[run[x].cast("string") for x in ("start", "length", "period")]), F.lit("\n"))

    return collapse_runs(docs).select(
        "doc_id", F.size(runs).cast("bigint").alias("n_runs"), (-longest["back"]).alias("start"),
        longest["length"].alias("length"), (-longest["slow"]).alias("period"),
        F.floor(1000 * longest["length"] / -longest["slow"]).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(runs, line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
