"""Secret scan: fixed patterns, plus credential formats learnt from what they find.

The patterns label credentials by kind. For each kind a probabilistic
automaton is inferred: the labelled values form a prefix tree, and states
whose continuations are statistically compatible (Hoeffding bound) are merged
until none are left to merge. The same inference on other tokens gives the
background, once for words and once for tokens with digits (numbers, dates,
addresses), which are too rare to count among words. Tokens that a
format explains about as well are taken out of it and it is inferred again, so
a credential that leaks often doesn't become ordinary.
Every token that could be a credential is then scored by its likelihood under
each format against the background, and reported when a format explains it
clearly better.

Documents are read twice: for a bounded sample to learn from (``per_kind``
values of each kind, those with the smallest hash), then to score them.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import whole_text

# Names that credentials are assigned to. Few texts hold one, and finding that out is far cheaper than the first pattern.
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
# Fixed patterns: kind, expression, group whose length counts, least length. Shorter runs of hex digits are everywhere, so
# the expression itself leaves them out.
PATTERNS = [
    ("assign", re.compile(rf"""({"|".join(NAMES)})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [kind for kind, *_ in PATTERNS]
LEARNT = "format"
# A token that could be a credential: as long as the shortest credential of the patterns, whatever it is made of.
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
END = "\0"
ALPHABET = 67  # the characters a credential may hold, and its end

WORD, NUMBER = "word", "number"  # ordinary tokens: without and with a digit
DIGIT = re.compile("[0-9]")
LONGEST = 128  # characters of a value to learn from; longer ones are scored only
REFITS = 5  # of the background
SLACK = 0.1  # by which, per character, the background may explain a token better that is taken out of it
CACHED = 100_000  # verdicts that a task remembers, as most words come again

SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def fixed_matches(text: str) -> list[tuple[str, int, int, str]]:
    """Pattern matches as (kind, start, end, credential), by start and then kind."""
    found, lower = [], text.lower()
    for kind, pattern, group, least in PATTERNS if any(name in lower for name in NAMES) else PATTERNS[1:]:
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((kind, match.start(), match.end(), match.group(group)))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def candidate_tokens(text: str, taken: list[tuple[str, int, int, str]]) -> list[tuple[int, int, str]]:
    """Tokens outside the fixed matches that could be credentials."""
    spans, at, out = sorted((s, e) for _, s, e, _ in taken), 0, []
    for match in TOKEN.finditer(text):
        while at < len(spans) and spans[at][1] <= match.start():
            at += 1
        if at == len(spans) or spans[at][0] >= match.end():
            out.append((match.start(), match.end(), match.group()))
    return out


class Automaton:
    """Probabilistic automaton inferred from sample strings by state merging."""

    def __init__(self, samples: list[str], alpha: float = 0.05):
        """Merged states loop, so strings longer than any sample still score."""
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [defaultdict(int)]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for sample in samples:
            state = 0
            for symbol in sample:
                self.seen[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.seen.append(defaultdict(int))
                state = self.next[state][symbol]
            self.seen[state][END] += 1
        self._merge_states()

    def _differ(self, a: int, b: int) -> bool:
        """Do the continuations of two states differ by more than chance allows?"""
        n, m = sum(self.seen[a].values()), sum(self.seen[b].values())
        if not n or not m:
            return False
        allowed = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        return any(abs(self.seen[a].get(x, 0) / n - self.seen[b].get(x, 0) / m) > allowed
                   for x in {*self.seen[a], *self.seen[b]})

    def _compatible(self, a: int, b: int) -> bool:
        """Do two states, and all that follow them on the same symbols, agree?"""
        todo, done = [(a, b)], set()
        while todo:
            pair = todo.pop()
            if pair in done or pair[0] == pair[1]:
                continue
            done.add(pair)
            if self._differ(*pair):
                return False
            todo += [(self.next[pair[0]][x], to) for x, to in self.next[pair[1]].items() if x in self.next[pair[0]]]
        return True

    def _fold(self, into: int, branch: int) -> None:
        """Add the counts of a tree branch to the states it is merged into."""
        todo = [(into, branch)]
        while todo:
            a, b = todo.pop()
            for symbol, n in self.seen[b].items():
                self.seen[a][symbol] += n
            for symbol, to in self.next[b].items():
                if symbol in self.next[a]:
                    todo.append((self.next[a][symbol], to))
                else:
                    self.next[a][symbol] = to

    def _merge_states(self) -> None:
        """Keep a growing set of final states; merge each state on its border into one of them, or add it."""
        final = [0]
        while border := [(s, x, to) for s in final for x, to in sorted(self.next[s].items()) if to not in final]:
            state, symbol, to = max(border, key=lambda x: sum(self.seen[x[2]].values()))
            for target in final:
                if self._compatible(target, to):
                    self.next[state][symbol] = target
                    self._fold(target, to)
                    break
            else:
                final.append(to)
        self.states = len(final)
        # What scoring needs: for each final state, the logarithm and target of each symbol, and the logarithm of any other.
        self.steps, self.other = {}, {}
        for state in final:
            total = sum(self.seen[state].values()) + 0.1 * ALPHABET
            self.other[state] = math.log(0.1 / total)
            self.steps[state] = {x: (math.log((n + 0.1) / total), self.next[state].get(x, 0)) for x, n in self.seen[state].items()}
        self.next, self.seen = [], []

    def log_likelihood(self, text: str, least: float = -math.inf) -> float:
        """Natural logarithm of the probability of ``text`` and its end, smoothed.

        Below ``least`` it is any value between the logarithm and ``least``: each symbol lowers it, so reading can stop there.
        """
        state, total = 0, 0.0
        for symbol in [*text, END]:
            step = self.steps[state].get(symbol)
            if step:
                total += step[0]
                state = step[1]
            else:
                total += self.other[state]
                state = 0
            if total < least:
                break
        return total


def sample_values(docs: DataFrame, per_kind: int) -> dict[str, list[str]]:
    """Up to ``per_kind`` distinct values of each kind of credential and of ordinary tokens: those with the smallest hash."""
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = defaultdict(set)  # (hash, value)
        highest = defaultdict(lambda: 1 << 32)  # hash that still has a place, by kind
        for batch in batches:
            for kind, value in values_in(batch):
                if len(value) <= LONGEST and (order := zlib.crc32(value.encode())) <= highest[kind]:
                    kept[kind].add((order, value))
                    if len(kept[kind]) >= 2 * per_kind:
                        kept[kind] = set(heapq.nsmallest(per_kind, kept[kind]))
                        highest[kind] = max(kept[kind])[0]
        yield pd.DataFrame([(kind, value) for kind, own in kept.items() for _, value in heapq.nsmallest(per_kind, own)],
                           columns=["kind", "value"])

    def values_in(batch: pd.DataFrame) -> Iterator[tuple[str, str]]:
        if "kind" in batch:
            yield from zip(batch.kind, batch.value)
            return
        for text in batch.text:
            found = fixed_matches(text)
            yield from ((x[0], x[3]) for x in found)
            for value in {x[2] for x in candidate_tokens(text, found)} if found else set(TOKEN.findall(text)):
                yield NUMBER if DIGIT.search(value) else WORD, value

    # Each task sends on at most per_kind values of a kind, and so does each of those that merge them.
    picked = docs.select(whole_text().alias("text")).mapInPandas(pick, "kind string, value string")
    values = defaultdict(list)
    for row in picked.repartition(8, "value").mapInPandas(pick, picked.schema).collect():
        values[row.kind].append(row.value)
    return {kind: heapq.nsmallest(per_kind, own, key=by_hash) for kind, own in values.items()}


def by_hash(value: str) -> tuple[int, str]:
    """Order that has nothing to do with what values look like."""
    return zlib.crc32(value.encode()), value


def learn_formats(values: dict[str, list[str]]) -> tuple[list[Automaton], list[Automaton]]:
    """One automaton for each kind of labelled credential, and those of the background."""
    formats = [Automaton(values[kind]) for kind in KINDS if kind in values]
    background = []
    for ordinary in (values[kind] for kind in (WORD, NUMBER) if kind in values):
        automaton = Automaton(ordinary)
        for _ in range(REFITS if formats else 0):
            rest = [x for x in ordinary if best_likelihood(formats, x) < automaton.log_likelihood(x) - SLACK * (len(x) + 1)]
            if not rest or len(rest) == len(ordinary):
                break
            ordinary, automaton = rest, Automaton(rest)
        background.append(automaton)
    return formats, background


def best_likelihood(automata: list[Automaton], value: str, least: float = -math.inf) -> float:
    """The highest likelihood (its logarithm) that any of ``automata`` gives to ``value``; inexact below ``least``."""
    return max(x.log_likelihood(value, least) for x in automata)


def scan(docs: DataFrame, per_kind: int = 1000, margin: float = 1.0) -> DataFrame:
    """Secrets of every document: doc_id, found, learnt.

    ``found`` holds the fixed matches, ``learnt`` the tokens that a learnt
    format explains better than the background by ``margin`` or more (natural
    logarithm of the likelihood ratio per character); each has kind, start,
    end (code points, end exclusive) and value. ``per_kind`` bounds the values
    that each automaton is inferred from. A null or empty text has neither. A
    repeated row gives its own row. Without labelled credentials nothing is
    learnt. Other columns of ``docs`` are ignored.
    """
    formats, background = learn_formats(sample_values(docs, per_kind))

    def explained(value: str) -> bool:
        lead = margin * (len(value) + 1)
        if not background:
            return best_likelihood(formats, value) - lead >= -len(value) * math.log(ALPHABET)
        for ordinary in background:
            likelihood = ordinary.log_likelihood(value)
            # Most tokens are words, which a format gives up after a few characters. The 1 is room for rounding.
            if likelihood > best_likelihood(formats, value, likelihood + lead - 1) - lead:
                return False
        return True

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {}

        def judged(value: str) -> bool:
            verdict = known.get(value)
            if verdict is None:
                verdict = explained(value)
                if len(value) <= LONGEST:
                    if len(known) >= CACHED:
                        known.clear()
                    known[value] = verdict
            return verdict

        for batch in batches:
            found = [fixed_matches(text) for text in batch.text]
            learnt = []
            for text, own in zip(batch.text, found):
                # Few texts hold such a token, so places are looked up only for those.
                hits = {x for x in set(TOKEN.findall(text)) if judged(x)} if formats else ()
                learnt.append([(LEARNT, *x) for x in candidate_tokens(text, own) if x[2] in hits] if hits else [])
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "found": found, "learnt": learnt})

    return docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text")).mapInPandas(
        find, f"doc_id bigint, found {SPANS}, learnt {SPANS}")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and spans of secrets, one row per document, without the secrets themselves."""
    def listed(spans, kinds):
        ordered = F.sort_array(F.transform(spans, lambda x: F.struct(
            x["start"].alias("start"),
            F.array_position(F.array(*[F.lit(k) for k in kinds]), x["kind"]).alias("rank"), x["end"].alias("end"),
            x["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return scan(docs).select(
        "doc_id", *[count(kind) for kind in KINDS], F.sha2(listed(F.col("found"), KINDS), 256).alias("base_sha256"),
        listed(F.concat("found", "learnt"), [*KINDS, LEARNT]).alias("spans"),
        F.size("learnt").cast("bigint").alias("n_learnt"))
