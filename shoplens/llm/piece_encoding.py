"""SentencePiece encoding and decoding, exact for merge-type (BPE) models.

A merge-type model joins the best-scored pair of adjacent pieces, over and
over. The same result can be found from left to right: take the longest piece
that matches (an Aho-Corasick automaton finds those of all positions in one
pass), and accept it if it is compatible with the piece before, that is, if
merging the two strings afresh gives back exactly these two pieces. Otherwise
try the next shorter match, and if none is left, go back one piece. Positions
from which the rest cannot be encoded are kept in a bitfield, so none is tried
twice.

No piece holds white space after other characters, so a text is encoded in
chunks of leading white space and one word, and frequent chunks are cached.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import whole_text

SPACE = "▁"  # stands for a space in pieces
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_CHUNKS, CACHED_PAIRS, LONGEST_CACHED = 400_000, 300_000, 64


class PieceEncoder:
    """Encodes and decodes with one model; ``model`` is the content of its file."""

    loaded: dict[str, "PieceEncoder"] = {}

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = [i for i in range(size)
                   if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)]
        self.bytes = {int(pieces[i][3:5], 16): i for i in special if self.library.is_byte(i)}
        self.ids = {piece: i for i, piece in enumerate(pieces) if i not in set(special)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces with white space after other characters")
        self.score = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.alphabet = {piece for piece in self.ids if len(piece) == 1}
        self.histories: dict[str, list[tuple[float, str, str]]] = {}
        # Pieces that merging can build, and for each the longest other that it begins with.
        usable = {piece for piece in self.ids if self.history(piece)}
        self.matcher = ahocorasick.Automaton()
        self.shorter: dict[str, str] = {}
        for piece in usable:
            self.matcher.add_word(piece, len(piece))
            self.shorter[piece] = next((piece[:end] for end in range(len(piece) - 1, 0, -1) if piece[:end] in usable), "")
        self.matcher.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, tuple[int, ...]] = {}

    @classmethod
    def of(cls, model: bytes) -> "PieceEncoder":
        """The encoder for a model; each Python worker builds it once."""
        key = hashlib.sha256(model).hexdigest()
        if key not in cls.loaded:
            cls.loaded[key] = cls(model)
        return cls.loaded[key]

    def best_pair(self, parts: list[str]) -> int | None:
        """Where the adjacent parts stand that merge next: the best-scored, the leftmost of equals."""
        best, at = -math.inf, None
        for i in range(len(parts) - 1):
            own = self.score.get(parts[i] + parts[i + 1], -math.inf)
            if own > best:
                best, at = own, i
        return at

    def history(self, piece: str) -> list[tuple[float, str, str]]:
        """How merging builds a piece: after each merge its score, the first and the last part."""
        known = self.histories.get(piece)
        if known is None:
            parts, known = list(piece), [(0.0, piece[0], piece[-1])]
            while (at := self.best_pair(parts)) is not None:
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                known.append((self.score[parts[at]], parts[0], parts[-1]))
            self.histories[piece] = known if parts == [piece] else []
        return self.histories[piece]

    def compatible(self, left: str, right: str) -> bool:
        """Does merging both strings together give exactly these two pieces?

        Their merges are replayed in order of score. The pieces fail if at
        some point the parts that meet between them would merge first.
        """
        key = (left, right)
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[key] = self.replay(self.history(left), self.history(right))
        return known

    def replay(self, left: list[tuple[float, str, str]], right: list[tuple[float, str, str]]) -> bool:
        i = j = 0
        while True:
            across = self.score.get(left[i][2] + right[j][1], -math.inf)
            own = left[i + 1][0] if i + 1 < len(left) else -math.inf
            other = right[j + 1][0] if j + 1 < len(right) else -math.inf
            if across > own and across >= other:
                return False
            if own == other == -math.inf:
                return True
            if own >= other:  # of equal scores the leftmost merges first
                i += 1
            else:
                j += 1

    def longest(self, chunk: str) -> list[str]:
        """The longest piece that matches at each position, from one pass of the automaton."""
        found = [""] * len(chunk)
        for end, length in self.matcher.iter(chunk):  # of one start, longer matches end later
            found[end + 1 - length] = chunk[end + 1 - length:end + 1]
        return found

    def split(self, chunk: str) -> list[str]:
        """The pieces of a chunk whose characters are all in the vocabulary."""
        taken: list[str] = []
        longest = self.longest(chunk)
        failed, at, before, piece = bytearray(len(chunk) + 1), 0, "", longest[0]
        pairs, shorter = self.pairs, self.shorter
        while True:
            while piece:
                if not failed[end := at + len(piece)]:
                    fits = pairs.get((before, piece)) if before else True
                    if fits is None:
                        fits = self.compatible(before, piece)
                    if fits:
                        break
                piece = shorter[piece]
            if piece:
                taken.append(piece)
                if end == len(chunk):
                    return taken
                at, before, piece = end, piece, longest[end]
            else:
                failed[at] = 1
                at -= len(before)
                piece = shorter[taken.pop()]
                before = taken[-1] if taken else ""

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        if self.alphabet.issuperset(chunk):
            return tuple([self.ids[piece] for piece in self.split(chunk)])
        out, known = [], ""
        for char in [*chunk, None]:
            if char is not None and char in self.alphabet:
                known += char
                continue
            if known:
                out += [self.ids[piece] for piece in self.split(known)]
                known = ""
            if char is not None:  # a character that the vocabulary lacks is spelt in bytes
                out += [self.bytes[x] for x in char.encode()] if self.bytes else [self.library.unk_id()]
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin or end ids."""
        out: list[int] = []
        for chunk in CHUNK.findall(self.library.normalize(text).replace(" ", SPACE)):
            ids = self.chunks.get(chunk)
            if ids is None:
                ids = self.encode_chunk(chunk)
                if len(chunk) <= LONGEST_CACHED:
                    if len(self.chunks) >= CACHED_CHUNKS:
                        self.chunks.clear()
                    self.chunks[chunk] = ids
            out += ids
        return out

    def forget(self) -> None:
        """Give back the memory of chunks and pairs seen; a Python worker may stay idle for long."""
        self.chunks.clear()
        self.pairs.clear()

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """One row per document: doc_id, ids (array), decoded (the text that the ids give back).

    ``model`` is the file of a merge-type SentencePiece model. A null text is
    empty and has no ids. Repeated rows each give a row; an empty table gives
    none; other columns are ignored.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder.of(shared.value)
        for batch in batches:
            ids = [encoder.encode(text) for text in batch.text]
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "ids": ids,
                                "decoded": [encoder.decode(x) for x in ids]})
        encoder.forget()

    return (docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
            .mapInPandas(run, "doc_id bigint, ids array<int>, decoded string"))


def encoding_report(docs: DataFrame, model: str) -> DataFrame:
    """Length and digests of every document's ids and decoded text."""
    return encode(docs, model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
