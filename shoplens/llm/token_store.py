"""Token ids of documents in a compressed, addressable table.

Every document is tokenized and its ids are serialized as little-endian
32-bit integers. One zstandard dictionary, trained on pieces of such arrays,
is shared by all documents, so each can be compressed on its own and still
well. A store is a folder with three Parquet tables:

- ``dictionary``: the dictionary and its hash;
- ``blocks``: runs of documents in ascending doc_id order. A row holds the
  doc_ids, their token counts, the compressed frames back to back, the offset
  of each frame, and the hash of the dictionary they need;
- ``index``: for each block its first and last doc_id and the number of ids
  in all blocks before it.

One document is read by finding its block in the index and decompressing only
its own frame. Tables are written by Spark, so any storage it reaches will do.
"""

from __future__ import annotations

import hashlib
import os
import struct
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import whole_text
from shoplens.session import run_folder

END_ID = 1
BLOCK_BYTES = 1 << 20  # frames in a block, unless one document alone has more
DICTIONARY_BYTES = 1 << 16
PIECE_IDS = 1024  # ids in a training piece
PIECES = 4000  # training pieces, those with the smallest hash
SAMPLED_DOCUMENTS = 1000  # documents that training pieces come from, those with the smallest hash
CACHED_WORDS = 250_000  # about 50 MB; the words before them are kept as well
MARKS = ".,;:!?"  # tokenizers of words split these from a letter or digit before them

BLOCKS = ("shard int, block int, dictionary string, doc_ids array<bigint>, counts array<bigint>, "
          "offsets array<bigint>, frames binary, n_tokens bigint")


class WordEncoder:
    """Serialized token ids of texts, with a bounded cache of words.

    For tokenizers that ignore case and white space and part letters from
    marks: no token then spans two words, so the ids of a text are those of its
    words in order.
    """

    loaded: dict[str, "WordEncoder"] = {}

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Words seen lately; when there are enough of them, they become the older ones, and those are dropped.
        self.cache: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> "WordEncoder":
        """The encoder for a tokenizer definition; each Python worker builds it once."""
        key = hashlib.sha256(definition.encode()).hexdigest()
        if key not in cls.loaded:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cls.loaded[key] = cls(definition)
        return cls.loaded[key]

    def encode(self, text: str) -> bytes:
        own = text.replace("\n", " ").split(" ")
        if new := {word for word in own if word not in self.cache}:
            known = {word: self.older[word] for word in new if word in self.older}
            self.cache.update(known)
            self.learn(new - known.keys())
        cache = self.cache
        ids = b"".join([cache[word] for word in own])
        if len(cache) > CACHED_WORDS:
            self.cache, self.older = {"": b""}, cache
        return ids

    def learn(self, new: set[str]) -> None:
        """Add words to the cache. Words that differ in case or in a mark at their end are encoded once."""
        parts = {}
        for word in new:
            bare = word.rstrip(MARKS)
            mark = word[len(bare):] if ends_in_letter(bare) else ""
            bare = word[:len(word) - len(mark)]
            # Special tokens such as <|endoftext|> are only found in their own case.
            parts[word] = (bare.lower() if bare.isascii() and "<|" not in bare else bare, mark)
        wanted = {part for pair in parts.values() for part in pair if part not in self.cache}
        self.cache.update({part: self.older[part] for part in wanted if part in self.older})
        missing = [part for part in wanted if part not in self.cache]
        for part, coded in zip(missing, self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)):
            self.cache[part] = pack_ids(coded.ids)
        for word, (bare, mark) in parts.items():
            self.cache[word] = self.cache[bare] + self.cache[mark]


def pack_ids(ids: list[int]) -> bytes:
    """The ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def ends_in_letter(word: str) -> bool:
    """Whether a letter or digit ends the word as the tokenizer sees it.

    Tokenizers lower and compose letters first. That leaves some letters, such
    as a dotted capital I, with a separate mark at their end, which joins the
    marks that follow.
    """
    return word[-1:].isalnum() if word.isascii() else unicodedata.normalize("NFC", word).lower()[-1:].isalnum()


def train_dictionary(docs: DataFrame, definition: str, end_id: int) -> bytes:
    """A dictionary from a bounded sample: at most PIECES pieces of PIECE_IDS ids."""
    import zstandard

    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLED_DOCUMENTS)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder.of(definition)
        for batch in batches:
            for text in batch.text:
                ids, step = encoder.encode(text) + end_id.to_bytes(4, "little"), 4 * PIECE_IDS
                yield pd.DataFrame({"piece": [ids[at:at + step] for at in range(0, len(ids), step)]})

    sample = (docs.join(F.broadcast(chosen), "doc_id").select(whole_text().alias("text"))
              .mapInPandas(pieces, "piece binary").orderBy(F.xxhash64("piece"), "piece").limit(PIECES))
    found = [bytes(row.piece) for row in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, found).as_bytes()
    except zstandard.ZstdError:  # too few pieces to train on: their own bytes serve as the dictionary
        return b"".join(found)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` and write them as a store to ``path``.

    ``tokenizer`` is the file of a tokenizer that ignores case and white space. ``end_id``
    is appended to each document. A null text is empty. Rows that repeat a
    doc_id are all written, ordered by text; null doc_ids come first. An empty
    table gives a store without blocks. Other columns are ignored.
    """
    import zstandard

    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    trained = train_dictionary(docs, definition, end_id)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, trained)], "hash string, dictionary binary").write.parquet(f"{path}/dictionary")
    shared_definition, shared_dictionary = (spark.sparkContext.broadcast(x) for x in (definition, trained))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder.of(shared_definition.value)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared_dictionary.value))
        shard, block, end = TaskContext.get().partitionId(), 0, end_id.to_bytes(4, "little")
        ids, counts, offsets, frames = [], [], [0], []

        def row() -> pd.DataFrame:
            return pd.DataFrame({"shard": [shard], "block": [block], "dictionary": [name], "doc_ids": [ids],
                                 "counts": [counts], "offsets": [offsets], "frames": [b"".join(frames)],
                                 "n_tokens": [sum(counts)]})

        for batch in batches:
            for doc_id, text in zip(batch.doc_id.astype("object"), batch.text):
                tokens = encoder.encode(text) + end
                frame = compressor.compress(tokens)
                if ids and offsets[-1] + len(frame) > BLOCK_BYTES:
                    yield row()
                    block, ids, counts, offsets, frames = block + 1, [], [], [0], []
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                counts.append(len(tokens) // 4)
                offsets.append(offsets[-1] + len(frame))
                frames.append(frame)
        if ids:
            yield row()

    (docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text")).repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInPandas(pack, BLOCKS).write.parquet(f"{path}/blocks"))
    write_index(spark, path)


def write_index(spark: SparkSession, path: str) -> None:
    """Number the ids before each block: within its shard, then over the shards (one row each)."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").select(
        "shard", "block", "n_tokens", F.array_min("doc_ids").alias("first_id"),
        F.array_max("doc_ids").alias("last_id"))
    shards = blocks.groupBy("shard").agg(F.min("first_id").alias("first"), F.sum("n_tokens").alias("tokens"))

    def before(column: str, window) -> F.Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    shards = shards.select("shard", before("tokens", Window.orderBy(F.col("first").asc_nulls_first(), "shard"))
                           .alias("shard_start"))
    (blocks.withColumn("start", before("n_tokens", Window.partitionBy("shard").orderBy("block")))
     .join(shards, "shard").select("shard", "block", "first_id", "last_id",
                                   (F.col("start") + F.col("shard_start")).cast("bigint").alias("start"))
     .write.parquet(f"{path}/index"))


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: doc_id, start, n_tokens, ids (binary).

    ``start`` counts the ids of all documents before. With ``doc_ids`` only
    their blocks are read, and in those only their own frames are
    decompressed.
    """
    import zstandard

    [dictionary] = spark.read.parquet(f"{path}/dictionary").collect()  # one row of DICTIONARY_BYTES at most
    shared = spark.sparkContext.broadcast((dictionary.hash, bytes(dictionary.dictionary)))
    wanted = None if doc_ids is None else frozenset(doc_ids)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, trained = shared.value
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained))
        for batch in batches:
            for block in batch.itertuples():
                if block.dictionary != name:
                    raise ValueError(f"block {block.shard}/{block.block} needs dictionary {block.dictionary}")
                start, out = block.start, []
                for i, (doc_id, count) in enumerate(zip(block.doc_ids, block.counts)):
                    doc_id = None if pd.isna(doc_id) else int(doc_id)
                    if wanted is None or doc_id in wanted:
                        ids = reader.decompress(block.frames[block.offsets[i]:block.offsets[i + 1]])
                        out.append((doc_id, start, count, ids))
                    start += count
                frame = pd.DataFrame(out, columns=["doc_id", "start", "n_tokens", "ids"])
                yield frame.astype({"doc_id": "Int64"})

    index = spark.read.schema("shard int, block int, first_id bigint, last_id bigint, start bigint").parquet(
        f"{path}/index")
    if doc_ids is not None:
        inside = F.exists(F.array(*[F.lit(x) for x in doc_ids]).cast("array<bigint>"),
                          lambda x: (x >= F.col("first_id")) & (x <= F.col("last_id")))
        index = index.where(inside)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    return (blocks.join(index.select("shard", "block", "start"), ["shard", "block"])
            .mapInPandas(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def store_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` as a store in the work folder, read it back, and describe every document in it."""
    path = run_folder(docs.sparkSession, "token-store")
    write_store(docs, path, tokenizer)

    return read_store(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
