"""From raw documents to token ids: the corpus operators in sequence.

Quality rules drop poor documents, repeated lines are kept once, one document
of each group of near duplicates stays, the sources are mixed to their target
weights, and the mix is encoded. Each stage works on all that the one before
kept, through a Parquet table in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import line_dedup, mixing, near_dedup, piece_encoding, quality_rules
from shoplens.llm.corpus import read, stored
from shoplens.llm.queries import PIECE_MODEL, tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.good_documents(docs)


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that occur earlier in the corpus; n_chars follows the text."""
    return line_dedup.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(
        docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as the mix takes them, repeats included, in training order."""
    return mixing.in_training_order(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return piece_encoding.encode(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unique_lines),
    ("near-duplicate removal", unique_documents),
    ("source mix", mixed_sources),
    ("piece encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
