"""The corpus operators applied to the tables in a folder, with the parameters used in production.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``labels.parquet``. Tokenizer files are read from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import (exact_dedup, line_dedup, mixing, near_dedup, page_text, piece_encoding, quality_ranking,
                          quality_rules, secret_scan, token_store, toxicity)
from shoplens.llm.corpus import read

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secret_scan.secret_report(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality_rules.judge(read(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return token_store.store_report(read(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    return exact_dedup.find_copies(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mix_report(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    return near_dedup.near_duplicates(read(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    return piece_encoding.encoding_report(read(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    return quality_ranking.quality_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_dedup.without_repeated_lines(read(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    return page_text.page_report(read(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.toxicity_report(read(spark, folder, "documents"), read(spark, folder, "labels"))
