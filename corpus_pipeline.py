"""From raw documents to packed training sequences.

Each stage reads the table its predecessor wrote.  All stages but the last return
the columns of ``documents``; the last returns the pieces of packed sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeflow.llm.common import read_table, stored
from spokeflow.llm.decontamination import remove_leaks
from spokeflow.llm.near_duplicates import remove_near_duplicates
from spokeflow.llm.packing import TOKENIZER_FILE, pack
from spokeflow.llm.quality_classifier import good_documents
from spokeflow.llm.secrets import redact_secrets

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects."""
    return good_documents(docs, read_table(spark, sf_dir, "labels")).select(COLUMNS)


def keep_representatives(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return remove_near_duplicates(docs).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets; every document stays, and ``n_chars`` keeps the source's length."""
    return redact_secrets(docs).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces, with token ids, in sequences.

    Executors still hold memory from the stages before, so workers remember fewer words.
    """
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), keep_ids=True, cached_words=100_000)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_representatives),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
