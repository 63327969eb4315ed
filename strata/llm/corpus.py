"""Corpus readers and document key helpers."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and, when known, ``lang``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from the corpus."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a non-null document key. Duplicate rows share a key; rows that only share a ``doc_id`` do not.

    Keys sort by ``doc_id``, nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def row_hash() -> Column:
    """Hash all columns for deterministic tie-breaking. Casting to string allows map columns to be hashed."""
    return F.xxhash64(F.struct("*").cast("string"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's key as ``doc``, with its columns nested in the ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("doc"), F.struct("*").alias("row"))


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per key in the ``doc`` column of ``keys``. Shuffles the texts once."""
    return (
        keyed_rows(docs)
        .dropDuplicates(["doc"])
        .join(keys, "doc", "left_semi")
        .select("row.*")
    )
