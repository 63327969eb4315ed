"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a session, the output of the previous stage, and the data directory. All stages except the last
preserve their input columns, regardless of column names. Every stage processes full texts and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus import read_benchmark, read_documents
from strata.llm.decontamination import drop_contaminated
from strata.llm.execution import store
from strata.llm.language import filter_by_language
from strata.llm.line_dedup import drop_repeated_lines
from strata.llm.near_dedup import drop_near_duplicates
from strata.llm.queries import fit_languages, packing_plan
from strata.sources.scratch import IterationState


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not clearly match a labelled language.

    Rows without a ``lang`` are excluded from training but still classified. Duplicate rows get the same result.
    """
    return filter_by_language(docs, fit_languages(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines found in earlier documents, drop documents left blank, and update ``n_chars``.

    Null and empty texts are kept, null ids sort last, and duplicate rows are not deduplicated against each other.
    """
    deduplicated = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, and one copy of each duplicate row.

    Null texts and texts without words are not clustered and are kept. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, null and empty items match nothing, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and an offset within it.

    A null or empty text contributes only its end token. Duplicate rows are each packed.
    """
    return packing_plan(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each stage's output is written as Parquet and read by the next."""
    docs = read_documents(spark, sf_dir)
    state = IterationState()
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), state.advance)
    return docs
