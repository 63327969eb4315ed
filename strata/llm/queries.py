"""Per-document reports that apply each corpus operator to the full ``documents`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.backoff import backoff_scores
from strata.llm.corpus import (
    read_benchmark,
    read_documents,
    tokenizer_file,
    text_or_empty,
)
from strata.llm.decontamination import find_contamination
from strata.llm.exact_dedup import find_exact_duplicates
from strata.llm.language import LanguageModel, train_language_model
from strata.llm.line_dedup import delete_common_blocks
from strata.llm.near_dedup import near_duplicates
from strata.llm.packing import SEQUENCE_LENGTH, pack_pieces, token_pieces
from strata.llm.secret_scan import PATTERN_KINDS, find_secrets
from strata.llm.sharding import assign_shards
from strata.llm.token_counts import count_tokens

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SHARDS = 8


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    prediction = fit_languages(docs).predict(F.col("text"))
    return docs.select(
        "doc_id",
        _is_held_out(),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items they match."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out Stupid Backoff trigram model."""
    return backoff_scores(read_documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_secrets(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing blocks of lines that appear in earlier documents."""
    return delete_common_blocks(read_documents(spark, data_dir)).select(
        "row.doc_id", "n_lines", "n_deleted", "text"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight shards of equal row count, with per-document sizes and checksums for validation."""
    manifest = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(manifest, SHARDS).select(
        "row.*",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the one with the largest id as kept."""
    duplicates = find_exact_duplicates(
        read_documents(spark, data_dir), {"text_sha256": F.sha2(text_or_empty(), 256)}
    )
    return duplicates.drop("n_bytes")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's SentencePiece tokens and flag documents that exceed the sequence length."""
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_file(PIECE_MODEL))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's sequence and offset."""
    return packing_plan(read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 75% Jaccard similarity of five-word shingles, marking the smallest id as kept."""
    return near_duplicates(read_documents(spark, data_dir))


REPORTS = (
    document_languages,
    benchmark_contamination,
    document_perplexities,
    document_secrets,
    deduplicated_lines,
    document_shards,
    exact_copies,
    document_token_counts,
    packed_documents,
    near_copies,
)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents outside the holdout set."""
    return train_language_model(
        docs.filter(~_is_held_out()), tokenizer_file(PIECE_MODEL)
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = token_pieces(docs, tokenizer_file(WORD_TOKENIZER), END_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _is_held_out() -> Column:
    """Return whether a document is in the holdout set. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
