"""Exact text deduplication with content-defined chunking, using only DataFrame functions.

Each text is split at content-defined boundaries. Chunks are deduplicated by their bytes, which verifies that each
chunk ID maps to exactly one chunk. A text's recipe is its ordered list of chunk IDs, so two texts are identical if
and only if their recipes match. A chunk is shuffled once per task that contains it, and later stages only shuffle
recipes, which are about 1% of the size. Whole documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.corpus import document_key, filter_documents_by_key, text_or_empty
from strata.llm.execution import bind, store
from strata.operators.joins import lookup_join

SENTENCES_PER_CHUNK = 16

# A sentence ends at a period or newline, or after 512 characters.
_SENTENCE = r"[^.\n]{0,511}(?s:.)"


def content_chunks(
    text: Column, sentences_per_chunk: int = SENTENCES_PER_CHUNK
) -> Column:
    """Split text into content-defined chunks. Empty text produces no chunks.

    A chunk starts at each sentence whose hash is divisible by ``sentences_per_chunk``, so an edit does not affect
    the surrounding chunks. Chunks longer than ``16 * sentences_per_chunk`` sentences are split further.
    """
    max_sentences = 16 * sentences_per_chunk

    def build_chunks(sentences: Column) -> Column:
        def mark_boundary(sentence: Column, idx: Column) -> Column:
            return F.when(
                (idx == 0) | (F.hash(sentence) % sentences_per_chunk == 0), idx
            )

        def concat_sentences(start: Column, end: Column) -> Column:
            # Avoid ``slice``, which would copy the entire sentence array for each chunk.
            return F.array_join(
                F.transform(F.sequence(start, end - 1), lambda idx: sentences[idx]), ""
            )

        def split_range(start: Column, end: Column) -> Column:
            end = F.coalesce(end, F.size(sentences))
            offsets = F.sequence(start, end - 1, F.lit(max_sentences))
            return F.transform(
                offsets,
                lambda offset: concat_sentences(
                    offset, F.least(end, offset + max_sentences)
                ),
            )

        boundaries = F.array_compact(F.transform(sentences, mark_boundary))
        return bind(
            boundaries,
            lambda starts: F.flatten(
                F.zip_with(starts, F.slice(starts, 2, F.size(starts)), split_range)
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(_SENTENCE), 0), build_chunks)


def find_exact_duplicates(
    docs: DataFrame, measures: Mapping[str, Column] | None = None, digest_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``n_bytes`` and any ``measures`` for each input row.

    Rows are grouped by text, treating null as empty, and ``keep_id`` is the group's largest ``doc_id``. All copies
    of the retained row are marked as kept. A row with a null ID is retained only if every ID in its group is null.
    Chunk digest collisions are resolved, so ``digest_bits`` never affects the result.
    """
    marked_docs = _mark_duplicates(docs, measures or {}, digest_bits)
    return marked_docs.select(
        "doc.doc_id", "keep_id", "group_size", "kept", "measures.*"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the largest ``doc_id`` and preserving all columns."""
    return filter_documents_by_key(docs, _mark_duplicates(docs, {}, 64).filter("kept"))


def _mark_duplicates(
    docs: DataFrame, measures: Mapping[str, Column], digest_bits: int
) -> DataFrame:
    recipes = store(_build_chunk_recipes(docs, measures, digest_bits))
    groups = recipes.groupBy("recipe").agg(
        F.max("doc.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup_join(recipes, groups, "recipe").withColumn(
        "kept", F.col("doc.doc_id").eqNullSafe(F.col("keep_id"))
    )


def _build_chunk_recipes(
    docs: DataFrame, measures: Mapping[str, Column], digest_bits: int
) -> DataFrame:
    """Build each row's ``recipe``. A chunk ID is its digest, plus a ``variant`` number when digests collide."""

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - digest_bits)

    chunks = content_chunks(text_or_empty())
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    occurrences = keyed_docs.select("doc", F.posexplode(chunks).alias("at", "chunk"))
    chunk_digests = (
        occurrences.select("chunk")
        .distinct()
        .select(hash_chunk(F.col("chunk")).alias("digest"))
    )
    colliding_digests = store(
        chunk_digests.groupBy("digest").count().filter(F.col("count") > 1)
    )

    measure_cols = (measure.alias(name) for name, measure in measures.items())
    measures_struct = F.struct(
        F.octet_length(text_or_empty()).alias("n_bytes"), *measure_cols
    )
    doc_digests = docs.select(
        document_key(), measures_struct, F.transform(chunks, hash_chunk)
    ).toDF("doc", "measures", "digests")
    if colliding_digests.isEmpty():
        return doc_digests.withColumnRenamed("digests", "recipe")

    colliding_chunks = store(
        lookup_join(
            occurrences.withColumn("digest", hash_chunk(F.col("chunk"))),
            colliding_digests,
            "digest",
            "left_semi",
        )
    )
    variant = (
        F.row_number()
        .over(Window.partitionBy("digest").orderBy("chunk"))
        .alias("variant")
    )
    resolved_chunks = lookup_join(
        colliding_chunks,
        colliding_chunks.select("digest", "chunk").distinct().select("chunk", variant),
        "chunk",
    )
    variants = resolved_chunks.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("at", "variant"))).alias("variants")
    )
    return lookup_join(doc_digests, variants, "doc").select(
        "doc", "measures", F.struct("digests", "variants").alias("recipe")
    )
