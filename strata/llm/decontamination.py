"""Benchmark contamination detection for training corpora, using suffix arrays.

The corpus is processed within its existing partitions, in shards of a few megabytes. Each shard gets a word-level
suffix array, which is binary-searched for every suffix of every benchmark item. Documents are never shuffled, and
words are compared by value, not by hash. Items are sent to the shards in size-bounded blocks, with one corpus
pass per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null or empty text has
no words. Items that share an ``item_id`` count as one, and a null ID is treated as the empty string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import arrays
from strata.llm.arrays import (
    ALPHANUMERIC,
    distinct_pairs,
    list_array,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    struct_array,
)
from strata.llm.execution import map_texts, ship_library, store
from strata.llm.suffix_array import SuffixArray
from strata.operators.running import running_totals

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

_OVERLAP_SCHEMA = (
    "n_words long, spans array<struct<start long, end long>>, item_ids array<string>"
)
_MATCH_SCHEMA = (
    "item_id string, item_start long, length long, doc_id long, doc_start long"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report the benchmark overlap for each row of ``docs``, including duplicate rows.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. Returns ``doc_id``,
    ``n_words``, ``hit_words`` (zero-based positions of the words covered by any matching window) and
    ``item_ids`` (sorted string IDs of the items with a matching window).
    """
    overlaps = _with_benchmark_overlaps(
        docs.select(F.struct("doc_id").alias("row"), "text"),
        "text",
        benchmark,
        window,
        block_bytes,
    )
    positions = F.transform(
        "spans", lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    return overlaps.select(
        "row.doc_id",
        "n_words",
        F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit_words"),
        F.sort_array(F.array_distinct("item_ids")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows of ``docs`` that contain a window of any benchmark item, preserving all columns."""
    overlaps = _with_benchmark_overlaps(
        docs.select(F.struct("*").alias("row")),
        "row.text",
        benchmark,
        window,
        block_bytes,
    )
    return overlaps.filter(F.size("spans") == 0).select("row.*")


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest exact match and one location for each item suffix whose first word is in the corpus.

    Returns ``item_id``, ``item_start``, ``length``, ``doc_id`` and ``doc_start``. Offsets and lengths are in words.
    """
    ship_library(docs.sparkSession)
    corpus = docs.select(F.col("doc_id").cast("long"), "text")
    best_matches = docs.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        candidates = corpus.mapInArrow(
            partial(_longest_matches_per_shard, items), _MATCH_SCHEMA
        ).unionByName(best_matches)
        longest = F.max(F.struct("length", "doc_id", "doc_start")).alias("best")
        best_matches = store(
            candidates.groupBy("item_id", "item_start")
            .agg(longest)
            .select("item_id", "item_start", "best.*")
        )
    return best_matches


class _BenchmarkBlock(NamedTuple):
    ids: pa.Array
    words: arrays.Segments


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield the benchmark as one or more blocks, each no larger than ``block_bytes`` plus one item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = (
        benchmark.filter(F.col("text").isNotNull()).select(item_id, "text").distinct()
    )
    item_bytes = F.octet_length("item_id") + F.octet_length("text") + 1
    totals = running_totals(items, [F.col("item_id"), F.col("text")], so_far=item_bytes)
    blocks = store(
        totals.select(
            "item_id",
            "text",
            F.floor((F.col("so_far") - item_bytes) / block_bytes).alias("block"),
        )
    )
    for block_id in sorted(blocks.agg(F.collect_set("block")).first()[0]) or [0]:
        block = blocks.filter(F.col("block") == block_id).toArrow()
        yield _BenchmarkBlock(
            block["item_id"].combine_chunks(),
            arrays.words(block["text"].combine_chunks(), ALPHANUMERIC),
        )


def _with_benchmark_overlaps(
    df: DataFrame, text_col: str, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Add ``n_words``, plus ``spans`` and ``item_ids`` accumulated across all benchmark blocks."""
    df = df.withColumns({"spans": F.array(), "item_ids": F.array()})
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        overlaps = map_texts(
            F.col(text_col), partial(_find_overlaps, items, window), _OVERLAP_SCHEMA
        )
        merged_cols = {
            name: F.concat(name, overlaps[name]) for name in ("spans", "item_ids")
        }
        df = (store(df) if block_idx else df).withColumns(
            {"n_words": overlaps["n_words"], **merged_cols}
        )
    return df


class _ShardMatchIndex:
    """Suffix array over a shard of documents, with the longest match for every benchmark item suffix."""

    def __init__(self, texts: pa.Array, items: _BenchmarkBlock):
        words = arrays.words(texts, ALPHANUMERIC)
        self.n_words = words.lengths
        # End each document with a unique sentinel token so matches cannot cross document boundaries.
        self.doc_starts = lengths_to_offsets(words.lengths + 1)
        self.index = SuffixArray(
            np.insert(
                words.ids,
                words.offsets[1:],
                len(words.distinct) + np.arange(len(texts)),
            )
        )

        token_ids = (
            pc.index_in(items.words.distinct, value_set=words.distinct)
            .fill_null(-1)
            .to_numpy()
        )
        self.query = np.insert(token_ids[items.words.ids], items.words.offsets[1:], -1)
        self.item = parent_row_indices(items.words.lengths)
        self.item_start = concat_ranges(0, items.words.lengths)
        self.suffixes = np.arange(len(self.item)) + self.item
        self.length, self.position = self.index.longest_matches(
            self.query, self.suffixes
        )

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, side="right") - 1


def _find_overlaps(items: _BenchmarkBlock, window: int, texts: pa.Array) -> pa.Array:
    shard = _ShardMatchIndex(texts, items)
    widths = np.minimum(items.words.lengths, window)[shard.item]
    is_match = shard.length >= widths
    first_ranks, hit_counts = shard.index.occurrences(
        shard.query, shard.suffixes[is_match], widths[is_match]
    )
    # Deduplicate windows so their occurrences are listed once, however many items contain the same window.
    _, unique_idx, window_ids = np.unique(
        first_ranks << 32 | widths[is_match], return_index=True, return_inverse=True
    )
    hit_starts = shard.index.order[
        concat_ranges(first_ranks[unique_idx], hit_counts[unique_idx])
    ]
    hit_windows = parent_row_indices(hit_counts[unique_idx])

    n_tokens = len(shard.index.order)
    coverage_deltas = np.bincount(hit_starts, minlength=n_tokens) - np.bincount(
        hit_starts + widths[is_match][unique_idx][hit_windows], minlength=n_tokens
    )
    span_starts, span_ends = (
        np.flatnonzero(np.diff(coverage_deltas.cumsum() > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    doc_offsets = shard.doc_starts[shard.doc_at(span_starts)]
    spans = list_array(
        struct_array(start=span_starts - doc_offsets, end=span_ends - doc_offsets),
        np.searchsorted(span_starts, shard.doc_starts),
    )

    matched_docs, matched_windows = distinct_pairs(
        shard.doc_at(hit_starts), hit_windows
    )
    source_windows, source_items = distinct_pairs(window_ids, shard.item[is_match])
    items_per_window = np.bincount(source_windows)
    matched_items = source_items[
        concat_ranges(
            lengths_to_offsets(items_per_window)[matched_windows],
            items_per_window[matched_windows],
        )
    ]
    doc_idx, item_idx = distinct_pairs(
        np.repeat(matched_docs, items_per_window[matched_windows]), matched_items
    )
    item_ids = list_array(
        items.ids.take(item_idx), np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    )
    return struct_array(n_words=shard.n_words, spans=spans, item_ids=item_ids)


def _longest_matches_per_shard(
    items: _BenchmarkBlock, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the matches in each shard that are longer than this task's previous best for the same suffix."""
    best_lengths = np.zeros(len(items.words.ids), int)
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.text_slices(batch["text"])
    ):
        shard = _ShardMatchIndex(rows["text"], items)
        is_longer = shard.length > best_lengths
        best_lengths[is_longer] = shard.length[is_longer]
        doc_idx = shard.doc_at(shard.position[is_longer])
        yield pa.record_batch(
            {
                "item_id": items.ids.take(shard.item[is_longer]),
                "item_start": shard.item_start[is_longer],
                "length": shard.length[is_longer],
                "doc_id": rows["doc_id"].take(doc_idx),
                "doc_start": shard.position[is_longer] - shard.doc_starts[doc_idx],
            }
        )
