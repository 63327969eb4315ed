"""Score documents with a stupid-backoff n-gram model (Brants et al., EMNLP 2007) by joining count tables.

For each order, documents are exploded into hashed n-grams, which are hash-partitioned and aggregated into a count
table. That table is joined to the exploded n-grams partition by partition, and the counts are shuffled back to
their documents, where the word scores are summed. The model is never broadcast or collected.

One row per n-gram would make each shuffle several times the size of the corpus. Instead, documents are grouped into
shards of a few megabytes, and each row lists the distinct n-grams of one shard in one hash partition. A very frequent
n-gram therefore costs one entry per shard rather than per occurrence. The lists get shorter as the corpus grows, but
processing is vectorised across lists, so the worst case is equivalent to a plain join with one row per n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import arrays
from strata.llm.arrays import (
    ALPHANUMERIC,
    list_array,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)
from strata.llm.execution import ship_library, store, store_with_row_ids

# Target maximum number of n-grams per hash partition.
PARTITION_NGRAMS = 1_000_000

_SHARD_SCHEMA = (
    "n_words long, doc_ids array<long>, lengths binary, vocabulary binary, words binary"
)
_SCORE_SCHEMA = "doc_id long, n_words long, n_unknown long, log10_score double"


def backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score every row of ``docs`` using the n-gram counts from all rows of ``training``.

    Without ``training``, scoring is leave-one-out over ``docs``. Each row's own counts are subtracted, since every
    text would otherwise match itself; duplicate rows still contribute to each other's counts.

    A word's score is the count of the longest known n-gram ending at that word, divided by the count of its context,
    times ``backoff`` for each longer n-gram that is unknown. An unknown word gets a pseudocount of ``backoff``.
    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.

    Returns the columns ``doc_id``, ``n_words``, ``n_unknown``, ``log10_score`` (summed over the words) and
    ``perplexity``. A text that is null or has no words gets a score of 0 and a null perplexity.
    """
    spark = docs.sparkSession
    ship_library(spark)
    leave_one_out = training is None
    shards = _encode_shards(docs)
    training_shards = shards if leave_one_out else _encode_shards(training)
    total_words = _word_count(training_shards)
    max_words = total_words if leave_one_out else max(total_words, _word_count(shards))
    # Use several partitions per task to reduce skew when partitions are hashed to tasks.
    num_partitions = max(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(max_words / PARTITION_NGRAMS),
    )

    def join_counts(n: int) -> DataFrame:
        ngrams = _partition_ngrams(shards, n, num_partitions)
        # Leave-one-out can prune singleton n-grams: they are unknown to the only row that looks them up.
        table = (
            _build_count_table(ngrams, 2)
            if leave_one_out
            else _build_count_table(
                _partition_ngrams(training_shards, n, num_partitions), 1
            )
        )
        cogrouped = ngrams.groupBy("partition").cogroup(table.groupBy("partition"))
        ngram_counts = cogrouped.applyInArrow(
            _lookup_counts, "shard long, partition long, counts array<long>"
        )
        return store(ngram_counts.withColumn("n", F.lit(n)))

    counts = reduce(DataFrame.unionByName, map(join_counts, range(order, 0, -1)))

    def score(shard: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        return _score_shard(
            _Shard(shard), ngram_counts, order, backoff, total_words, leave_one_out
        )

    scores = (
        shards.groupBy("shard")
        .cogroup(counts.groupBy("shard"))
        .applyInArrow(score, _SCORE_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _encode_shards(docs: DataFrame) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[text_slice]
            for batch in batches
            for text_slice in arrays.text_slices(batch["text"])
        ):
            words = arrays.words(rows["text"], ALPHANUMERIC)
            yield pa.record_batch(
                {
                    "n_words": [len(words.ids)],
                    "doc_ids": list_array(rows["doc_id"], np.array([0, len(rows)])),
                    "lengths": [_compress_int64(words.lengths)],
                    "vocabulary": [_compress_int64(words.hashes())],
                    "words": [_compress_int64(words.ids)],
                }
            )

    return store_with_row_ids(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            encode, _SHARD_SCHEMA
        ),
        "shard",
    )


def _word_count(shards: DataFrame) -> int:
    return shards.agg(F.sum("n_words")).first()[0] or 0


class _Shard:
    """The tokenised documents of one shard, decoded from its row."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.lengths, vocabulary, word_ids = (
            _decompress_int64(row[name][0].as_py())
            for name in ("lengths", "vocabulary", "words")
        )
        self.places = concat_ranges(0, self.lengths)
        self._hashes = vocabulary.view(np.uint64)[word_ids]

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word, excluding n-grams that cross document boundaries."""
        return arrays.window_hashes(self._hashes, n)[
            self.places[n - 1 :] >= n - 1
        ].view(np.int64)


def _partition_ngrams(shards: DataFrame, n: int, num_partitions: int) -> DataFrame:
    """Return the sorted distinct n-grams and their counts for each shard and hash partition."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            keys, counts = np.unique(_Shard(row).ngrams(n), return_counts=True)
            # Partitions are hash ranges, so the sorted keys are already grouped by partition.
            partition_ids = (keys >> 32) * num_partitions >> 32
            partition_starts = np.flatnonzero(run_starts(partition_ids))
            offsets = np.append(partition_starts, len(keys))
            yield pa.record_batch(
                {
                    "partition": partition_ids[partition_starts],
                    "shard": pa.repeat(row["shard"][0], len(partition_starts)),
                    "keys": list_array(keys, offsets),
                    "counts": list_array(counts.astype(np.int32), offsets),
                }
            )

    return shards.mapInArrow(
        explode, "partition long, shard long, keys array<long>, counts array<int>"
    )


def _build_count_table(ngrams: DataFrame, min_count: int) -> DataFrame:
    """Return each hash partition's sorted n-grams that occur at least ``min_count`` times, with their counts."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            _flatten_to_numpy(rows["keys"]), return_inverse=True
        )
        counts = np.bincount(key_indices, _flatten_to_numpy(rows["counts"])).astype(
            np.int64
        )
        is_frequent = counts >= min_count
        offsets = np.array([0, is_frequent.sum()])
        list_cols = {
            "keys": list_array(keys[is_frequent], offsets),
            "counts": list_array(counts[is_frequent], offsets),
        }
        return pa.table({"partition": rows["partition"][:1], **list_cols})

    return ngrams.groupBy("partition").applyInArrow(
        sum_counts, "partition long, keys array<long>, counts array<long>"
    )


def _lookup_counts(asked: pa.Table, table: pa.Table) -> pa.Table:
    """Left join keys to counts within a partition. Counts are returned in key order to avoid reshuffling the keys."""
    indices = pc.index_in(
        _flatten_to_numpy(asked["keys"]),
        value_set=pa.array(_flatten_to_numpy(table["keys"])),
    )
    counts = pa.array(_flatten_to_numpy(table["counts"])).take(indices).fill_null(0)
    offsets = lengths_to_offsets(pc.list_value_length(asked["keys"]).to_numpy())
    return asked.select(["shard", "partition"]).append_column(
        "counts", list_array(counts, offsets)
    )


def _score_shard(
    shard: _Shard,
    ngram_counts: pa.Table,
    order: int,
    backoff: float,
    total_words: int,
    leave_one_out: bool,
) -> pa.Table:
    ngram_counts = ngram_counts.sort_by("partition")
    doc_indices = parent_row_indices(shard.lengths)
    offsets = lengths_to_offsets(shard.lengths)

    def get_counts_by_end_position(n: int) -> np.ndarray:
        has_context = shard.places >= n - 1
        ngram_ids = np.unique(shard.ngrams(n), return_inverse=True)[1]
        corpus_counts = _flatten_to_numpy(
            ngram_counts["counts"].filter(ngram_counts["n"].to_numpy() == n)
        )[ngram_ids]
        if leave_one_out:
            _, pair_ids, own_counts = np.unique(
                doc_indices[has_context] << 32 | ngram_ids,
                return_inverse=True,
                return_counts=True,
            )
            corpus_counts = np.maximum(corpus_counts - own_counts[pair_ids], 0)
        counts = np.zeros(len(doc_indices))
        counts[has_context] = corpus_counts
        return counts

    counts = get_counts_by_end_position(1)
    is_unknown = counts == 0
    corpus_words = (
        total_words - shard.lengths[doc_indices] if leave_one_out else total_words
    )
    scores = np.where(is_unknown, backoff, counts) / np.maximum(corpus_words, 1)
    for n in range(2, order + 1):
        context_counts, counts = np.roll(counts, 1), get_counts_by_end_position(n)
        scores[shard.places >= n - 1] *= backoff
        np.divide(
            counts, np.maximum(context_counts, counts), out=scores, where=counts > 0
        )
    sums = {
        "n_unknown": row_sums(is_unknown, offsets),
        "log10_score": row_sums(np.log10(scores), offsets),
    }
    return pa.table({"doc_id": shard.doc_ids, "n_words": shard.lengths, **sums})


def _compress_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, grouping their bytes by significance (byte shuffle) so small values compress well."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_int64(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view("<i8")
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
