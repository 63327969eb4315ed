"""Language identification using subword unigram models, marginalised over all segmentations.

Each language has its own piece probabilities over one fixed, public vocabulary. The probability of a text is
summed over all of its segmentations, so no tokenizer's choice of boundaries biases the result towards a language.
See Kudo, "Subword Regularization" (ACL 2018) for the model and its training by expectation maximisation (EM).

The sum factorises at boundaries that no piece can span. Texts are split into words at those boundaries, and each
task runs the forward algorithm once per distinct word. Words without letters are not scored: markup or repeated
punctuation that happened to appear in one language's sample would otherwise outweigh the surrounding prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.arrays import (
    WordCache,
    Segments,
    objects,
    parent_row_indices,
    row_sums,
    segment,
    struct_array,
    text_slices,
)
from strata.llm.execution import map_texts, ship_library, store, worker_model
from strata.llm.lattice import PieceTrie, split_long_words
from strata.llm.pieces import forced_token_boundaries, piece_scores, with_leading_space

UNDETERMINED = "und"

# Weight for interpolating each language's probabilities with the mean over all languages. This limits the
# influence of a name or quotation that happened to appear in only one language's sample.
_SHARED_MIXTURE_WEIGHT = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A serialized SentencePiece model and the log probability of each piece (row) in each language (column)."""

    vocabulary: bytes
    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct with the most likely ``lang`` for the whole text and its posterior probability, ``score``.

        Uses a uniform prior and breaks ties alphabetically. Returns ``und`` with score 0 if the text is null or
        has no letters, or if the model has no languages.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        prediction = map_texts(
            F.make_valid_utf8(text), self._classify, "lang string, score double"
        )
        return F.when(_has_letter(text), prediction).otherwise(undetermined)

    def _classify(self, texts: pa.Array) -> pa.Array:
        words = _words(self.vocabulary, texts)
        word_scores = (
            self._word_scores(words.distinct)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.languages))
        )
        text_scores = np.column_stack(
            [
                row_sums(column[words.ids], words.offsets)
                for column in word_scores.T.copy()
            ]
        )
        posterior = np.exp(
            text_scores.max(axis=1) - np.logaddexp.reduce(text_scores, axis=1)
        )
        return struct_array(
            lang=pa.array(self.languages).take(text_scores.argmax(axis=1)),
            score=posterior,
        )

    @cached_property
    def _word_scores(self) -> WordCache:
        return WordCache(
            partial(_score_words, _compile(self.vocabulary)[0], self.log_probabilities)
        )


def train_language_model(
    labelled_docs: DataFrame,
    vocabulary_path: str,
    texts_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to the ``text`` and ``lang`` columns of ``labelled_docs``.

    Samples at most ``texts_per_language`` distinct, untruncated texts per language, selected by text hash.
    Rows with no label or no letters are ignored. ``vocabulary_path`` is the path to a SentencePiece model.
    """
    ship_library(labelled_docs.sparkSession)
    vocabulary = Path(vocabulary_path).read_bytes()
    valid_docs = labelled_docs.select(F.col("lang").cast("string"), "text").filter(
        F.isnotnull("lang") & _has_letter("text")
    )
    # Downsample to about twice the sample size before shuffling. Keep at least one text, even if all are duplicates.
    fraction = F.greatest(
        2 * texts_per_language / F.count("*"), F.min(_sampling_hash())
    )
    fractions = dict(sorted(valid_docs.groupBy("lang").agg(fraction).collect()))
    shape = (len(_compile(vocabulary)[0].pieces), len(fractions))
    model = LanguageModel(
        vocabulary, tuple(fractions), np.full(shape, -np.log(shape[0]))
    )
    if not fractions:
        return model

    sample = _sample_per_language(valid_docs, fractions, texts_per_language)
    partial_counts = sample.mapInArrow(
        partial(_count_words, vocabulary), "language long, word binary, count long"
    )
    n_partitions = labelled_docs.sparkSession.sparkContext.defaultParallelism
    word_counts = store(
        partial_counts.repartition(n_partitions, "word")
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count"))
    )
    for _ in range(iterations):
        expected_counts = word_counts.mapInArrow(
            partial(_expected_counts, model), "cell long, count double"
        )
        # Collects at most one row per (piece, language) to the driver.
        totals = (
            expected_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(shape)
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        model = replace(model, log_probabilities=_smoothed_log_probabilities(counts))
    return model


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: all model languages) with at least ``min_score``.

    Rows with null text or no letters are always dropped. A model with no languages keeps all other rows.
    """
    if not model.languages:
        return docs.filter(_has_letter("text"))
    prediction = model.predict(F.col("text"))
    is_target_language = prediction["lang"].isin(
        list(model.languages) if languages is None else languages
    )
    return docs.filter(is_target_language & (prediction["score"] >= min_score))


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def _sampling_hash() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53


def _sample_per_language(
    docs: DataFrame, fractions: dict[str, float], limit: int
) -> DataFrame:
    """Downsample each language by its fraction, then keep up to ``limit`` distinct texts with the lowest hashes."""
    language_idx = F.array_position(F.lit(list(fractions)), F.col("lang")) - 1
    sampled_docs = docs.filter(
        _sampling_hash()
        <= F.get(F.lit(list(fractions.values())), language_idx.cast("int"))
    )
    texts = sampled_docs.select(
        language_idx.alias("language"), F.make_valid_utf8("text").alias("text")
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("language").orderBy(_sampling_hash()))
    return texts.withColumn("place", rank).filter(F.col("place") <= limit).drop("place")


@worker_model
def _compile(vocabulary: bytes) -> tuple[PieceTrie, np.ndarray]:
    pieces = [piece for piece in piece_scores(vocabulary) if piece == piece.lower()]
    return PieceTrie([piece.encode() for piece in pieces]), forced_token_boundaries(
        pieces
    )


def _words(vocabulary: bytes, texts: pa.Array) -> Segments:
    normalized = with_leading_space(
        pc.replace_substring(pc.utf8_lower(texts), "\n", " ")
    )
    return segment(normalized, cuts=_compile(vocabulary)[1])


def _score_words(
    trie: PieceTrie, log_probabilities: np.ndarray, words: pa.Array
) -> pa.Array:
    scores = np.zeros((len(words), log_probabilities.shape[1]))
    has_letter = objects(
        pc.match_substring_regex(words.cast(pa.large_string()), r"\pL")
    )
    scores[has_letter] = trie.log_totals(words.filter(has_letter), log_probabilities)
    return pa.FixedSizeListArray.from_arrays(scores.ravel(), scores.shape[1])


def _count_words(
    vocabulary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        words = _words(vocabulary, rows["text"])
        language_idx = rows["language"].to_numpy()[parent_row_indices(words.lengths)]
        packed_keys, counts = np.unique(
            language_idx << 32 | words.ids, return_counts=True
        )
        word_bytes = words.distinct.take(packed_keys & 0xFFFFFFFF).cast(pa.binary())
        yield pa.record_batch(
            {"language": packed_keys >> 32, "word": word_bytes, "count": counts}
        )


def _expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute expected counts per (piece, language) cell over all segmentations of the words (the E-step).

    Words many kilobytes long are split into chunks, so pieces that span a chunk boundary are not counted.
    """
    expected_counts = np.zeros(model.log_probabilities.size)
    for batch in batches:
        word_chunks, word_idx = split_long_words(batch["word"])
        language_idx = batch["language"].to_numpy()[word_idx]
        word_counts = batch["count"].to_numpy()[word_idx]
        for chunk_idx, lattice in _compile(model.vocabulary)[0].lattices(word_chunks):
            cells = (
                lattice.piece * len(model.languages)
                + language_idx[chunk_idx][lattice.word]
            )
            edge_counts = (
                lattice.edge_shares(model.log_probabilities.ravel()[cells])
                * word_counts[chunk_idx][lattice.word]
            )
            expected_counts += np.bincount(cells, edge_counts, len(expected_counts))
    yield pa.record_batch(
        {
            "cell": np.flatnonzero(expected_counts),
            "count": expected_counts[expected_counts != 0],
        }
    )


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return log probabilities with Witten-Bell (1991) smoothing, which reserves probability mass for unseen pieces."""
    n_tokens = counts.sum(axis=0)
    n_types = np.minimum(counts, 1).sum(axis=0)
    frequencies = counts / n_tokens
    interpolated = (
        1 - _SHARED_MIXTURE_WEIGHT
    ) * frequencies + _SHARED_MIXTURE_WEIGHT * frequencies.mean(axis=1, keepdims=True)
    return np.log(
        (n_tokens * interpolated + n_types / len(counts)) / (n_tokens + n_types)
    )
