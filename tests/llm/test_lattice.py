"""Tests of chunked processing for words too long for a single lattice."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.lattice import WORD_CHUNK_BYTES, PieceTrie, split_long_words

TRIE = PieceTrie(
    [b"ab", b"ba", b"aab", b"ababa", *(b"a" * length for length in range(2, 6))]
)
LOG_PROBABILITIES = np.log(
    np.random.default_rng(1).dirichlet(np.ones(len(TRIE.pieces)), 3).T
)


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=40), max_size=4), st.integers(1, 12)
)
def test_log_totals_are_independent_of_chunk_size(texts, chunk_bytes):
    words = pa.array([text.encode() for text in texts], pa.large_binary())
    unchunked_totals = TRIE.log_totals(words, LOG_PROBABILITIES)
    assert TRIE.log_totals(words, LOG_PROBABILITIES, chunk_bytes) == pytest.approx(
        unchunked_totals
    )


def test_peak_memory_does_not_scale_with_word_length():
    def measure_peak_memory(length):
        tracemalloc.start()
        try:
            TRIE.log_totals(pa.array([b"a" * length]), LOG_PROBABILITIES)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(6 * WORD_CHUNK_BYTES) < 1.5 * measure_peak_memory(
        2 * WORD_CHUNK_BYTES
    )


def test_split_long_words_preserves_all_bytes():
    chunks, word_indices = split_long_words(
        pa.array([b"ab", b"c" * (2 * WORD_CHUNK_BYTES + 1), b"d" * WORD_CHUNK_BYTES])
    )
    assert chunks.to_pylist() == [
        b"ab",
        b"c" * WORD_CHUNK_BYTES,
        b"c" * WORD_CHUNK_BYTES,
        b"c",
        b"d" * WORD_CHUNK_BYTES,
    ]
    assert word_indices.tolist() == [0, 1, 1, 1, 2]
