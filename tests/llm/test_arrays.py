"""Test the array helpers against pure Python equivalents."""

from __future__ import annotations

import re
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import arrays


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB1é漢 \n.", max_size=12), max_size=6))
def test_tokenization_matches_regex(texts):
    tokenized = arrays.words(
        pa.array(["cut off", *texts], pa.string())[1:], arrays.ALPHANUMERIC
    )
    tokens = tokenized.distinct.take(tokenized.ids).to_pylist()
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    assert [tokens[start:end] for start, end in pairwise(tokenized.offsets)] == expected


def test_slices_cover_all_texts_without_splitting_any(monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 4)
    texts = ["ab", None, "cd", "a long one", "", "e"]
    batches = [texts[text_slice] for text_slice in arrays.text_slices(pa.array(texts))]
    assert batches == [["ab", None, "cd"], ["a long one"], ["", "e"]]


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.binary_length(words)

    cache = arrays.WordCache(compute_lengths, capacity=100)
    for words in ([b"a", b"bb"], [b"ccc", b"a"], [b"d" * 100, b"bb"], [b"a"]):
        assert cache(pa.array(words, pa.large_binary())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == [b"a", b"bb", b"ccc", b"d" * 100, b"a"]
