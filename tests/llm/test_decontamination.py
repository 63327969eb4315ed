"""Tests of benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from strata.llm.queries import benchmark_contamination
from strata.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    make_corpus,
    sort_rows,
    generate_text,
    collect_texts,
    words,
)
from tests.support import assert_same_rows, get_sample_data_dir

RNG = random.Random(1)
QUESTION = "Which of the following twelve words comes last in this made-up question?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, QUESTION.upper()),
    (3, "comes twice"),
    (3, "été"),
    (None, "without an id"),
    (4, "on and " * 40),
    (5, None),
    (6, "?!"),
    *((20 + i, generate_text(RNG, 25, 2)) for i in range(4)),
]
DOCS = [
    *EDGE_CASE_ROWS,
    (1, f"Before: {QUESTION.replace(' ', ' ,  ')} After. {QUESTION}"),
    (2, "which of the following twelve words comes last in"),
    (3, "this made up question"),
    (4, "ÉTÉ and été"),
    *((20 + i, generate_text(RNG, 40, 2)) for i in range(30)),
]


def compute_expected_overlap(text):
    doc_words = words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if words(item_text)
    ):
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                item_ids.add("" if item_id is None else str(item_id))
    return len(doc_words), sorted(matched_positions), sorted(item_ids)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(-1, 2), max_size=12)
)
def test_suffix_array_finds_longest_matches_and_all_occurrences(tokens, query):
    tokens, query = [*tokens, 3], [*query, -1]
    index = SuffixArray(np.array(tokens))
    starts = np.arange(len(query))
    assert index.order.tolist() == sorted(range(len(tokens)), key=lambda i: tokens[i:])
    lengths, positions = index.longest_matches(np.array(query), starts)
    for start, first, count in zip(
        starts, *index.occurrences(np.array(query), starts, lengths)
    ):
        prefix_lengths = [
            len(commonprefix([query[start:], tokens[i:]])) for i in range(len(tokens))
        ]
        assert lengths[start] == prefix_lengths[positions[start]] == max(prefix_lengths)
        assert sorted(index.order[first : first + count]) == [
            i for i, n in enumerate(prefix_lengths) if n == max(prefix_lengths)
        ]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 400])
def test_finds_all_benchmark_ngram_occurrences(spark, block_bytes):
    result_df = find_contamination(
        make_corpus(spark, DOCS),
        benchmark(spark, BENCHMARK_ITEMS),
        block_bytes=block_bytes,
    )
    assert_same_rows(
        result_df, [(doc_id, *compute_expected_overlap(text)) for doc_id, text in DOCS]
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [row for row in DOCS if not compute_expected_overlap(row[1])[1]]
    assert collect_texts(
        drop_contaminated(make_corpus(spark, DOCS), benchmark(spark, BENCHMARK_ITEMS))
    ) == sort_rows(clean_rows)


def test_finds_longest_match_per_suffix_across_shards(spark):
    docs = dict(DOCS[-30:])
    items = dict(BENCHMARK_ITEMS[-4:])
    matches = longest_matches(
        make_corpus(spark, DOCS[-30:]),
        benchmark(spark, BENCHMARK_ITEMS[-4:]),
        block_bytes=150,
    ).collect()
    assert len(matches) == 100
    for match in matches:
        suffix = words(items[int(match.item_id)])[match.item_start :]
        assert (
            words(docs[match.doc_id])[match.doc_start :][: match.length]
            == suffix[: match.length]
        )
        doc_suffixes = (words(text)[i:] for text in docs.values() for i in range(40))
        assert match.length == max(
            len(commonprefix([suffix, doc_suffix])) for doc_suffix in doc_suffixes
        )


def test_empty_tables(spark):
    assert_same_rows(
        find_contamination(
            make_corpus(spark, [(1, "two words")]), benchmark(spark, [])
        ),
        [(1, 2, [], [])],
    )
    assert_same_rows(
        find_contamination(make_corpus(spark, []), benchmark(spark, BENCHMARK_ITEMS)),
        [],
    )


def test_report_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.001")
    expected = run_reference_sql("benchmark_contamination", data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, data_dir), expected)
