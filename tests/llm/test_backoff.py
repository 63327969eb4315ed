"""Test Stupid Backoff scores against a recursive reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from strata.llm.backoff import backoff_scores
from strata.llm.queries import document_perplexities
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    load_sample_rows,
    words,
)
from tests.support import assert_same_rows, get_sample_data_dir


def count(texts, order):
    """Count the n-grams in ``texts`` up to length ``order``. The empty n-gram is counted once per word."""
    return Counter(
        tuple(tokens[start : start + n])
        for tokens in map(words, texts)
        for n in range(order + 1)
        for start in range(len(tokens) - max(n, 1) + 1)
    )


def compute_reference_score(text, counts, held_out_counts, order):
    def get_count(ngram):
        return counts[ngram] - held_out_counts[ngram]

    def score(ngram):
        if len(ngram) == 1:
            return (get_count(ngram) or 0.4) / max(get_count(()), 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score(ngram[1:])
        )

    tokens = words(text)
    log10_score = math.fsum(
        math.log10(score(tuple(tokens[max(end - order, 0) : end])))
        for end in range(1, len(tokens) + 1)
    )
    return (
        len(tokens),
        sum(not get_count((word,)) for word in tokens),
        log10_score,
        10 ** (-log10_score / len(tokens)) if tokens else None,
    )


def compute_leave_one_out_scores(rows, order):
    counts = count([text for _, text in rows], order)
    return [
        (doc_id, *compute_reference_score(text, counts, count([text], order), order))
        for doc_id, text in rows
    ]


def test_score_matches_manual_calculation(spark):
    training_docs = make_corpus(spark, [(1, "a b c"), (2, "A b, d"), (3, None)])
    (row,) = backoff_scores(
        make_corpus(spark, [(7, "a b c a z")]), training_docs
    ).collect()
    # "a" is 2 of 6 words, "b" always follows it, "c" follows "a b" half the time, and the last two words back off twice.
    assert row[:3] == (7, 5, 1)
    assert 10**row.log10_score == pytest.approx(
        2 / 6 * 1 * 1 / 2 * (0.16 * 2 / 6) * (0.16 * 0.4 / 6)
    )


def test_edge_case_scores_match_leave_one_out_reference(spark):
    rng = random.Random(1)
    rows = [*EDGE_CASE_ROWS, *((i, generate_text(rng, i, 6)) for i in range(40))]
    assert_same_rows(
        backoff_scores(make_corpus(spark, rows), order=4),
        compute_leave_one_out_scores(rows, 4),
    )


def test_sample_perplexities_match_trigram_reference(spark):
    assert_same_rows(
        document_perplexities(spark, get_sample_data_dir("sf0.001")),
        compute_leave_one_out_scores(load_sample_rows(), 3),
    )


def test_handles_empty_corpora(spark):
    assert_same_rows(backoff_scores(make_corpus(spark, []), order=1), [])
    untrained_scores = backoff_scores(
        make_corpus(spark, [(1, "word")]), make_corpus(spark, []), order=2
    )
    assert_same_rows(untrained_scores, [(1, 1, 1, math.log10(0.4), 2.5)])
