"""Tests of near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from strata.llm.execution import ship_library
from strata.llm.hamming_join import MultiIndex
from strata.llm.near_dedup import drop_near_duplicates, near_duplicates
from strata.llm.queries import near_copies
from strata.llm.shingles import sketches
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_text,
    load_sample_rows,
    collect_texts,
)
from tests.support import assert_same_rows, get_sample_data_dir


def deduplicate_brute_force(rows):
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_docs
    ]
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    "index", [MultiIndex(3, 3, 1, tile_side=4), MultiIndex(2, 5, 2)]
)
def test_hamming_join_finds_pairs_within_max_distance(spark, index):
    ship_library(spark)
    signatures = np.random.default_rng(1).integers(3, size=(70, index.symbols))
    rows = [
        (node, signature, node % 4)
        for node, signature in enumerate(signatures.tolist())
    ]
    nodes_df = spark.createDataFrame(
        rows, "node long, signature array<smallint>, block long"
    )
    components_df = spark.createDataFrame(
        [(node, 0) for node in range(1, 20)], "node long, component long"
    )

    def collect_pairs(pairs_df):
        return [
            tuple(sorted(pair))
            for row in pairs_df.collect()
            for pair in zip(row.lefts, row.rights)
        ]

    memberships_df = index.memberships(nodes_df)
    pivot_pairs = collect_pairs(index.pivot_pairs(memberships_df, nodes_df))
    other_pairs = collect_pairs(
        index.other_pairs(memberships_df, nodes_df, components_df)
    )
    distances = (signatures[:, None] != signatures).sum(axis=2)
    close_pairs = {
        pair
        for pair in combinations(range(70), 2)
        if distances[pair] <= index.max_distance
    }
    assert len(other_pairs) == len(set(other_pairs)) and all(
        high >= 20 for _, high in other_pairs
    )
    assert (
        {pair for pair in close_pairs if pair[1] >= 20}
        <= {*pivot_pairs, *other_pairs}
        <= close_pairs
    )


def test_signature_distances_match_binomial_mean_and_variance():
    rng = random.Random(1)
    tokenized_docs = [generate_text(rng, 84, 10**9).split() for _ in range(2000)]
    full_signatures, prefix_signatures = (
        np.array(
            sketches(
                5,
                130,
                pa.array([" ".join(words[:num_words]) for words in tokenized_docs]),
            )
            .field("signature")
            .to_pylist()
        )
        for num_words in (84, 64)
    )
    distances = (full_signatures != prefix_signatures).sum(axis=1)
    assert distances.mean() == pytest.approx(130 / 4, abs=0.4)
    assert distances.var() == pytest.approx(130 * 3 / 16, rel=0.12)


@pytest.mark.parametrize("tile_side", [1024, 16])
def test_connected_components_match_brute_force(spark, tile_side):
    rng = random.Random(1)
    template = generate_text(rng, 120)
    sliding_words = generate_text(rng, 500).split()
    boundary_words = generate_text(rng, 84).split()
    texts = [
        *(apply_random_edits(rng, template, rng.randrange(7)) for _ in range(150)),
        *(" ".join(sliding_words[start : start + 100]) for start in range(0, 400, 10)),
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:64], boundary_words[21:])
        ),
        *(
            "Four words in all",
            "four  WORDS\nin all",
            "four words in",
            "words four in all",
            "A TEXT WITHOUT AN ID",
        ),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(rng.sample(texts, len(texts)))]
    assert_same_rows(
        near_duplicates(
            make_corpus(spark, rows), index=MultiIndex(tile_side=tile_side)
        ),
        deduplicate_brute_force(rows),
    )


def test_sample_clusters_match_brute_force(spark):
    assert_same_rows(
        near_copies(spark, get_sample_data_dir("sf0.001")),
        deduplicate_brute_force(load_sample_rows()),
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(random.Random(1), 100)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (7, "apart"),
        (None, text),
        (1, ""),
        (2, ""),
        (3, None),
    ]
    expected = [(5, text), (7, "apart"), (1, ""), (2, ""), (3, None)]
    assert collect_texts(drop_near_duplicates(make_corpus(spark, rows))) == sort_rows(
        expected
    )
    assert near_duplicates(make_corpus(spark, [])).count() == 0
