"""Tests of language identification: lattice sums against enumerated segmentations, and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm.corpus import read_documents, tokenizer_file
from strata.llm.language import filter_by_language, train_language_model
from strata.llm.lattice import Lattice, PieceTrie
from strata.llm.queries import PIECE_MODEL, document_languages, fit_languages
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, collect_texts
from tests.support import to_sorted_rows, get_sample_data_dir

LABELLED = [
    ("the children were walking through the woods with their mother", "en"),
    ("what would you like to have for breakfast", "en"),
    ("die Kinder gingen mit ihrer Mutter durch den Wald", "de"),
    ("was möchtest du zum Frühstück haben", "de"),
    ("дети шли с мамой через лес", "ru"),
    ("without a label", None),
    (None, "xx"),
    ("1234", "yy"),
]


@pytest.fixture(scope="module")
def model(spark):
    labelled_df = spark.createDataFrame(LABELLED, "text string, lang string")
    return train_language_model(labelled_df, tokenizer_file(PIECE_MODEL))


def enumerate_segmentations(word, pieces):
    if not word:
        return [[]]
    prefixes = [piece for piece in pieces if word.startswith(piece)]
    return [
        [piece, *rest]
        for piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :], pieces)
    ]


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie([b"ab", b"aba", b"ba", b"bab", b"abab"])
    words = [b"abababa", b"a", b"xbab", "éab".encode()]
    piece_probs = dict(
        zip(trie.pieces, np.random.default_rng(1).random(len(trie.pieces)))
    )
    totals, piece_counts = [], Counter()
    for word in words:
        paths = [
            (path, math.prod(map(piece_probs.get, path)))
            for path in enumerate_segmentations(word, trie.pieces)
        ]
        totals.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            for piece in path:
                piece_counts[piece] += prob / totals[-1]

    lattice = Lattice(trie, pa.array(words))
    weights = np.log(list(piece_probs.values()))[lattice.piece]
    assert np.exp(lattice.log_totals(weights)) == pytest.approx(totals)
    expected_counts = [piece_counts[piece] for piece in trie.pieces]
    assert np.bincount(
        lattice.piece, lattice.edge_shares(weights), len(piece_probs)
    ) == pytest.approx(expected_counts)


def test_predicts_language_of_held_out_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    rows = (
        document_languages(spark, data_dir)
        .join(read_documents(spark, data_dir), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == 1000 and 200 < len(held_out) < 300
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_are_excluded_from_training(spark):
    label = F.when(F.crc32(F.col("id").cast("string")) % 4 == 2, "hidden").otherwise(
        "seen"
    )
    docs = spark.range(40).select(
        F.col("id").alias("doc_id"), label.alias("text"), label.alias("lang")
    )
    assert fit_languages(docs).languages == ("seen",)


def test_edge_case_rows_are_undetermined_only_without_letters(spark, model):
    assert model.languages == ("de", "en", "ru")
    rows = (
        make_corpus(spark, EDGE_CASE_ROWS)
        .select("text", model.predict(F.col("text")))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, (lang, score) in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in model.languages and 1 / 3 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_filter_scores_full_text_and_drops_rejected_rows(spark, model):
    mostly_german = "the children " * 500 + "die Kinder im Wald " * 2000
    docs = make_corpus(
        spark,
        [
            (1, "THE MOTHER WOULD WALK"),
            (2, mostly_german),
            (3, None),
            (4, "42"),
            (5, "漢"),
        ],
    )
    assert [doc_id for doc_id, _ in collect_texts(filter_by_language(docs, model))] == [
        1,
        2,
    ]
    assert collect_texts(filter_by_language(docs, model, languages=["de"])) == [
        (2, mostly_german)
    ]
    assert collect_texts(filter_by_language(make_corpus(spark, []), model)) == []


def test_symbols_seen_in_one_language_do_not_bias_prediction(spark):
    labelled_df = spark.createDataFrame(
        [*LABELLED, ("Wald!! " * 20, "de")], "text string, lang string"
    )
    noisy_model = train_language_model(
        labelled_df, tokenizer_file(PIECE_MODEL), iterations=1
    )
    docs = make_corpus(spark, [(1, "the children" + "!!1" * 200)])
    assert to_sorted_rows(docs.select(noisy_model.predict(F.col("text"))["lang"])) == [
        ("en",)
    ]


def test_learns_language_with_only_duplicate_texts(spark):
    duplicates_df = spark.createDataFrame(
        LABELLED[:3:2] * 500, "text string, lang string"
    )
    sampled_model = train_language_model(
        duplicates_df, tokenizer_file(PIECE_MODEL), texts_per_language=1, iterations=1
    )
    predictions_df = duplicates_df.distinct().select(
        "lang", sampled_model.predict(F.col("text"))["lang"].alias("found")
    )
    assert to_sorted_rows(predictions_df) == [("de", "de"), ("en", "en")]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = train_language_model(
        spark.createDataFrame([], "text string, lang string"),
        tokenizer_file(PIECE_MODEL),
    )
    assert to_sorted_rows(
        make_corpus(spark, [(1, "words")]).select(
            empty_model.predict(F.col("text"))["lang"]
        )
    ) == [("und",)]
    assert collect_texts(
        filter_by_language(
            make_corpus(spark, [(1, "words"), (2, "42"), (3, None)]), empty_model
        )
    ) == [(1, "words")]
