"""Test token counts against the SentencePiece library."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from strata.llm.corpus import tokenizer_file
from strata.llm.pieces import piece_scores
from strata.llm.queries import PIECE_MODEL, document_token_counts
from strata.llm.token_counts import count_tokens
from strata.llm.transducer import START_STATE, Transducer
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, load_sample_rows
from tests.support import assert_same_rows, get_sample_data_dir


@pytest.fixture(scope="module")
def model():
    return Path(tokenizer_file(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def machine(model):
    return Transducer(model)


@pytest.fixture(scope="module")
def true_count(model):
    processor = SentencePieceProcessor(model_proto=model)
    return lambda text: len(processor.encode(text or ""))


@settings(deadline=None, max_examples=300)
@given(
    st.text(
        st.sampled_from("ae tionhr=-.\n")
        | st.characters(codec="utf-8", exclude_characters="▁"),
        min_size=1,
    )
)
def test_transducer_matches_sentencepiece_on_arbitrary_text(machine, true_count, text):
    assert machine.count(f" {text}") == true_count(text)


def test_transducer_matches_sentencepiece_on_concatenated_pieces(
    model, machine, true_count
):
    rng = random.Random(1)
    pieces = list(piece_scores(model))
    texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 3000, None])], k=12))
        for _ in range(1000)
    ]
    assert [machine.count(f" {text}") for text in texts] == list(map(true_count, texts))


@pytest.mark.parametrize(("chunk_chars", "lookback"), [(16_384, 32), (101, 0)])
def test_token_counts_are_independent_of_chunk_boundaries(
    spark, true_count, chunk_chars, lookback
):
    rows = [
        *EDGE_CASE_ROWS,
        *load_sample_rows()[:20],
        (1, " " * 999),
        (2, "😀▁é" * 300),
        (3, "=" * 17_000),
    ]
    counts_df = count_tokens(
        make_corpus(spark, rows), tokenizer_file(PIECE_MODEL), chunk_chars, lookback
    )
    expected = [
        (doc_id, len((text or "").encode()), true_count(text)) for doc_id, text in rows
    ]
    assert_same_rows(counts_df.drop("token_offsets"), expected)


def test_token_offsets_count_tokens_before_each_chunk(spark, machine):
    text = "Unbelievable counterrevolutionaries, " * 200
    row = count_tokens(
        make_corpus(spark, [(1, text)]),
        tokenizer_file(PIECE_MODEL),
        chunk_chars=25,
        lookback=25,
    ).first()
    assert row.token_offsets == {
        offset: machine.run(START_STATE, f" {text[:offset]}")[1]
        for offset in range(0, len(text), 25)
    }


def test_token_counts_on_sample_and_empty_corpus(spark, true_count):
    expected_counts = [
        (doc_id, len(text.encode()), true_count(text))
        for doc_id, text in load_sample_rows()
    ]
    assert_same_rows(
        document_token_counts(spark, get_sample_data_dir("sf0.001")),
        [(*row, row[2] > 4096) for row in expected_counts],
    )
    assert (
        count_tokens(make_corpus(spark, []), tokenizer_file(PIECE_MODEL)).count() == 0
    )
