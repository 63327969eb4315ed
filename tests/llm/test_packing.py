"""Tests of sequence packing: exact round trip of token IDs, and bin counts against sequential best-fit."""

from __future__ import annotations

import bisect
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.best_fit import best_fit
from strata.llm.corpus import tokenizer_file
from strata.llm.packing import pack_pieces, token_pieces, training_sequences
from strata.llm.queries import WORD_TOKENIZER, packed_documents
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, load_sample_rows
from tests.support import assert_same_rows, get_sample_data_dir

RNG = random.Random(1)
SIZES = {
    "skewed": [min(1000, 1 + int(RNG.lognormvariate(5, 1))) for _ in range(3000)],
    "uniform": [RNG.randint(1, 1000) for _ in range(2000)],
    "a quarter to a half": [RNG.randint(245, 510) for _ in range(2000)],
    "tiny and equal": [3] * 5000,
    "just over a third": [334] * 301,
}


def sequential_best_fit(sizes, capacity):
    free_space = []
    for size in sorted(sizes, reverse=True):
        index = bisect.bisect_left(free_space, size)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - size,
        )
    return len(free_space)


def validate_and_count_bins(placements, capacity):
    """Assert that the (bin, offset, size) placements are contiguous and within capacity, and return the bin count."""
    used_capacity = defaultdict(int)
    for bin_id, offset, size in sorted(placements):
        assert offset == used_capacity[bin_id] and offset + size <= capacity
        used_capacity[bin_id] += size
    return len(used_capacity)


def generate_expected_pieces(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece, start, min(max_length, len(ids) - start), ids[
                start : start + max_length
            ].tobytes()


def items(spark, sizes):
    return spark.createDataFrame(
        [(*item, 0) for item in enumerate(sizes)], "id long, size long, rank long"
    )


@pytest.mark.parametrize("shape", SIZES)
def test_bin_count_is_close_to_sequential_best_fit(spark, shape):
    sizes = SIZES[shape]
    placements = best_fit(items(spark, sizes), 1000).collect()
    assert sorted(row.id for row in placements) == list(range(len(sizes)))
    num_bins = validate_and_count_bins(
        [(row.bin, row.offset, sizes[row.id]) for row in placements], 1000
    )
    assert num_bins <= 1.005 * sequential_best_fit(sizes, 1000)


def test_best_fit_picks_tightest_bin_and_prioritizes_larger_items(spark):
    bin_by_id = {
        row.id: row.bin
        for row in best_fit(items(spark, [8, 7, 6, 3, 3, 2]), 10).collect()
    }
    assert [bin_by_id[item_id] for item_id in (5, 3, 4)] == [
        bin_by_id[item_id] for item_id in (0, 1, 2)
    ]


def test_rejects_item_larger_than_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 10"):
        best_fit(items(spark, [11]), 10)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_pieces_match_reference_tokenizer(spark, name):
    parts = [
        *"aAsé.,'!1 \n\t\x0b\x1c\x85  ́ΣΩ漢",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, "".join(RNG.choices(parts, k=40))) for doc_id in range(300)),
    ]
    assert_same_rows(
        token_pieces(make_corpus(spark, rows), tokenizer_file(name), 1, 64),
        list(generate_expected_pieces(rows, name, 64)),
    )


def test_training_sequences_round_trip_edge_case_rows(spark):
    packed_df = pack_pieces(
        token_pieces(
            make_corpus(spark, EDGE_CASE_ROWS), tokenizer_file(WORD_TOKENIZER), 1, 64
        ),
        64,
    )
    actual = Counter(
        (doc_id, ids.tobytes())
        for row in training_sequences(packed_df).collect()
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    )
    assert actual == Counter(
        (piece[0], piece[-1])
        for piece in generate_expected_pieces(EDGE_CASE_ROWS, WORD_TOKENIZER, 64)
    )
    assert (
        pack_pieces(
            token_pieces(make_corpus(spark, []), tokenizer_file(WORD_TOKENIZER), 1)
        ).count()
        == 0
    )


def test_sample_sequence_count_is_near_lower_bound(spark):
    plan = packed_documents(spark, get_sample_data_dir("sf0.001")).collect()
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in generate_expected_pieces(load_sample_rows(), WORD_TOKENIZER, 4096)
    ]
    assert sorted(row[:5] for row in plan) == sorted(expected)
    num_bins = validate_and_count_bins(
        [(row.sequence_id, row.offset, row.length) for row in plan], 4096
    )
    assert num_bins <= sum(row.length for row in plan) / 4096 + 2
