"""Tests of line deduplication on synthetic duplicate blocks, and unit tests of patience diff."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.line_dedup import (
    common_blocks,
    delete_common_blocks,
    drop_repeated_lines,
)
from strata.llm.patience import align, align_with_moves, candidate_positions
from strata.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_text,
    load_sample_rows,
    collect_texts,
)
from tests.support import assert_same_rows, get_sample_data_dir


def page(letters):
    """Build a text with one line per letter: a long seeded line if uppercase, otherwise the letter itself."""
    return "\n".join(
        generate_text(random.Random(letter), 15) if letter.isupper() else letter
        for letter in letters
    )


def deduplicate_blocks_brute_force(rows, min_chars=50):
    """Remove each block of consecutive lines with at least ``min_chars`` characters that occurs in an earlier text."""
    seen, cleaned = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        blocks = {
            (start, end): tuple(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        }
        duplicate_spans = [
            span
            for span, block in blocks.items()
            if block in seen and len("".join(block)) >= min_chars
        ]
        duplicate_indices = {i for span in duplicate_spans for i in range(*span)}
        cleaned.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in duplicate_indices
                ),
            )
        )
        seen.update(blocks.values())
    return cleaned


def run_block_dedup(spark, rows, **options):
    cleaned_df = delete_common_blocks(make_corpus(spark, rows), **options)
    return sorted(map(tuple, cleaned_df.select("row.doc_id", "text").collect()))


@settings(deadline=None)
@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_alignment_is_strictly_increasing_and_maximal(left, right):
    matches = align(left, right)
    assert all(left[left_pos] == right[right_pos] for left_pos, right_pos in matches)
    for low, high in pairwise([(-1, -1), *matches, (len(left), len(right))]):
        assert low[0] < high[0] and low[1] < high[1]
        assert not set(left[low[0] + 1 : high[0]]) & set(right[low[1] + 1 : high[1]])


def test_alignment_prefers_unique_elements_as_anchors():
    assert align("...U", "U...") == [(3, 0)]


def test_aligns_moved_and_repeated_blocks():
    assert [right_pos for _, right_pos in align_with_moves("defXabcabc", "abcdef")] == [
        3,
        4,
        5,
        0,
        1,
        2,
        0,
        1,
        2,
    ]
    assert len(align_with_moves(range(20_000), range(20_000)[::-1])) == 20_000


@settings(deadline=None)
@given(st.text("abAB", max_size=6), st.text("abcAB", max_size=30))
def test_candidate_positions_cover_short_sequence_at_each_anchor(short, long):
    anchor_positions = {
        letter: [pos for pos, char in enumerate(long) if char == letter]
        for letter in "AB"
    }
    starts = [
        long_pos - short_pos
        for short_pos, letter in enumerate(short)
        for long_pos in anchor_positions.get(letter, [])
    ]
    expected = [
        pos
        for pos in range(len(long))
        if any(0 <= pos - start < len(short) for start in starts)
    ]
    assert candidate_positions(short, anchor_positions, len(long)) == expected


@pytest.mark.parametrize("book_id", [-1, 10_000])
def test_long_document_is_not_fully_aligned_with_each_overlapping_page(spark, book_id):
    shared_lines = [
        f"saying number {i}, which is long enough to be a block by itself"
        for i in range(10_000)
    ]
    book = "\n\n".join(shared_lines) + "\nthe end"
    pages = [
        (doc_id, f"page {doc_id}\n\n{line}") for doc_id, line in enumerate(shared_lines)
    ]
    if book_id < 0:
        expected = [
            (book_id, book),
            *((doc_id, f"page {doc_id}" + "\n" * (doc_id == 0)) for doc_id, _ in pages),
        ]
    else:
        expected = [(book_id, "the end"), *pages]
    assert collect_texts(
        drop_repeated_lines(make_corpus(spark, [(book_id, book), *pages]))
    ) == sort_rows(expected)


def test_common_blocks_reports_positions_in_both_documents(spark):
    rows = [(1, page("AbCdE")), (2, page("FbCdGb")), (3, page("GHE")), (4, page("IbJ"))]
    assert_same_rows(
        common_blocks(make_corpus(spark, rows)),
        [(2, 1, 3, 1, 1), (3, 0, 1, 2, 4), (3, 2, 1, 1, 4)],
    )


@pytest.mark.parametrize("rare_occurrences", [1, 100, 10_000])
def test_removes_common_blocks_from_later_documents_at_any_frequency(
    spark, rare_occurrences
):
    poem = "\n".join(f"verse {i}" for i in range(12))
    cases = [
        (1, page("AbCDD"), page("AbCDD")),
        (2, page("EAbCF"), page("EF")),
        (2, page("EAbCF"), page("EF")),
        (3, f"{poem}\n{page('G')}", f"{poem}\n{page('G')}"),
        (4, f"{page('H')}\n{poem}", page("H")),
        (5, page("IbJ"), page("IbJ")),
        (6, page("JKAKJ"), page("KK")),
        (None, f"  {page('G')}\r\nlast", "last"),
        *(
            (doc_id, f"{page('Ab')}\nown {doc_id}", f"own {doc_id}")
            for doc_id in range(100, 250)
        ),
    ]
    duplicates = [(doc_id, page("IbJ")) for doc_id in range(300, 450)]
    docs = make_corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            *duplicates,
            *((doc_id, before) for doc_id, before, _ in cases),
        ],
    )
    expected = [*EDGE_CASE_ROWS, *((doc_id, after) for doc_id, _, after in cases)]
    assert collect_texts(
        drop_repeated_lines(docs, rare_occurrences=rare_occurrences)
    ) == sort_rows(expected)


def test_removes_duplicate_block_whose_lines_first_occurred_separately(spark):
    first, second = "a" * 30, "b" * 30
    block = f"x\n{first}\n{second}\n\ny"
    earlier_rows = [(1, first), (2, second), (3, "y\n\nx"), (4, block)]
    assert run_block_dedup(spark, [*earlier_rows, (5, f"own\n{block}")]) == [
        *earlier_rows,
        (5, "own"),
    ]


def test_removes_duplicate_block_spanning_many_blank_lines(spark):
    first, second = "a" * 30, "b" * 30
    block = first + "\n" * 30_000 + second
    earlier_rows = [(1, first), (2, second), (3, block)]
    assert run_block_dedup(spark, [*earlier_rows, (4, f"{block}\nown")]) == [
        *earlier_rows,
        (4, "own"),
    ]


@pytest.mark.parametrize("rare_occurrences", [1, 100, 10_000])
def test_block_dedup_matches_brute_force(spark, rare_occurrences):
    rng = random.Random(1)
    lines = [
        letter * length
        for letter, length in zip("abcdefghij", [0, 1, 5, 12, 20, 25, 25, 30, 49, 50])
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, range(10, 0, -1), k=rng.randint(1, 20))))
        for doc_id in range(150)
    ]
    assert run_block_dedup(
        spark, rows, rare_occurrences=rare_occurrences
    ) == deduplicate_blocks_brute_force(rows)


@pytest.mark.parametrize("further_holders", [0, 150])
def test_keeps_first_block_occurrence_regardless_of_line_frequency(
    spark, further_holders
):
    first, second = "a" * 30, "b" * 30
    earlier_rows = [(1, first), (2, second), (3, f"{first}\n{second}")]
    later_rows = [
        (doc_id, f"{first}\nown {doc_id}\n{second}")
        for doc_id in range(5, 5 + further_holders)
    ]
    assert run_block_dedup(
        spark, [*earlier_rows, (4, f"{first}\n{second}"), *later_rows]
    ) == [*earlier_rows, (4, ""), *later_rows]


def test_keeps_first_occurrences_and_removes_long_duplicate_lines_in_sample(spark):
    cleaned_by_id = {
        row.doc_id: row
        for row in deduplicated_lines(spark, get_sample_data_dir("sf0.01")).collect()
    }
    seen, duplicates_before, duplicates_after = set(), 0, 0
    for doc_id, text in sorted(load_sample_rows("sf0.01")):
        before, after = (
            {line.strip() for line in content.split("\n")}
            for content in (text, cleaned_by_id[doc_id].text)
        )
        assert before - seen <= after <= before | {""}
        assert cleaned_by_id[doc_id].n_lines == text.count("\n") + 1
        duplicates_before += sum(len(line) >= 50 for line in before & seen)
        duplicates_after += sum(len(line) >= 50 for line in after & seen)
        seen |= before
    assert duplicates_before > 500 and duplicates_after == 0


def test_empty_corpus_returns_no_rows(spark):
    assert delete_common_blocks(make_corpus(spark, [])).count() == 0
