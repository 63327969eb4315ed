"""Tests of exact deduplication against direct text comparison."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm.exact_dedup import (
    content_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from strata.llm.queries import exact_copies
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    make_corpus,
    sort_rows,
    generate_text,
    collect_texts,
)
from tests.support import assert_same_rows, get_executed_plan, get_sample_data_dir

RNG = random.Random(1)
SENTENCES = [f"{generate_text(RNG, 8)}." for _ in range(600)]
ESSAY = " ".join(SENTENCES)
VARIANTS = [
    ESSAY,
    ESSAY,
    f"{ESSAY} ",
    ESSAY.upper(),
    " ".join(reversed(SENTENCES)),
    ESSAY * 2,
    "\n" * 3000,
    "😀." * 900,
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(VARIANTS),
    *((100 + i, f"note {i % 20}") for i in range(300)),
]


def test_chunks_reconstruct_text_and_are_stable_after_edit(spark):
    texts = [
        *VARIANTS,
        f"A new start. {ESSAY}",
        ESSAY * 500,
        *(text or "" for _, text in EDGE_CASE_ROWS),
    ]
    chunks = dict(
        make_corpus(spark, list(enumerate(texts)))
        .select("text", content_chunks(F.col("text")))
        .collect()
    )
    assert all("".join(parts) == text for text, parts in chunks.items())
    assert (
        len(chunks[ESSAY]) > 20
        and len(set(chunks[ESSAY]) - set(chunks[f"A new start. {ESSAY}"])) == 1
    )


@pytest.mark.parametrize("digest_bits", [64, 1])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, digest_bits):
    def build_expected_row(doc_id, text):
        group_ids = [
            other_id for other_id, other_text in ROWS if (other_text or "") == text
        ]
        keep_id = max(set(group_ids) - {None}, default=None)
        return doc_id, keep_id, len(group_ids), doc_id == keep_id, len(text.encode())

    result_df = find_exact_duplicates(make_corpus(spark, ROWS), digest_bits=digest_bits)
    assert_same_rows(
        result_df, [build_expected_row(doc_id, text or "") for doc_id, text in ROWS]
    )


def test_keeps_one_row_per_distinct_text(spark):
    rows = [
        (1, "a"),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (4, "b"),
        (5, None),
        (2, ""),
        (None, "c"),
        (None, "a"),
    ]
    assert collect_texts(drop_exact_duplicates(make_corpus(spark, rows))) == sort_rows(
        [(3, "a"), (4, "b"), (5, None), (None, "c")]
    )
    assert collect_texts(drop_exact_duplicates(make_corpus(spark, []))) == []


def test_report_matches_reference_sql_without_python_udfs(spark):
    report = exact_copies(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(
        report, run_reference_sql("exact_copies", get_sample_data_dir("sf0.01"))
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report))
