"""Tests of the Feistel permutation and the shard assignment based on it."""

from __future__ import annotations

import re
import zlib
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.queries import document_shards
from strata.llm.sharding import assign_shards, shuffled_position, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    load_sample_rows,
    collect_texts,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    to_sorted_rows,
    get_sample_data_dir,
)

ROWS = [*EDGE_CASE_ROWS, *((doc_id, f"text {doc_id}") for doc_id in range(50))]


def test_shuffled_positions_form_permutation_for_any_count(spark):
    def build_positions(count):
        position = shuffled_position(F.col("id"), count, seed=7)
        return spark.range(0, count, 1, 1).select(
            F.lit(count).alias("count"), position.alias("position")
        )

    counts = [1, 2, 3, 4, 6, 9, 100, 110, 997]
    expected = [(count, position) for count in counts for position in range(count)]
    assert (
        to_sorted_rows(reduce(DataFrame.union, map(build_positions, counts)))
        == expected
    )


def test_different_seeds_produce_uncorrelated_permutations(spark):
    positions_df = spark.range(5000).select(
        "id", *(shuffled_position(F.col("id"), 5000, seed) for seed in (0, 1))
    )
    positions = np.array(positions_df.collect()).T
    correlations = np.corrcoef([*positions, np.roll(positions[1], 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.06


def test_shard_assignment_is_dense_and_independent_of_partitioning(spark):
    sharded_df = assign_shards(make_corpus(spark, ROWS), 5)
    assert collect_texts(sharded_df.select("row.*")) == sort_rows(ROWS)
    assert to_sorted_rows(sharded_df.select("slot", "shard")) == [
        divmod(position, 5) for position in range(len(ROWS))
    ]
    repartitioned_df = assign_shards(make_corpus(spark, ROWS[::-1], 7), 5)
    columns = ("shard", "slot", "row.doc_id", "row.text")
    assert_same_rows(repartitioned_df.select(*columns), sharded_df.select(*columns))


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(make_corpus(spark, ROWS), str(tmp_path / "shards"), 2)
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(31))


def test_manifest_covers_all_documents_without_python_udfs(spark):
    manifest = document_shards(spark, get_sample_data_dir("sf0.001"))
    encoded_rows = [(doc_id, text.encode()) for doc_id, text in load_sample_rows()]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded_rows
    ]
    assert_same_rows(manifest.drop("shard", "slot"), expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(manifest))


def test_accepts_empty_corpus_and_rejects_zero_shards(spark):
    assert assign_shards(make_corpus(spark, []), 8).count() == 0
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(make_corpus(spark, ROWS), 0)
