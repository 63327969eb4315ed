"""End-to-end tests of the corpus pipeline, with one synthetic case per stage."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from strata.llm.corpus import read_documents
from strata.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import get_sample_data_dir


def write_data(data_dir, documents, benchmark_items):
    schema = pq.read_schema(
        f"{get_sample_data_dir('sf0.001')}/documents.parquet"
    ).append(pa.field("row", pa.string()))
    pq.write_table(
        pa.Table.from_pylist(documents, schema), data_dir / "documents.parquet"
    )
    benchmark = {
        "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
        "text": pa.array(benchmark_items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    words = (
        "the quick brown fox jumps over a lazy dog and runs far away from home".split()
    )
    first, second, third, question = (
        " ".join(rng.choices(words, k=80)) for _ in range(4)
    )
    texts_by_id = {
        1: first,
        2: f"{second}\n{first}",
        3: first,
        4: f"{first} again",
        5: f"{third} {question}",
        6: third,
    }
    documents = [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, text in [*texts_by_id.items(), *EDGE_CASE_ROWS]
    ]
    data_dir = write_data(tmp_path, documents, [question])

    docs, removed_ids = read_documents(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            {
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            }
        )
        docs = output_df
    assert removed_ids == [{900, 901, 902, 903, None}, {3}, {4, 904}, {5}]
    assert docs.filter("doc_id = 2").select("text", "n_chars").collect() == [
        (second, len(second))
    ]

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).filter("piece = 0")
    assert sorted(packed_df.select("doc_id").collect(), key=repr) == sorted(
        docs.select("doc_id").collect(), key=repr
    )


def test_empty_corpus_returns_empty_plan(spark, tmp_path):
    plan = corpus_pipeline.run(spark, write_data(tmp_path, [], []))
    assert plan.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert plan.count() == 0
