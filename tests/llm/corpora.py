"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sql import load_sql
from tests.support import run_sql, get_sample_data_dir

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row doc id size rank tie bin node block digest spans score line chunk position kept n_words".split()

EDGE_CASE_ROWS: list[Row] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\n"),
    (903, "12 + 7 = 19 ..."),
    (904, "a row that comes twice"),
    (904, "a row that comes twice"),
    (904, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "Ünï ÉTÉ İß 漢字 😀\x00 é ▁ <s> <|endoftext|>"),
    (2**63 - 1, "x" * 40_000),
    (905, "on and on and " * 30_000),
]


def make_corpus(
    spark: SparkSession, rows: list[Row], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    ids, texts = zip(*rows) if rows else ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(num_partitions)
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns(
        {**extra_columns, "dotted.name": F.create_map(F.lit("a"), F.lit(1))}
    )


def collect_texts(docs: DataFrame) -> list[Row]:
    """Collect the IDs and texts of rows built by ``make_corpus``, asserting that the extra columns are unchanged."""
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "dotted.name"]
    rows = docs.collect()
    assert all(row[2:] == (*CONFLICTING_COLUMNS, {"a": 1}) for row in rows)
    return sort_rows([row[:2] for row in rows])


def sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def words(text: str | None) -> list[bytes]:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only ASCII letters."""
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def load_sample_rows(scale: str = "sf0.001") -> list[Row]:
    table = pq.read_table(f"{get_sample_data_dir(scale)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    return run_sql(load_sql(f"llm/{name}"), data_dir)
