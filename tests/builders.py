"""Builders for small, handwritten test datasets."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from strata.schemas import DATASET_SCHEMAS


def pull_time(pull: int) -> datetime:
    """Return a pull's UTC timestamp. Pulls are 20 days apart; read as US local time, the first is in a DST gap."""
    return datetime(2024, 3, 10, 2, 30) + timedelta(days=20 * (pull - 1))


def order(
    order_id, customer_id=1, lines=((1, 1),), date="2024-03-01T10:00:00.000Z", pull=1
) -> dict:
    """Build an order snapshot row. Each item in ``lines`` is a ``(product_id, quantity)`` pair or ``None``."""
    products = (
        None
        if lines is None
        else [line and {"product_id": line[0], "quantity": line[1]} for line in lines]
    )
    return {
        "pulled_at": pull_time(pull),
        "id": order_id,
        "user_id": customer_id,
        "order_date": date,
        "products": products,
    }


def product(
    product_id,
    price=10.0,
    category="tools",
    rating=4.0,
    pull=1,
    title="Thing",
    description=None,
) -> dict:
    fields = {
        "title": title,
        "price": price,
        "description": description,
        "category": category,
    }
    return {
        "pulled_at": pull_time(pull),
        "id": product_id,
        **fields,
        "rating": {"rate": rating, "count": 3},
    }


def customer(
    customer_id,
    first_name="ann",
    last_name="lee",
    city="oslo",
    email=None,
    phone=None,
    pull=1,
) -> dict:
    fields = {
        "name": {"firstname": first_name, "lastname": last_name},
        "address": {"city": city, "street": "elm row"},
    }
    return {
        "pulled_at": pull_time(pull),
        "id": customer_id,
        "email": email,
        "phone": phone,
        **fields,
    }


def landed(source_file: str, *lines: str) -> list[dict]:
    return [{"source_file": source_file, "raw_line": line} for line in lines]


def response(entity: str, body: str | None, pull=1) -> dict:
    return {"entity": entity, "pulled_at": pull_time(pull), "body": body}


def commit(lake: str, table_path: str, version: int, *lines: str) -> list[dict]:
    commit_key = {"lake": lake, "table_path": table_path, "commit_version": version}
    return [
        {**commit_key, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def add_record_numbers(rows: list[dict]) -> list[dict]:
    """Add sequential record and response numbers, preserving any existing values."""
    return [
        {"record_no": number, "response_no": number, **row}
        for number, row in enumerate(rows, start=1)
    ]


def make_df(spark: SparkSession, dataset: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(dataset, rows), DATASET_SCHEMAS[dataset]
    )


def write_datasets(data_dir: Path, **datasets: list[dict]) -> str:
    """Write every dataset to ``data_dir`` as Parquet. Omitted datasets are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in DATASET_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, datasets.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def add_file(data_dir: Path, dataset: str, rows: list[dict]) -> Path:
    """Add a Parquet part file to a dataset directory and return its path."""
    dataset_dir = data_dir / f"{dataset}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    path = dataset_dir / f"part-{len(list(dataset_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(dataset, rows), path)
    return path


def _to_arrow_table(dataset: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        add_record_numbers(rows), to_arrow_schema(DATASET_SCHEMAS[dataset])
    )
