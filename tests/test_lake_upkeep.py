"""Reports on a lake, wider schemas and erasure, on a small lake whose contents are known."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strata.layers.current import CurrentView
from strata.plans import erasure
from strata.plans.hourly import run_once
from strata.plans.widening import CHECKOUT_FIELDS, widen_schema
from strata.reports.customers import city_revenue, cohort_retention, customer_profile
from strata.reports.lake import REPORTS, lake_reports
from strata.reports.products import top_products
from strata.schemas import RAW_SCHEMAS
from strata.sources.lake import Lake
from strata.sources.scratch import new_scratch
from strata.sql import load_sql
from tests.builders import make_df, response, write_datasets
from tests.support import ask, assert_same_rows, to_sorted_rows, run_sql, coerce_to_type


def make_raw_order(key, customer, day, *lines, **more):
    products = [
        {"productId": product, "quantity": quantity} for product, quantity in lines
    ]
    return {"id": key, "userId": customer, "date": day, "products": products, **more}


def make_raw_customer(key, first_name, city):
    return {
        "id": key,
        "name": {"firstname": first_name, "lastname": "lee"},
        "address": {"city": city},
        "email": "@",
    }


# These people are made up.
API_RESPONSES = [
    response(entity, json.dumps(records), pull)
    for entity, records, pull in [
        (
            "customers",
            [
                make_raw_customer(1, "ann", "rome"),
                make_raw_customer(2, "zebulon", "oslo"),
            ],
            1,
        ),
        (
            "products",
            [
                {"id": 1, "price": 10, "category": "tools"},
                {"id": 2, "price": 1, "category": "toys"},
            ],
            1,
        ),
        (
            "orders",
            [
                make_raw_order(1, 1, "2024-01-05", (1, 1), (2, 3), coupon="TEN"),
                make_raw_order(2, 2, "2024-01-06", (1, 9)),
            ],
            1,
        ),
        ("customers", [make_raw_customer(1, "ann", "oslo")], 2),
        (
            "orders",
            [
                make_raw_order(2, 2, "2024-01-06"),
                make_raw_order(
                    3, 1, "2024-02-01", (2, 2), shipping={"fee": 4, "mode": 1}
                ),
            ],
            2,
        ),
        (
            "orders",
            [
                make_raw_order(
                    4, 1, "2024-02-02", (2, 1), coupon="LATE", shipping="free"
                )
            ],
            3,
        ),
    ]
]


@pytest.fixture
def loaded(spark, lake):
    run_once(lake, make_df(spark, "api_responses", API_RESPONSES[:-1]))
    return lake


def test_reports_run_on_the_lake_alone(spark, loaded):
    root = loaded.folder.path
    assert to_sorted_rows(top_products(spark, root)) == [
        (1, 2, 5, 2, None, "Toys", 1, 5),
        (2, 1, 1, 1, None, "Tools", 10, 10),
    ]
    assert to_sorted_rows(city_revenue(spark, root)) == [
        ("Oslo", "Tools", 1, 1, 10),
        ("Oslo", "Toys", 1, 2, 5),
    ]
    assert to_sorted_rows(customer_profile(spark, root)) == [
        (
            1,
            "Ann Lee",
            "Oslo",
            True,
            2,
            15,
            datetime(2024, 1, 5),
            datetime(2024, 2, 1),
            "Toys",
        ),
        (2, "Zebulon Lee", "Oslo", True, 0, None, None, None, None),
    ]
    assert to_sorted_rows(cohort_retention(spark, root)) == [
        (date(2024, 1, 1), months, 1, 1, 1.0) for months in (0, 1)
    ]


def test_the_reports_of_a_lake_equal_their_sql_on_the_same_records(
    spark, shops, tmp_path
):
    def snapshots(entity):
        pages = f"SELECT response_no, pulled_at, body FROM api_responses WHERE entity = '{entity}' AND json_valid(body)"
        for _, pulled_at, body in ask(pages, shops["sample"]):
            for element in json.loads(body) if body.lstrip().startswith("[") else []:
                text = json.dumps(coerce_to_type(element, RAW_SCHEMAS[entity]) or {})
                for sent, stored in {
                    "userId": "user_id",
                    "date": "order_date",
                    "productId": "product_id",
                }.items():
                    text = text.replace(f'"{sent}":', f'"{stored}":')
                yield {"pulled_at": pulled_at, **json.loads(text)}

    data = write_datasets(
        tmp_path,
        **{
            f"{entity[:-1]}_snapshots": list(snapshots(entity))
            for entity in RAW_SCHEMAS
        },
    )
    reports = lake_reports(spark, shops["sample"])
    for name in (report.__name__ for report in REPORTS):
        expected = run_sql(load_sql(f"reports/{name}"), data)
        assert_same_rows(
            reports.filter(f"report = '{name}'").select(expected.column_names),
            to_sorted_rows(expected),
        )


def test_the_hourly_run_goes_on_after_a_widening(spark, loaded):
    silver = loaded.table("silver/orders")
    narrow = silver.read()
    widen_schema(loaded, "orders", CHECKOUT_FIELDS)
    widen_schema(loaded, "orders", CHECKOUT_FIELDS)
    assert silver.latest_version() == 1 and narrow.count() == silver.read().count() == 4

    run_once(loaded, make_df(spark, "api_responses", API_RESPONSES), retry_delay=0)
    columns = ("order_id", "coupon", "shipping_mode", "shipping_fee")
    current = [
        (1, "TEN", None, None),
        (1, "TEN", None, None),
        (3, None, "1", 4.0),
        (4, "LATE", None, None),
    ]
    assert_same_rows(silver.read().select(*columns), [*current, (2, None, None, None)])
    assert_same_rows(
        CurrentView(spark, loaded.folder.path).lines.select(*columns), current
    )


def test_an_erased_customer_is_in_no_file_and_does_not_land_again(
    spark, loaded, tmp_path
):
    def mentions(lake):
        files = [path for path in Path(lake.folder.path).rglob("*") if path.is_file()]
        tables = [
            pq.ParquetFile(path).read().to_pylist()
            for path in files
            if path.suffix == ".parquet"
        ]
        contents = [*tables, *(path.read_bytes() for path in files)]
        return sum("zebulon" in str(content).lower() for content in contents)

    successor = Lake(spark, str(tmp_path / "successor"))
    erasure.copy_lake_excluding_customers(
        loaded, spark.createDataFrame([(2,)], "customer_id long"), successor
    )
    run_once(successor, make_df(spark, "api_responses", API_RESPONSES), retry_delay=0)
    assert mentions(loaded) > 0 == mentions(successor)
    for name in ("bronze/customers", "silver/customers"):
        others = loaded.table(name).read().filter("customer_id != 2")
        assert set(successor.table(name).read().collect()) == set(others.collect())
    assert successor.table("silver/orders").read().count() == 5
    assert to_sorted_rows(successor.table("gold/latest_customer_revenue").read()) == [
        (1, 3, 7, 16)
    ]
    with pytest.raises(FileExistsError):
        erasure.copy_lake_excluding_customers(
            loaded, spark.createDataFrame([], "customer_id long"), successor
        )


def test_the_erasure_job_removes_the_lake_that_held_the_closed_accounts(
    spark, shops, monkeypatch
):
    first_home = new_scratch(spark)
    monkeypatch.setattr(erasure, "new_scratch", lambda _: first_home)
    assert erasure.customer_erasure(spark, shops["awkward"]).count() > 0
    assert not first_home.exists()
