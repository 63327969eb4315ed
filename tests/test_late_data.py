"""Test that loading late-arriving data in a second batch produces the same rows as a single load."""

from __future__ import annotations

import json

import pytest

from strata.catalog import all_jobs
from strata.concurrency import run_concurrently
from strata.layers import bronze
from strata.layers.landing import land_responses, read_rejections
from strata.sources.folders import Folder
from strata.sources.lake import Lake
from strata.streaming.loads import run_loads
from tests import awkward_shop
from tests.builders import make_df, add_record_numbers, response, write_datasets
from tests.support import assert_same_rows, to_sorted_rows

JOBS = [
    *(
        "land_api_snapshots",
        "rejected_api_responses",
        "hourly_run",
        "lake_reports",
        "bronze_orders",
        "customer_upsert",
    ),
    *("silver_orders", "silver_customers", "silver_products"),
    *("gold_customer_revenue", "gold_popular_products", "gold_category_revenue"),
]


def make_responses_df(spark, bodies_by_page):
    rows = [
        {**response("products", body), "response_no": page}
        for page, body in bodies_by_page.items()
    ]
    return make_df(spark, "api_responses", rows)


@pytest.mark.parametrize("name", JOBS)
def test_incremental_load_with_late_rows_matches_full_load(
    spark, shops, tmp_path, name
):
    job = all_jobs()[name]
    first_batch_dir = write_datasets(
        tmp_path,
        **{
            dataset: add_record_numbers(rows)[1::2]
            for dataset, rows in awkward_shop.DATASETS.items()
        },
    )

    def run_batches(batch_dirs):
        root = Lake(spark).folder.path
        return (
            [job(spark, data_dir, root) for data_dir in batch_dirs][-1]
            .drop("ingested_at", "merge_action")
            .toArrow()
        )

    assert_same_rows(
        *run_concurrently(
            spark,
            run_batches,
            [[first_batch_dir, shops["awkward"]], [shops["awkward"]]],
        )
    )


def test_refetched_page_clears_rejection_and_preserves_record_order(spark, lake):
    bodies_by_page = {
        page: json.dumps([{"id": page}, {"id": page + 1}]) for page in (-10, 0, 10)
    }
    for second_page_body, expected_rejections in [
        ("busy", [(0,)]),
        ("busy", [(0,)]),
        (bodies_by_page[0], []),
    ]:
        land_responses(
            make_responses_df(spark, {**bodies_by_page, 0: second_page_body}),
            lake.landing,
        )
        run_loads(bronze.load(lake, "products"))
        assert (
            to_sorted_rows(read_rejections(lake.landing).select("response_no"))
            == expected_rejections
        )
    bronze_rows = lake.table("bronze/products").read().orderBy("record_no").collect()
    assert [row.product_id for row in bronze_rows] == [-10, -9, 0, 1, 10, 11]


@pytest.mark.parametrize("renames_before_crash", [0, 1, 2])
def test_retry_after_crash_lands_each_page_exactly_once(
    spark, lake, monkeypatch, renames_before_crash
):
    def crash(*_):
        raise OSError("staged crash")

    responses_df = make_df(
        spark,
        "api_responses",
        [response("orders", f"[{pull_number}]", pull_number) for pull_number in (1, 2)],
    )
    side_effects = iter([Folder.publish_as] * renames_before_crash + [crash])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            Folder, "publish_as", lambda *folders: next(side_effects)(*folders)
        )
        land_responses(responses_df, lake.landing)
    land_responses(responses_df, lake.landing)
    assert to_sorted_rows(lake.landing.read("orders").select("raw_line")) == [
        ("1",),
        ("2",),
    ]
