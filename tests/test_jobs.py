"""Test every job end to end, including on edge-case and empty input, and against its reference SQL where available."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from pathlib import Path

import pytest

from strata.catalog import all_jobs
from strata.sql import load_sql
from tests.support import assert_same_rows, run_sql

JOBS = all_jobs()
JOB_DOCS_PATH = Path(__file__).parents[1] / "docs/jobs.md"
SQL_PATHS = {
    name: f"{job.__module__.split('.')[1]}/{name}" for name, job in JOBS.items()
}
JOBS_WITH_SQL = [
    name
    for name, path in SQL_PATHS.items()
    if files("strata").joinpath(f"{path}.sql").is_file()
]

# Output schemas of jobs without reference SQL, as (key columns, non-key columns).
EXPECTED_SCHEMAS = {
    "land_api_snapshots": (
        "",
        "entity string, snapshot string, record_id bigint, field_count int, raw_line string",
    ),
    "lake_reports": (
        "",
        "report string, rank_no int, product_id bigint, title string, category string, price decimal(10,2), "
        "customer_id bigint, full_name string, city string, is_valid_email boolean, buyers bigint, "
        "total_quantity_sold bigint, total_orders bigint, total_revenue decimal(38,2), first_order_at timestamp, "
        "last_order_at timestamp, top_category string",
    ),
    "product_copurchase_rank": ("product_id bigint", "neighbours bigint, score double"),
    "product_communities": (
        "product_id bigint",
        "community_id bigint, community_size bigint, baskets bigint, inside_share double",
    ),
    "approx_category_reach": (
        "category string, period string",
        "line_count bigint, approx_orders bigint, approx_buyers bigint",
    ),
    "approx_rolling_buyers": (
        "sales_day date",
        "total_orders bigint, buyers_1d bigint, buyers_7d bigint, buyers_30d bigint",
    ),
    "approx_order_value_quantiles": (
        "month_start date",
        "total_orders bigint, p50 decimal(38,2), p90 decimal(38,2), p99 decimal(38,2)",
    ),
    "product_recommendations": (
        "customer_id bigint, rank_no int",
        "product_id bigint, score double, bought_later boolean",
    ),
    "customer_segments": (
        "customer_id bigint",
        "recency_days int, frequency bigint, spend decimal(38,2), segment int",
    ),
    "repeat_purchase_model": (
        "customer_id bigint",
        "prior_orders bigint, recency_days int, ordered_again boolean, probability double",
    ),
    "category_demand_forecast": (
        "category string, sales_day date",
        "actual_units bigint, forecast_units double",
    ),
    "product_category_model": (
        "product_id bigint",
        "data_split string, known_category string, predicted_category string",
    ),
    "unusual_order_scores": (
        "order_id bigint",
        "customer_id bigint, order_date timestamp, units bigint, order_value decimal(38,2), size_score double, "
        "value_score double, mix_score double, score double, main_reason string, needs_review boolean",
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, shops):
    """Yield a future for each selected case. Small jobs mostly wait on the scheduler, so they run concurrently."""

    def run_job(name, shop):
        df = JOBS[name](spark, shops[shop]).drop("ingested_at")
        return df.dtypes, df.toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["shop"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_job, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, shops, name, shop):
    expected = run_sql(load_sql(SQL_PATHS[name]), shops[shop])
    assert expected.num_rows > 0 or shop == "empty"
    _, actual = results[name, shop].result()
    assert_same_rows(actual, expected)


@pytest.mark.skipif(
    not JOB_DOCS_PATH.exists(), reason="a source distribution has no docs"
)
@pytest.mark.parametrize("shop", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_documented_columns(results, name, shop):
    section = JOB_DOCS_PATH.read_text().split(f"### `{name}`")[1].split("###")[0]
    dtypes, _ = results[name, shop].result()
    assert ", ".join(f"`{column}`" for column, _ in dtypes) in " ".join(section.split())
