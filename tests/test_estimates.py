"""Test approximate aggregations against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from strata.estimates.distributions import (
    QUANTILES,
    approx_heavy_keys,
    approx_order_value_quantiles,
)
from strata.estimates.reach import approx_category_reach, approx_rolling_buyers
from strata.sql import load_sql
from tests.builders import order, product, write_datasets
from tests.support import to_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "busy"])
def data(request, shops, tmp_path_factory):
    """Return a data directory. The "busy" case has enough distinct daily buyers to force the sketches to approximate."""
    if request.param != "busy":
        return shops[request.param]
    orders = [
        order(
            order_id,
            order_id * 7 % 45_001,
            [(1, order_id * 13 % 50_021)],
            f"2024-03-0{order_id % 3 + 1}",
        )
        for order_id in range(60_000)
    ]
    return write_datasets(
        tmp_path_factory.mktemp("busy"),
        order_snapshots=orders,
        product_snapshots=[product(1, 0.07)],
    )


@pytest.mark.parametrize(
    ("job", "truth", "exact_columns"),
    [
        (approx_category_reach, "exact_category_reach", 3),
        (approx_rolling_buyers, "exact_rolling_buyers", 2),
    ],
)
def test_distinct_counts_are_within_five_percent(
    spark, data, job, truth, exact_columns
):
    expected = [
        (
            *row[:exact_columns],
            *(pytest.approx(count, rel=0.05, abs=2) for count in row[exact_columns:]),
        )
        for row in to_sorted_rows(run_sql(load_sql(f"estimates/{truth}"), data))
    ]
    assert to_sorted_rows(job(spark, data)) == expected


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    values_by_month = dict(
        to_sorted_rows(run_sql(load_sql("estimates/monthly_order_values"), data))
    )
    rows = to_sorted_rows(approx_order_value_quantiles(spark, data))
    assert {row[0]: row[1] for row in rows} == {
        month: len(values_by_month[month]) for month in values_by_month
    }
    for month, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = bisect_left(values_by_month[month], estimate) + 1
            max_rank = bisect_right(values_by_month[month], estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_detects_heavy_key_at_threshold_in_long_tailed_data(spark, tmp_path):
    customer_ids = [
        -1 if i % 200 == 0 else -2 if i % 200 == 1 and i > 1 else i
        for i in range(20_000)
    ]
    orders = [
        order(i, customer_id, [(i, 1)]) for i, customer_id in enumerate(customer_ids)
    ]
    heavy_keys_df = approx_heavy_keys(
        spark, write_datasets(tmp_path, order_snapshots=orders)
    )
    assert to_sorted_rows(heavy_keys_df) == [("customers", -1, 100, 20_000)]
