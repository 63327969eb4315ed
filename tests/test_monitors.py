"""Tests for the monitoring and change analysis jobs, using small datasets with hand-computed results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

from strata.audit.timeliness import missed_hourly_runs
from strata.changes.bridge import revenue_bridge
from strata.changes.prices import price_change_impact
from strata.quality.anomalies import daily_sales_anomalies
from strata.quality.pulls import pull_completeness
from strata.quality.repair import repaired_order_lines
from tests.builders import commit, landed, order, product, pull_time, write_datasets
from tests.support import assert_same_rows, to_sorted_rows


def test_completeness_flags_pull_missing_over_ten_percent_of_keys(spark, tmp_path):
    keys_by_pull = {1: range(10), 2: [*range(9), 0, None], 3: range(4), 4: range(11)}
    products = [
        product(key, pull=pull) for pull, keys in keys_by_pull.items() for key in keys
    ]
    report_df = pull_completeness(
        spark, write_datasets(tmp_path, product_snapshots=products)
    )
    assert [row[2:] for row in to_sorted_rows(report_df)] == [
        (10, 0, 10, 10, 0, 0, False),
        (11, 1, 9, 0, 0, 1, False),
        (4, 0, 4, 0, 0, 5, True),
        (11, 0, 11, 1, 6, 0, False),
    ]


def test_anomalies_flag_zero_sales_and_spikes_but_not_weekly_seasonality(
    spark, tmp_path
):
    def get_line_count(age):
        return {3: 0, 10: 100}.get(age, 100 if age % 7 == 0 else 25)

    orders = [
        order(
            age,
            lines=[(1, 1)] * get_line_count(age),
            date=(pull_time(1) - timedelta(days=age)).isoformat(),
        )
        for age in range(1, 80)
    ]
    data_dir = write_datasets(
        tmp_path, order_snapshots=orders, product_snapshots=[product(1)]
    )
    assert to_sorted_rows(
        daily_sales_anomalies(spark, data_dir).filter("score != 0")
    ) == [
        ("Tools", date(2024, 2, 29), 100, 25, 15.0, True),
        ("Tools", date(2024, 3, 7), 0, 25, -5.0, True),
    ]


def test_repair_accepts_only_lossless_integer_casts(spark, tmp_path):
    # All IDs except the last intentionally have the wrong type.
    product_ids = [
        "7",
        12345678.0,
        "9007199254740993",
        9007199254740993.0,
        7.5,
        "seven",
        "",
        True,
        [7],
        None,
        8,
    ]
    record = {
        "id": 1,
        "userId": 2,
        "products": [{"productId": key, "quantity": "3"} for key in product_ids],
    }
    data_dir = write_datasets(
        tmp_path, landed_orders=landed("orders.json", json.dumps(record))
    )
    repaired_df = repaired_order_lines(spark, data_dir).select(
        "line_no", "product_id", "quantity"
    )
    assert to_sorted_rows(repaired_df) == [
        (1, 7, 3),
        (2, 12345678, 3),
        (3, 9007199254740993, 3),
    ]


def test_revenue_bridge_counts_each_driver_once(spark, tmp_path):
    orders = [
        order(1, lines=[(1, 3)]),
        order(1, lines=[(1, 2)], pull=2),
        order(2, lines=[(1, 5), (9, 1)], pull=2),
    ]
    products = [product(1, 10.0, "tools"), product(1, 11.0, "toys", pull=2)]
    bridge_df = revenue_bridge(
        spark,
        write_datasets(tmp_path, order_snapshots=orders, product_snapshots=products),
    )
    assert to_sorted_rows(bridge_df) == [
        (None, 0, 0, 0, 0, 0, 0),
        ("Tools", 30, -30, 0, 0, 0, 0),
        ("Toys", 0, 30, 3, -11, 55, 77),
    ]


def test_price_change_impact_controls_for_overall_sales_growth(spark, tmp_path):
    units_by_day = {
        "2024-03-01": (999, 0),
        "2024-03-02": (40, 60),
        "2024-04-26": (30, 270),
        "2024-04-27": (999, 0),
    }
    orders = [
        order(
            order_id,
            lines=[(1, product_units), (2, other_units), (1, -5)],
            date=day,
            pull=4,
        )
        for order_id, (day, (product_units, other_units)) in enumerate(
            units_by_day.items()
        )
    ]
    products = [
        product(1, 10.0),
        product(1, 20.0, pull=2),
        product(2, 10.0),
        product(2, 10.49, pull=2),
    ]
    impact_df = price_change_impact(
        spark,
        write_datasets(tmp_path, order_snapshots=orders, product_snapshots=products),
    )
    metrics_df = impact_df.select(
        "product_id", "units_before", "units_after", "share_factor", "elasticity"
    )
    assert_same_rows(metrics_df, [(1, 40, 30, 0.25, -2.0)])


def test_price_change_impact_does_not_treat_unobserved_days_as_zero_sales(
    spark, tmp_path
):
    orders = [order(1, lines=[(1, 7)], date="2024-03-29", pull=3)]
    products = [product(1, 10.0 * pull, pull=pull) for pull in (1, 2, 3)]
    impact_df = price_change_impact(
        spark,
        write_datasets(tmp_path, order_snapshots=orders, product_snapshots=products),
    )
    metrics_df = impact_df.select(
        "new_price", "days_before", "days_after", "units_before", "units_after"
    )
    assert to_sorted_rows(metrics_df) == [(20, 28, 20, 7, 0), (30, 28, 0, 7, None)]


def test_outage_report_distinguishes_failed_runs_from_missing_runs(spark, tmp_path):
    commit_hours = {
        "bronze/orders": [0, 1, 3, 5, 6],
        "gold/category_revenue": [0, 1, 5],
    }
    commit_log = [
        line
        for table, hours in commit_hours.items()
        for version, hour in enumerate(hours)
        for line in commit(
            "a",
            table,
            version,
            json.dumps({"commitInfo": {"timestamp": hour * 3_600_000 + 1}}),
        )
    ]
    assert to_sorted_rows(
        missed_hourly_runs(spark, write_datasets(tmp_path, commit_log=commit_log))
    ) == [
        ("a", datetime(1970, 1, 1, 2), datetime(1970, 1, 1, 5), 3, 1),
        ("a", datetime(1970, 1, 1, 6), datetime(1970, 1, 1, 7), 1, 1),
    ]
