"""Tests for the reports, using a small dataset with hand-computed results."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from strata.catalog import all_jobs
from tests.builders import (
    commit,
    customer,
    landed,
    order,
    product,
    pull_time,
    write_datasets,
)
from tests.support import assert_same_rows

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
COMMIT_SECONDS = {
    "bronze/orders": [1, 2, 9],
    "silver/orders": [2],
    "gold/customer_revenue": [1, 5],
}
FILE = "orders_20240101_000000.json"

# Revenue at the latest prices is 20 + 60 for product 1, 5 + 10 for product 2, and 4 + 1 for product 3.
DATASETS = {
    "product_snapshots": [
        product(1, 8.0, "tools"),
        product(1, 8.0, "TOOLS", pull=2),
        product(1, 10.0, "tools", pull=3),
        product(2, 5.0, "tools"),
        product(3, 1.0, "toys"),
    ],
    "customer_snapshots": [
        customer(1, city="rome"),
        customer(1, city="oslo", pull=2),
        customer(2, city="OSLO"),
    ],
    "order_snapshots": [
        order(1, 1, [(1, 99)], "2023-12-31"),
        order(1, 1, [(1, 2)], "2023-12-31", pull=2),
        order(2, 1, [(1, 6), (3, 4)], "2023-12-31T23:30:00-01:00"),
        order(3, 2, [(2, 1)], "2024-01-01"),
        order(4, 2, [(2, 2)], "2024-03-02"),
        order(5, 9, [(3, 1)], "2024-01-20"),
    ],
    "landed_orders": landed(
        FILE,
        '{"id": 1, "userId": "7", "date": null, "products": [{"productId": 1}, {"productId": 2}], "__v": 0}',
        '{"id": 2, "userId": 7.0, "date": 5, "products": []}',
        "not JSON",
    ),
    "commit_log": [
        line
        for table, seconds in COMMIT_SECONDS.items()
        for version, second in enumerate(seconds)
        for line in commit(
            "a",
            table,
            version,
            json.dumps({"commitInfo": {"timestamp": 1000 * second}}),
        )
    ],
}


def at(second):
    return datetime(1970, 1, 1, 0, 0, second)


EXPECTED_ROWS = {
    "calendar_revenue_rollup": [
        ("day", 2023, 12, 31, 1, 1, 2, 20),
        ("day", 2024, 1, 1, 2, 2, 11, 69),
        ("day", 2024, 1, 20, 1, 1, 1, 1),
        ("day", 2024, 3, 2, 1, 1, 2, 10),
        ("month", 2023, 12, None, 1, 1, 2, 20),
        ("month", 2024, 1, None, 3, 3, 12, 70),
        ("month", 2024, 3, None, 1, 1, 2, 10),
        ("year", 2023, None, None, 1, 1, 2, 20),
        ("year", 2024, None, None, 4, 3, 14, 80),
        ("all", None, None, None, 5, 3, 16, 100),
    ],
    "category_monthly_growth": [
        ("Tools", DECEMBER, 20, None, None, 20),
        ("Tools", JANUARY, 65, 20, 3.25, 65),
        ("Tools", MARCH, 10, None, None, 75),
        ("Toys", JANUARY, 5, None, None, 5),
    ],
    "cohort_retention": [
        (DECEMBER, 0, 1, 1, 1.0),
        (DECEMBER, 1, 1, 1, 1.0),
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 2, 1, 2, 0.5),
    ],
    "product_abc_classes": [
        (1, 80, 1, 0.8, "A"),
        (2, 15, 2, 0.95, "B"),
        (3, 5, 3, 1.0, "C"),
    ],
    "product_history": [
        (1, 1, "Thing", "Tools", 8, pull_time(1), pull_time(3), False),
        (1, 2, "Thing", "Tools", 10, pull_time(3), None, True),
        (2, 1, "Thing", "Tools", 5, pull_time(1), None, True),
        (3, 1, "Thing", "Toys", 1, pull_time(1), None, True),
    ],
    "top_products_per_category": [
        (DECEMBER, "Tools", 1, 1, 2, 20),
        (JANUARY, "Tools", 1, 1, 6, 60),
        (JANUARY, "Tools", 2, 2, 1, 5),
        (JANUARY, "Toys", 1, 3, 5, 5),
        (MARCH, "Tools", 1, 2, 2, 10),
    ],
    "city_revenue": [
        ("Oslo", "Tools", 2, 4, 95),
        ("Oslo", "Toys", 1, 1, 4),
        (None, "Toys", 1, 1, 1),
    ],
    "schema_drift_report": [
        ("orders", FILE, "userId", "wrong_type", 2),
        ("orders", FILE, "date", "null", 1),
        ("orders", FILE, "products.quantity", "absent", 1),
        ("orders", FILE, "__v", "undeclared", 1),
    ],
    "layer_freshness_lag": [
        ("a", 0, at(1), at(2), at(5), 4000),
        ("a", 1, at(2), at(2), at(5), 3000),
        ("a", 2, at(9), None, None, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_expected_rows(spark, tmp_path, name):
    assert_same_rows(
        all_jobs()[name](spark, write_datasets(tmp_path, **DATASETS)),
        EXPECTED_ROWS[name],
    )
