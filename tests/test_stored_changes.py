"""Tests for the table state persisted by merge, restatement and quarantine jobs."""

from __future__ import annotations

from datetime import date

from strata.changes.merges import customer_upsert, synchronize, upsert
from strata.changes.restatement import daily_revenue_restatement
from strata.quality.quarantine import (
    quarantine_customers_products,
    quarantine_order_lines,
)
from tests.builders import customer, order, product, write_datasets
from tests.support import ask, to_sorted_rows

TARGET_ROWS = [(1, "same"), (2, "old"), (3, None), (4, "gone")]
SOURCE_ROWS = [(1, "same"), (2, None), (3, None), (5, "new")]


def test_upsert_keeps_unmatched_and_newer_target_rows_and_is_idempotent(spark, lake):
    def make_snapshot_df(rows, pull):
        schema = "key int, value string, pulled_at int, record_no int"
        return spark.createDataFrame([(*row, pull, 0) for row in rows], schema)

    table = lake.table("t")
    table.overwrite(make_snapshot_df(TARGET_ROWS, 1))
    expected_diff = [(2, None, "updated"), (4, "gone", "kept"), (5, "new", "inserted")]
    assert (
        to_sorted_rows(upsert(table, make_snapshot_df(SOURCE_ROWS, 3), ["key"]))
        == expected_diff
    )
    assert to_sorted_rows(upsert(table, make_snapshot_df(SOURCE_ROWS, 3), ["key"])) == [
        (4, "gone", "kept")
    ]
    upsert(table, make_snapshot_df([(1, "late")], 2), ["key"])
    assert to_sorted_rows(table.read().select("key", "value")) == sorted(
        [*SOURCE_ROWS, (4, "gone")]
    )


def test_synchronize_deletes_unmatched_target_rows_and_is_idempotent(spark, lake):
    table = lake.table("t")
    source_df = spark.createDataFrame(SOURCE_ROWS, "key int, value string")
    table.overwrite(spark.createDataFrame(TARGET_ROWS, source_df.schema))
    assert (4, "gone", "deleted") in to_sorted_rows(
        synchronize(table, source_df, ["key"])
    )
    assert to_sorted_rows(synchronize(table, source_df, ["key"])) == []
    assert to_sorted_rows(table.read()) == SOURCE_ROWS


def test_customer_upsert_merges_into_existing_table(spark, lake, tmp_path):
    def merge(subdir, *customers):
        data_dir = write_datasets(tmp_path / subdir, customer_snapshots=list(customers))
        return to_sorted_rows(
            customer_upsert(spark, data_dir, lake.folder.path).select(
                "customer_id", "city", "merge_action"
            )
        )

    assert merge("first", customer(1), customer(2, pull=2)) == [
        (1, "Oslo", "kept"),
        (2, "Oslo", "inserted"),
    ]
    assert merge("second", customer(2, city="rome", pull=3)) == [
        (1, "Oslo", "kept"),
        (2, "Rome", "updated"),
    ]


def test_restatement_overwrites_only_changed_days(spark, lake, tmp_path):
    orders = [
        *(order(day, date=f"2024-03-0{day}") for day in (1, 2, 3)),
        order(1, date="2024-03-01", pull=2),
        order(2, lines=[(1, 5)], date="2024-03-02", pull=2),
        order(3, date="2024-03-04", pull=2),
    ]
    data_dir = write_datasets(
        tmp_path / "data", order_snapshots=orders, product_snapshots=[product(1)]
    )
    report_df = daily_revenue_restatement(spark, data_dir, lake.folder.path)
    assert to_sorted_rows(report_df.selectExpr("day(sales_day)", "restated")) == [
        (1, False),
        (2, True),
        (3, True),
        (4, True),
    ]
    expected = [
        (date(2024, 3, 1), 1, 10),
        (date(2024, 3, 2), 5, 50),
        (date(2024, 3, 4), 1, 10),
    ]
    assert to_sorted_rows(lake.table("history/daily_revenue").read()) == expected
    assert (
        to_sorted_rows(
            report_df.select("sales_day", "new_units", "new_revenue").dropna()
        )
        == expected
    )


def test_every_order_line_is_accepted_or_rejected_but_not_both(spark, shops, lake):
    rejected_df = quarantine_order_lines(
        spark, shops["awkward"], lake.folder.path
    ).filter("line_no > 0")
    key_cols = ["record_no", "line_no"]
    combined_df = (
        lake.table("clean/orders")
        .read()
        .select(key_cols)
        .union(rejected_df.select(key_cols))
    )
    assert to_sorted_rows(combined_df) == ask(
        "SELECT record_no, line_no FROM landed_order_lines", shops["awkward"]
    )


def test_every_record_is_accepted_or_rejected_and_no_password_is_stored(
    spark, shops, lake
):
    rejected = quarantine_customers_products(
        spark, shops["awkward"], lake.folder.path
    ).collect()
    for entity in ("customers", "products"):
        stored = lake.table(f"clean/{entity}").read().collect() + [
            row for row in rejected if row.entity == entity
        ]
        expected = ask(
            f"SELECT record_no FROM landed_records WHERE entity = '{entity}' AND NOT blank",
            shops["awkward"],
        )
        assert sorted((row.record_no,) for row in stored) == expected
        assert "not-a-real-one" not in str(stored)
