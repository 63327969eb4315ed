"""Tests that streaming jobs converge to the batch result regardless of batching, arrival order and crashes."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from strata.layers.current import CurrentView, current_products
from strata.sources.lake import Lake
from strata.sources.scratch import new_scratch
from strata.sources.tables import Table
from strata.streaming.orders import (
    update_lateness,
    update_order_versions,
    update_sessions,
)
from strata.streaming.products import (
    stream_product_catalog,
    update_catalog,
    update_price_alerts,
)
from strata.streaming.pull_pricing import update_pull_revenue
from strata.streaming.sales import update_customer_revenue, update_daily_category_sales
from tests.builders import (
    add_file,
    make_df,
    add_record_numbers,
    order,
    product,
    pull_time,
    write_datasets,
)
from tests.support import to_sorted_rows

# Job name -> (update function, input names). Orders and products are streams; prices is a static DataFrame.
UPDATES = {
    "stream_order_dedup": (update_order_versions, ["orders"]),
    "stream_order_sessions": (update_sessions, ["orders"]),
    "stream_late_orders": (update_lateness, ["orders"]),
    "stream_customer_revenue": (update_customer_revenue, ["orders", "prices"]),
    "stream_daily_category_sales": (update_daily_category_sales, ["orders", "prices"]),
    "stream_product_catalog": (update_catalog, ["products"]),
    "stream_price_alerts": (update_price_alerts, ["products"]),
    "stream_same_pull_pricing": (update_pull_revenue, ["orders", "products"]),
}


def generate_high_churn_data(rng):
    """Generate order and product snapshots over a small set of keys, many of which change in every pull."""

    def make_random_order(pull):
        placed_at = pull_time(rng.choice([1, 1, 1, 3])) + timedelta(
            minutes=15 * rng.randrange(-12, 12)
        )
        lines = [
            (rng.choice([1, 2, 3, 9, None]), rng.choice([1, 2, -1, None]))
            for _ in range(rng.randrange(3))
        ]
        order_date = rng.choice([placed_at.isoformat()] * 8 + ["soon"])
        return order(
            rng.randrange(15 * pull),
            rng.choice([1, 1, 2, 3, 4 + pull, None]),
            lines,
            order_date,
            pull,
        )

    def make_random_product(pull):
        price = rng.choice([10.0, 11.0, 12.0, 8.0, 20.0, 0.0, None])
        return product(
            rng.randrange(1, 7), price, rng.choice(["a", "A", "b", None]), pull=pull
        )

    orders = [make_random_order(pull) for pull in range(1, 6) for _ in range(25)]
    duplicates = [{**row, "pulled_at": pull_time(5)} for row in rng.sample(orders, 20)]
    return {
        "orders": add_record_numbers(orders + duplicates),
        "products": add_record_numbers(
            [make_random_product(pull) for pull in range(1, 6) for _ in range(9)]
        ),
    }


def append_to_stream(lake, entity, rows):
    source_table = lake.table(f"feeds/{entity}")
    source_table.append(
        make_df(lake.spark, f"{entity[:-1]}_snapshots", rows).coalesce(1)
    )
    return source_table.read_stream()


class CrashingTable(Table):
    """Table that raises immediately after committing each micro-batch except the first."""

    def _publish(self, staging, retained, operation, batch=None):
        super()._publish(staging, retained, operation, batch)
        if batch and batch.number > 0:
            raise OSError("staged crash")


class CrashingLake(Lake):
    def table(self, name, partition_by=()):
        return CrashingTable(self.spark, (self.folder / name).path, partition_by)


def run_out_of_order(spark, snapshots, data_dir, job_name):
    """Run the job three times, each on a random third of the rows, to simulate late and partial pulls."""
    update_fn, input_names = UPDATES[job_name]
    lake, inputs = Lake(spark), {"prices": CurrentView(spark, data_dir).products}
    shuffled = {
        entity: random.Random(2).sample(rows, len(rows))
        for entity, rows in snapshots.items()
        if entity in input_names
    }
    for run_index in range(3):
        inputs |= {
            entity: append_to_stream(lake, entity, rows[run_index::3])
            for entity, rows in shuffled.items()
        }
        result = update_fn(lake, *(inputs[name] for name in input_names))
    return result


def run_with_crashes(spark, snapshots, data_dir, job_name):
    """Run the job twice. The second run uses different prices, and crashes and restarts after every commit."""
    update_fn, input_names = UPDATES[job_name]
    initial_prices_df = current_products(
        make_df(spark, "product_snapshots", snapshots["products"][:9])
    )
    lake, inputs = CrashingLake(spark), {"prices": initial_prices_df}
    inputs |= {
        entity: append_to_stream(lake, entity, rows[::2])
        for entity, rows in snapshots.items()
        if entity in input_names
    }
    update_fn(lake, *(inputs[name] for name in input_names))
    inputs |= {
        entity: append_to_stream(lake, entity, rows[1::2])
        for entity, rows in snapshots.items()
        if entity in input_names
    }
    inputs["prices"] = CurrentView(spark, data_dir).products
    for attempt in range(5):
        try:
            result = update_fn(lake, *(inputs[name] for name in input_names))
        except (StreamingQueryException, OSError) as error:
            assert "staged crash" in str(error)
        else:
            assert attempt > 0
            return result
    raise AssertionError("the restarts made no progress")


class CheckpointLossLake(Lake):
    def checkpoint(self, name, generation=0):
        return new_scratch(self.spark).path


def run_with_checkpoint_loss(spark, snapshots, data_dir, job_name):
    """Run the job twice. The second run starts without a checkpoint, so it reprocesses the first run's input."""
    update_fn, input_names = UPDATES[job_name]
    lake, inputs = CheckpointLossLake(spark), {
        "prices": CurrentView(spark, data_dir).products
    }
    for run_index in range(2):
        inputs |= {
            entity: append_to_stream(lake, entity, rows[run_index::2])
            for entity, rows in snapshots.items()
            if entity in input_names
        }
        result = update_fn(lake, *(inputs[name] for name in input_names))
    return result


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected test cases concurrently and yield the high-churn data directory and a future per case."""
    snapshots = generate_high_churn_data(random.Random(1))
    tmp_dir = tmp_path_factory.mktemp("restless")
    data_dir = write_datasets(
        tmp_dir,
        order_snapshots=snapshots["orders"],
        product_snapshots=snapshots["products"],
    )
    items = [item for item in request.session.items if "outcomes" in item.fixturenames]
    cases = [
        (item.callspec.params["name"], item.callspec.params["ordeal"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield data_dir, {
        (name, scenario): pool.submit(scenario, spark, snapshots, data_dir, name)
        for name, scenario in cases
    }
    pool.shutdown(cancel_futures=True)


def test_stream_ingests_new_files_without_reprocessing_old_ones(spark, lake, tmp_path):
    def refresh_catalog():
        catalog_df = stream_product_catalog(spark, str(tmp_path), lake.folder.path)
        return to_sorted_rows(catalog_df.select("product_id", "title", "copies"))

    processed_file = add_file(
        tmp_path, "product_snapshots", [product(1, title="newer", pull=2)]
    )
    assert refresh_catalog() == [(1, "newer", 1)]
    processed_file.write_text("spoiled on purpose")
    add_file(
        tmp_path,
        "product_snapshots",
        [product(1, title="older"), product(2, title="other")],
    )
    assert refresh_catalog() == refresh_catalog() == [(1, "newer", 2), (2, "other", 1)]


def test_stream_reads_dataset_partitioned_by_pull_time(spark, tmp_path):
    snapshots_df = make_df(
        spark,
        "product_snapshots",
        [product(1, title="newer", pull=3), product(1, pull=2)],
    )
    snapshots_df.write.partitionBy("pulled_at").parquet(
        str(tmp_path / "product_snapshots.parquet")
    )
    catalog_df = stream_product_catalog(spark, str(tmp_path))
    assert to_sorted_rows(catalog_df.select("title", "first_seen_at")) == [
        ("newer", pull_time(2))
    ]


def test_late_order_merges_sessions_and_its_earlier_version_splits_them(lake):
    def ingest_and_get_sizes(*orders):
        sessions_df = update_sessions(
            lake, append_to_stream(lake, "orders", list(orders))
        )
        return [
            row.total_orders for row in sessions_df.orderBy("first_order_at").collect()
        ]

    assert ingest_and_get_sizes(
        order(1, date="2024-03-01 10:00:00"), order(2, date="2024-03-01 11:00:00")
    ) == [1, 1]
    assert ingest_and_get_sizes(order(3, date="2024-03-01 10:30:00", pull=3)) == [3]
    assert ingest_and_get_sizes(order(3, date="2024-03-01 10:30:01", pull=2)) == [1, 2]


def test_price_and_category_updates_apply_to_previously_processed_orders(spark, lake):
    orders_stream = append_to_stream(lake, "orders", [order(1, 7, [(1, 2), (2, 1)])])

    def compute_totals(*products):
        prices_df = current_products(
            make_df(spark, "product_snapshots", list(products))
        )
        by_category_df = update_daily_category_sales(
            lake, orders_stream, prices_df
        ).select("category", "total_revenue")
        return to_sorted_rows(
            update_customer_revenue(lake, orders_stream, prices_df)
        ) + to_sorted_rows(by_category_df)

    assert compute_totals(product(1, 10.0, "tools")) == [
        (7, 1, 3, 20),
        (None, None),
        ("Tools", 20),
    ]
    assert compute_totals(product(1, 30.0, "toys"), product(2, 5.0, "toys")) == [
        (7, 1, 3, 65),
        ("Toys", 65),
    ]


def test_duplicate_order_versions_are_not_written(lake):
    for pull in (1, 2):
        update_order_versions(
            lake,
            append_to_stream(
                lake, "orders", [order(1, pull=pull), order(2, pull, pull=pull)]
            ),
        )
    versions_df = lake.table("live/order_versions").read(with_version=True)
    assert to_sorted_rows(versions_df.select("table_version", "order_id")) == [
        (1, 1),
        (1, 2),
        (2, 2),
    ]
