"""Tests for the landing, bronze, silver and gold layers, covering reruns and incremental loads."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.layers import bronze, gold, silver
from strata.layers.landing import land_api_snapshots, land_responses, read_rejections
from strata.streaming.loads import run_loads
from tests.builders import make_df, order, product, response, write_datasets
from tests.support import ask, get_executed_plan, to_sorted_rows, settings


def write_landing_file(lake, file_name, *records):
    """Write a JSON Lines file directly to the landing zone, simulating an external tool."""
    entity_dir = Path(lake.landing.folder.path, file_name.split("_")[0])
    entity_dir.mkdir(parents=True, exist_ok=True)
    (entity_dir / file_name).write_text(
        "".join(json.dumps(record) + "\n" for record in records)
    )
    return entity_dir / file_name


@pytest.mark.parametrize("shop", ["sample", "awkward"])
def test_landed_lines_match_api_response_elements(spark, shops, shop):
    expected = Counter()
    pages = ask(
        "SELECT entity, pulled_at, body FROM api_responses WHERE json_valid(body)",
        shops[shop],
    )
    for entity, pulled_at, body in pages:
        for element in json.loads(body) if body.lstrip().startswith("[") else []:
            fields = element if isinstance(element, dict) else None
            has_integer_id = (
                fields and type(fields.get("id")) is int and fields["id"] < 2**63
            )
            metadata = (
                fields["id"] if has_integer_id else None,
                None if fields is None else len(fields),
            )
            expected[
                entity, f"{entity}_{pulled_at:%Y%m%d_%H%M%S}", *metadata, repr(element)
            ] += 1
    landed_rows = to_sorted_rows(land_api_snapshots(spark, shops[shop]))
    assert (
        Counter((*row[:-1], repr(json.loads(row[-1]))) for row in landed_rows)
        == expected
    )


def test_landing_preserves_numeric_precision(spark, lake):
    numbers = "0.12345678901234567890123, 12345678.124999999999, 1e400, -1.50E-400, 123456789012345678901234567890, 7.0"
    body = f'[{{"id": 1, "values": [{numbers}], "text": "1.10 \\" 2.20", "1.5": {{"a": -0.0}}}}, {numbers}]'
    malformed = [
        response("orders", text) for text in ("[1.]", "[01.5]", "[{1.5: 2}]", "[1.5.5]")
    ]
    land_responses(
        make_df(spark, "api_responses", [response("orders", body), *malformed]),
        lake.landing,
    )
    (part_file,) = Path(lake.landing.folder.path).glob("orders/*/*/part-*")
    landed_records = [
        json.loads(line, parse_float=Decimal)
        for line in part_file.read_text().splitlines()
    ]
    assert repr(landed_records) == repr(json.loads(body, parse_float=Decimal))
    assert read_rejections(lake.landing).count() == len(malformed)


def test_landing_rerun_adds_only_new_pulls(spark, lake):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(lake.landing.folder.path).glob("orders/*/*/part-*")
        }

    initial = [
        response("orders", '[{"id": 1}]'),
        response("orders", "busy"),
        response("products", None),
    ]
    land_responses(make_df(spark, "api_responses", initial), lake.landing)
    mtimes_before = get_file_mtimes()
    land_responses(
        make_df(
            spark,
            "api_responses",
            [*initial, response("orders", '[{"id": 2}]', pull=0)],
        ),
        lake.landing,
    )

    assert mtimes_before and mtimes_before.items() < get_file_mtimes().items()
    assert to_sorted_rows(lake.landing.read("orders").drop("file_split")) == [
        ("orders_20240219_023000.json", '{"id":2}'),
        ("orders_20240310_023000.json", '{"id":1}'),
    ]
    rejections_df = read_rejections(lake.landing).select("response_no", "reason")
    assert to_sorted_rows(rejections_df) == [(2, "not_an_array"), (3, "no_body")]


def test_landing_skips_pull_already_written_by_external_tool(spark, lake):
    write_landing_file(lake, "orders_20240310_023000.json", 1)
    land_responses(
        make_df(
            spark, "api_responses", [response("orders", f"[{n}]", n) for n in (1, 2)]
        ),
        lake.landing,
    )
    assert to_sorted_rows(lake.landing.read("orders").select("raw_line")) == [
        ("1",),
        ("2",),
    ]


def test_record_order_is_preserved_across_part_files_and_splits(spark, lake):
    pages = [
        {
            **response(
                "products",
                json.dumps([{"id": 50 * page + index} for index in range(50)]),
            ),
            "response_no": page,
        }
        for page in sorted(range(24), key=lambda page: page * 7 % 24)
    ]
    split_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "700",
    }
    with settings(spark, split_conf):
        land_responses(make_df(spark, "api_responses", pages), lake.landing)
        run_loads(bronze.load(lake, "products"))
    rows = lake.table("bronze/products").read().orderBy("record_no").collect()
    assert [row.product_id for row in rows] == list(range(1200))
    assert (
        len({row.record_no.page for row in rows}) > 1
        and len({row.record_no.offset for row in rows}) > 1
    )


def test_files_are_ingested_once_with_one_timestamp_per_batch(lake):
    def load_products():
        run_loads(bronze.load(lake, "products"))
        run_loads(silver.load(lake, "products"))
        return lake.table("silver/products").read().orderBy("product_id").collect()

    assert load_products() == []
    processed_file = write_landing_file(
        lake, "products_20240101_000000.json", {"id": 1}
    )
    write_landing_file(lake, "products_20240101_010000.json", {"id": 2})
    first, second = load_products()
    assert (
        first.ingested_at == second.ingested_at and first.pulled_at < second.pulled_at
    )

    processed_file.write_text('{"id": 99}\n')
    assert load_products() == [first, second]
    write_landing_file(lake, "products_20230101_000000.json", {"id": 3})
    *existing_rows, third = load_products()
    assert (
        existing_rows == [first, second]
        and third.product_id == 3
        and third.ingested_at > first.ingested_at
    )


def test_bronze_excludes_passwords_and_coordinates(lake):
    # Dummy password, not a real credential.
    record = {
        "id": 1,
        "password": "made-up-secret",
        "address": {"city": "x", "geolocation": {"lat": "59.91"}},
    }
    write_landing_file(lake, "customers_20240101_000000.json", record, [record])
    run_loads(bronze.load(lake, "customers"))
    bronze_rows = lake.table("bronze/customers").read().collect()
    assert (
        len(bronze_rows) == 2
        and "made-up-secret" not in str(bronze_rows)
        and "59.91" not in str(bronze_rows)
    )


def test_rate_limit_splits_batches_without_changing_rows(lake):
    for hour in range(3):
        write_landing_file(
            lake,
            f"orders_20240101_0{hour}0000.json",
            {"id": 1, "products": [{"quantity": hour}]},
        )
    run_loads(bronze.load(lake, "orders", maxFilesPerTrigger="1"))
    df = lake.table("bronze/orders").read(with_version=True)
    assert (
        to_sorted_rows(df.select("quantity"))
        == to_sorted_rows(df.select("table_version"))
        == [(0,), (1,), (2,)]
    )


@pytest.mark.parametrize(
    "job",
    [
        bronze.bronze_orders,
        silver.silver_products,
        gold.gold_category_revenue,
        gold.priced_order_lines,
    ],
)
def test_job_rerun_is_idempotent(spark, shops, lake, job):
    first_run_rows = to_sorted_rows(job(spark, shops["awkward"], lake.folder.path))
    assert (
        to_sorted_rows(job(spark, shops["awkward"], lake.folder.path)) == first_run_rows
    )


def test_silver_skips_pulls_already_backfilled_by_gold(spark, shops, lake):
    gold.gold_category_revenue(spark, shops["awkward"], lake.folder.path)
    backfilled_count = lake.table("silver/products").read().count()
    assert (
        silver.silver_products(spark, shops["awkward"], lake.folder.path).count()
        == backfilled_count
    )


def test_month_filter_on_priced_lines_uses_partition_pruning(spark, shops):
    february_df = gold.priced_order_lines(spark, shops["awkward"]).filter(
        "order_year = 2024 AND order_month = 2"
    )
    assert "DataFilters: []" in get_executed_plan(february_df)


# Small dataset with known totals: the customer and lines of each order, and product prices by category.
ORDERS = {
    1: (1, [(1, 4), (2, 1), (3, 6)]),
    2: (1, [(2, 4), (1, 10), (5, 2)]),
    3: (2, [(1, 2), (9, 1)]),
    4: (3, [(1, 4)]),
    5: (3, [(7, 1), (8, 1)]),
    6: (4, [(10, 2), (12, 3)]),
    7: (8, [(18, 1)]),
}
PRICES = {
    "coats": {1: 109.95, 2: 22.3, 3: 55.99},
    "rings": {5: 695.0, 7: 9.99, 8: 10.99},
    "drives": {9: 64.0, 10: 109.0, 12: 114.0},
    "shirts": {18: 9.85},
}


def write_repeated_pulls(data_dir, num_pulls):
    """Write `num_pulls` identical snapshots of the ORDERS and PRICES data."""
    orders = [
        order(order_id, *fields, pull=pull)
        for pull in range(num_pulls)
        for order_id, fields in ORDERS.items()
    ]
    products = [
        product(product_id, price, category, pull=pull)
        for pull in range(num_pulls)
        for category, prices in PRICES.items()
        for product_id, price in prices.items()
    ]
    return write_datasets(data_dir, order_snapshots=orders, product_snapshots=products)


@pytest.mark.parametrize(
    ("times", "by_customer", "by_product", "by_category"),
    [
        (1, (5, 2, 27, "3376.74"), (10, 4, 20, "2199.00"), (4, 4, 31, "2646.44")),
        (3, (5, 2, 243, "30390.66"), (30, 4, 60, "6597.00"), (4, 4, 279, "23817.96")),
        (
            12,
            (5, 2, 3888, "486250.56"),
            (120, 4, 240, "26388.00"),
            (4, 4, 4464, "381087.36"),
        ),
    ],
)
def test_duplicate_snapshots_inflate_gold_aggregates(
    spark, tmp_path, times, by_customer, by_product, by_category
):
    def summarize(df, units_col):
        max_revenue = F.max("total_revenue").cast("string")
        return tuple(
            df.agg(
                F.count("*"), F.max("total_orders"), F.max(units_col), max_revenue
            ).first()
        )

    data_dir = write_repeated_pulls(tmp_path, times)
    assert (
        summarize(gold.gold_customer_revenue(spark, data_dir), "total_items")
        == by_customer
    )
    assert (
        summarize(gold.gold_popular_products(spark, data_dir), "total_quantity_sold")
        == by_product
    )
    assert (
        summarize(gold.gold_category_revenue(spark, data_dir), "total_units_sold")
        == by_category
    )


@pytest.mark.parametrize("times", [1, 12])
def test_latest_customer_revenue_deduplicates_repeated_pulls(spark, tmp_path, times):
    revenue_df = gold.sort_gold_table(
        gold.latest_customer_revenue(spark, write_repeated_pulls(tmp_path, times))
    )
    assert revenue_df.collect() == [
        (1, 2, 27, Decimal("3376.74")),
        (4, 1, 5, Decimal("560.00")),
        (3, 2, 6, Decimal("460.78")),
        (2, 1, 3, Decimal("283.90")),
        (8, 1, 1, Decimal("9.85")),
    ]
