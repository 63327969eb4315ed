"""Test the column functions for dates, prices, bands and names."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.bands import PRICE_BANDS, RATING_BANDS, Bands
from strata.functions.dates import (
    parse_instant,
    snapshot_file_name,
    snapshot_time,
    utc_day,
)
from strata.functions.money import to_price
from strata.layers.current import current_customers
from tests.builders import customer, make_df
from tests.support import to_sorted_rows, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Yield a helper that checks a column function against ``{input: expected}`` cases, with ANSI mode on and off."""

    def check_cases(column_fn, input_type, cases):
        input_df = spark.createDataFrame(
            list(enumerate(cases)), f"place int, value {input_type}"
        )
        output_rows = to_sorted_rows(
            input_df.select("place", column_fn(F.col("value")))
        )
        assert {
            value: output for value, (_, output) in zip(cases, output_rows)
        } == cases

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield check_cases


def test_parses_iso_timestamps_to_utc(check):
    cases = {
        "2024-05-17T09:41:07.000Z": datetime(2024, 5, 17, 9, 41, 7),
        "2024-05-17T09:41:07+05:30": datetime(2024, 5, 17, 4, 11, 7),
        "2024-05-17T09:41:07-0800": datetime(2024, 5, 17, 17, 41, 7),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-05-17T09:41:07.123456789": datetime(2024, 5, 17, 9, 41, 7, 123456),
        "  2024-02-29 ": datetime(2024, 2, 29),
    }
    check(parse_instant, "string", cases)


def test_invalid_timestamps_parse_to_null(check):
    invalid_texts = [
        "2023-02-29",
        "2024-5-7",
        "2024",
        "09:41:07",
        "17/05/2024",
        "2024-05-17T09:41:07 PST",
        "now",
        "",
    ]
    near_misses = [
        "2024-05-17T9:4:7.000000Z",
        "2024-05-17T09:41:07.00 Z",
        "2024-05-17T24:41:07.000Z",
        "\t2024-05-17",
    ]
    check(parse_instant, "string", dict.fromkeys([*invalid_texts, *near_misses, None]))


def test_day_boundary_is_utc_midnight(check):
    cases = {
        "2024-05-17T00:00:00Z": date(2024, 5, 17),
        "2024-05-16T23:59:59.999999Z": date(2024, 5, 16),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    check(lambda text: utc_day(parse_instant(text)), "string", cases)


def test_snapshot_file_name_uses_utc_timestamp(check):
    cases = {"2024-03-10T02:30:59.9Z": "orders_20240310_023059.json"}
    check(
        lambda text: snapshot_file_name(F.lit("orders"), parse_instant(text)),
        "string",
        cases,
    )


def test_snapshot_time_is_parsed_from_file_name(check):
    invalid_timestamps = ["orders_20240230_000000.json", "orders_20240310_240000.json"]
    invalid_formats = [
        "orders_20240310_023059.json.gz",
        "2024-03-10",
        "20240310_023059.json",
        "10:15:00.json",
    ]
    cases = {
        "a_b_20240310_023059.json": datetime(2024, 3, 10, 2, 30, 59),
        **dict.fromkeys(invalid_timestamps + invalid_formats),
    }
    check(snapshot_time, "string", cases)


def test_prices_round_half_up_and_overflow_to_null(check):
    in_range = {
        2.675: "2.68",
        10.005: "10.01",
        -1.005: "-1.01",
        695.0: "695.00",
        99999999.994: "99999999.99",
    }
    null_cases = dict.fromkeys([99999999.995, 123456789.99, float("inf"), None])
    check(
        to_price,
        "double",
        {**{price: Decimal(text) for price, text in in_range.items()}, **null_cases},
    )


def test_band_lower_bounds_are_inclusive(check):
    prices = {
        -1.0: "Budget",
        19.99: "Budget",
        20.0: "Mid-Range",
        99.99: "Mid-Range",
        100.0: "Premium",
        None: "Premium",
    }
    ratings = {
        2.49: "Poor",
        2.5: "Average",
        3.5: "Good",
        4.49: "Good",
        4.5: "Excellent",
        None: "Poor",
    }
    check(PRICE_BANDS.label, "double", prices)
    check(RATING_BANDS.label, "double", ratings)


@pytest.mark.parametrize("starts", [(1,), (2, 1), (1, 1)])
def test_bands_reject_invalid_lower_bounds(starts):
    with pytest.raises(ValueError):
        Bands(("low", "middle", "high"), starts, if_null="low")


def test_names_are_title_cased_and_valid_emails_require_at_sign(spark):
    # Synthetic customer data.
    rows = [
        customer(1, "o'neil", "MC-DONALD  jr", " éast\tport", email="@"),
        customer(2, None, "lee", None, email="x.example.test"),
        customer(3, "", "", ""),
    ]
    cleaned_df = current_customers(make_df(spark, "customer_snapshots", rows))
    assert to_sorted_rows(
        cleaned_df.select(
            "customer_id", "first_name", "full_name", "city", "is_valid_email"
        )
    ) == [
        (1, "o'neil", "O'neil Mc-donald  Jr", " Éast\tport", True),
        (2, None, None, None, False),
        (3, "", " ", "", None),
    ]
