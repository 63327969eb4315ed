"""Test that compacted snapshots produce the same reports as the full snapshot history."""

from __future__ import annotations

import pytest

from strata.layers.compaction import compact_snapshots
from strata.layers.gold import latest_order_lines
from strata.reports.customers import customer_profile
from strata.sources.datasets import read_snapshots, stream_snapshots
from tests import awkward_shop
from tests.builders import add_file, add_record_numbers
from tests.support import assert_same_rows


def test_incremental_compaction_preserves_report_results(spark, shops, tmp_path):
    source_dir = tmp_path / "full"
    compacted_dir = str(tmp_path / "compacted")
    for offset in (1, 0):
        for name in ("order_snapshots", "customer_snapshots", "product_snapshots"):
            add_file(
                source_dir,
                name,
                add_record_numbers(awkward_shop.DATASETS[name])[offset::2],
            )
        compact_snapshots(spark, str(source_dir), compacted_dir)

    order_ids = {row["id"] for row in awkward_shop.ORDERS} - {None}
    assert read_snapshots(spark, compacted_dir, "orders").count() == len(order_ids)
    for report in (latest_order_lines, customer_profile):
        assert_same_rows(report(spark, compacted_dir), report(spark, shops["awkward"]))
    with pytest.raises(FileNotFoundError):
        stream_snapshots(spark, compacted_dir, "orders")
