"""Test the hourly pipeline, its retries, and the CLI commands that run and inspect it."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from strata.audit.commits import latest_versions, summarize_commits
from strata.audit.files import summarize_storage_usage
from strata.cli import main
from strata.layers import bronze, silver
from strata.plans import hourly
from strata.sources.commit_logs import read_lake_log
from strata.sources.tables import Table
from strata.streaming.loads import run_loads
from tests.builders import make_df, response, write_datasets
from tests.support import to_sorted_rows


def make_pull_responses(pull_number, quantity):
    order = {"id": 1, "userId": 7, "products": [{"productId": 1, "quantity": quantity}]}
    return [
        response("orders", json.dumps([order]), pull_number),
        response("products", '[{"id": 1, "price": 2.5}]', pull_number),
    ]


def test_failed_stage_is_retried_once_then_blocks_downstream_stages():
    calls = []

    def make_stage(name, num_failures):
        def run():
            calls.append(name)
            if calls.count(name) <= num_failures:
                raise OSError(name)

        return run

    with pytest.raises(OSError, match="broken"):
        hourly.run_stages(
            {
                name: make_stage(name, n)
                for name, n in [("flaky", 1), ("broken", 2), ("last", 0)]
            },
            0,
        )
    assert calls == ["flaky", "flaky", "broken", "broken"]


def test_silver_failure_leaves_gold_unchanged_and_next_run_recovers(
    spark, lake, monkeypatch
):
    def raise_unavailable(_):
        raise OSError("unavailable")

    revenue_table = lake.table("gold/latest_customer_revenue")
    all_responses_df = make_df(
        spark, "api_responses", make_pull_responses(1, 2) + make_pull_responses(2, 4)
    )
    hourly.run_once(lake, make_df(spark, "api_responses", make_pull_responses(1, 2)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(silver.CLEANERS, "products", raise_unavailable)
        hourly.run_once(lake, all_responses_df, retry_delay=0)
    assert to_sorted_rows(revenue_table.read()) == [(7, 1, 2, Decimal("5.00"))]

    hourly.run_once(lake, all_responses_df)
    assert to_sorted_rows(revenue_table.read()) == [(7, 1, 4, Decimal("10.00"))]
    summary = to_sorted_rows(hourly.summarize_tables(lake))
    assert ("silver/orders", 2, 6, None) in summary

    hourly.run_once(lake, all_responses_df)
    assert to_sorted_rows(hourly.summarize_tables(lake)) == summary


def test_deduplicated_revenue_is_independent_of_batching_and_replays(spark, lake):
    revenue_table = lake.table("gold/latest_customer_revenue")
    expected = [(7, 1, 4, Decimal("10.00"))]
    hourly.run_once(
        lake,
        make_df(spark, "api_responses", make_pull_responses(1, 200_000)),
        dedupe=False,
    )
    hourly.run_once(lake, make_df(spark, "api_responses", make_pull_responses(2, 4)))
    assert to_sorted_rows(revenue_table.read()) == expected

    for checkpoint_name in ("first", "second"):
        run_loads(
            replace(
                bronze.load(lake, "orders"), checkpoint=lake.checkpoint(checkpoint_name)
            )
        )
    hourly.run_once(lake, None)
    assert lake.table("silver/orders").read().count() == 6
    assert to_sorted_rows(revenue_table.read()) == expected


def test_emptied_order_is_removed_from_gold_until_newer_snapshot_adds_lines(
    spark, lake
):
    def run_and_read_revenue(responses):
        hourly.run_once(lake, make_df(spark, "api_responses", responses))
        return to_sorted_rows(lake.table("gold/latest_customer_revenue").read())

    assert (
        run_and_read_revenue(
            [
                *make_pull_responses(1, 2),
                response("orders", '[{"id": 1, "userId": 7, "products": []}]', 3),
            ]
        )
        == []
    )
    assert run_and_read_revenue(make_pull_responses(2, 3)) == []
    assert run_and_read_revenue(make_pull_responses(4, 4)) == [
        (7, 1, 4, Decimal("10.00"))
    ]
    assert [
        lake.table(name).read().count()
        for name in ("silver/orders", "newest/order_lines")
    ] == [3, 1]


def test_cli_runs_pipeline_and_inspects_lake(spark, lake, tmp_path, capsys):
    def run_cli(*args):
        main(args)
        return capsys.readouterr().out

    root = lake.folder.path
    data_dir = write_datasets(
        tmp_path / "data",
        api_responses=make_pull_responses(1, 2) + make_pull_responses(2, 2),
    )
    assert run_cli("versions", root).count("missing") == 9
    hourly_args = (
        "hourly",
        root,
        "--responses",
        f"{data_dir}/api_responses.parquet",
        "--count-copies",
    )
    run_cli(*hourly_args, "--stages", "bronze", "landing")
    assert run_cli("versions", root).count("missing") == 6
    run_cli(*hourly_args)
    versions = run_cli("versions", root, "--count-copies")
    assert [
        versions.count(word) for word in ("missing", "STREAMING UPDATE", "WRITE")
    ] == [0, 4, 3]

    run_cli("hourly", root)
    assert "20.00" in run_cli("preview", root, "--count-copies")
    assert "20.00" not in run_cli("preview", root) and "5.00" in run_cli(
        "run", "top_products", root
    )


def test_run_command_writes_output_table(spark, shops, tmp_path, capsys):
    main(["jobs"])
    assert "top_products " in capsys.readouterr().out
    main(["run", "top_products", shops["awkward"], "--output", str(tmp_path / "top")])
    assert Table(spark, str(tmp_path / "top")).read().count() == 5
    with pytest.raises(SystemExit, match="no job"):
        main(["run", "nonsense", shops["awkward"]])
    with pytest.raises(SystemExit, match="no snapshot files"):
        main(["run", "stream_late_orders", str(tmp_path)])


def test_delta_logs_are_audited_in_place(lake):
    log_dir = Path(lake.folder.path, "gold/category_revenue/_delta_log")
    log_dir.mkdir(parents=True)
    commits = {
        9: [
            {"commitInfo": {"timestamp": 0, "operation": "CREATE"}},
            {"add": {"path": "a", "size": 5}},
        ],
        10: [
            {"commitInfo": {"timestamp": 1000, "operation": "WRITE"}},
            {"remove": {"path": "a", "size": 5}},
        ],
    }
    for version, actions in commits.items():
        (log_dir / f"{version:020}.json").write_text(
            "".join(json.dumps(action) + "\n" for action in actions)
        )
    (log_dir / "_last_checkpoint").write_text('{"version": 10}')

    log_df = read_lake_log(lake)
    assert to_sorted_rows(
        latest_versions(log_df, ["gold/category_revenue", "bronze/orders"]).drop("lake")
    ) == [
        ("bronze/orders", "missing", None, None, None),
        ("gold/category_revenue", "ok", 10, datetime(1970, 1, 1, 0, 0, 1), "WRITE"),
    ]
    assert to_sorted_rows(
        summarize_storage_usage(log_df).select("live_files", "removed_bytes")
    ) == [(0, 5)]


def test_file_metrics_for_native_tables_are_null_not_zero(spark, lake):
    lake.table("bronze/orders").append(spark.range(3))
    log_df = read_lake_log(lake)
    assert to_sorted_rows(summarize_storage_usage(log_df).drop("lake")) == [
        ("bronze/orders", *[None] * 6)
    ]
    commits_df = summarize_commits(log_df).select(
        "operation", "files_added", "files_removed"
    )
    assert to_sorted_rows(commits_df) == [("APPEND", None, None)]
