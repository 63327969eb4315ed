"""The command line: ``python -m strata <command>``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from strata.audit.commits import latest_versions
from strata.catalog import all_jobs
from strata.layers.gold import sort_gold_table
from strata.plans.hourly import RETRY_DELAY_SECONDS, STAGE_NAMES, run_stages, stages
from strata.schemas import GOLD_TABLES, get_gold_table_path, list_lake_tables
from strata.session import build_session
from strata.sources.commit_logs import read_lake_log
from strata.sources.lake import Lake
from strata.sources.tables import Table


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strata").setLevel(logging.INFO)
    try:
        options.command(options)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error


def hourly(options: argparse.Namespace) -> None:
    """Land new pulls, load bronze and silver, and publish gold."""
    spark = _create_session(options, "hourly")
    responses = spark.read.parquet(options.responses) if options.responses else None
    all_stages = stages(
        Lake(spark, options.lake), responses, dedupe=not options.count_copies
    )
    run_stages(
        {name: stage for name, stage in all_stages.items() if name in options.stages},
        options.retry_delay,
    )


def versions(options: argparse.Namespace) -> None:
    """Show the latest version, time and operation of a lake's nine tables."""
    lake = Lake(_create_session(options, "versions"), options.lake)
    only_this = lake.spark.range(1).select(F.lit(lake.folder.path).alias("lake"))
    tables = list_lake_tables(dedupe=not options.count_copies)
    latest_versions(read_lake_log(lake), tables, only_this).drop("lake").orderBy(
        "table_path"
    ).show(truncate=False)


def preview(options: argparse.Namespace) -> None:
    """Show the best rows of each gold table."""
    lake = Lake(_create_session(options, "preview"), options.lake)
    for name in (
        get_gold_table_path(name, dedupe=not options.count_copies)
        for name in GOLD_TABLES
    ):
        print(name)
        sort_gold_table(lake.table(name).read()).show(options.rows)


def jobs(_: argparse.Namespace) -> None:
    """List the jobs that the run command knows."""
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def run(options: argparse.Namespace) -> None:
    """Run one job on a data folder, and show or store its result."""
    job = all_jobs().get(options.job)
    if job is None:
        raise SystemExit(
            f"there is no job {options.job!r}; the jobs command lists them"
        )
    if options.lake and "lake_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} keeps no tables in a lake; use --output to store its result"
        )
    spark = _create_session(options, options.job)
    result = (
        job(spark, options.data, options.lake)
        if options.lake
        else job(spark, options.data)
    )
    if options.output:
        Table(spark, options.output).overwrite(result)
    else:
        result.show(options.rows)


def _create_session(options: argparse.Namespace, purpose: str) -> SparkSession:
    return build_session(f"strata {purpose}", {"spark.log.level": options.log_level})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="strata", description="Layered retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(handler: Callable[[argparse.Namespace], None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--log-level",
            default="ERROR",
            help="of Spark's own messages, such as WARN or INFO",
        )
        return subparser

    def add_for_lake(
        handler: Callable[[argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        subparser = add(handler)
        subparser.add_argument("lake", help="the lake's root folder")
        subparser.add_argument(
            "--count-copies",
            action="store_true",
            help="use the gold tables that count every copy",
        )
        return subparser

    command = add_for_lake(hourly)
    command.add_argument(
        "--responses", help="Parquet dataset of response pages to land first"
    )
    command.add_argument(
        "--stages",
        nargs="+",
        choices=STAGE_NAMES,
        default=STAGE_NAMES,
        help="run only these",
    )
    command.add_argument(
        "--retry-delay",
        type=float,
        default=RETRY_DELAY_SECONDS,
        help="seconds before a retry",
    )

    add_for_lake(versions)
    add_for_lake(preview).add_argument(
        "--rows", type=int, default=5, help="rows to show"
    )
    add(jobs)

    command = add(run)
    command.add_argument("job", help="a name that the jobs command lists")
    command.add_argument(
        "data",
        help="the folder of input datasets, or a lake that the hourly command keeps",
    )
    command.add_argument(
        "--lake", help="where the job keeps its tables; a scratch folder by default"
    )
    command.add_argument(
        "--output", help="store the result as a new version of the table at this path"
    )
    command.add_argument("--rows", type=int, default=20, help="rows to show")
    return parser
