"""Command-line entry point: ``python -m strata.llm <report> <data folder> <output>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from strata.llm.queries import REPORTS
from strata.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="strata.llm", description="Write a report on every document of a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.add_argument("data", help="the folder that holds documents.parquet")
        subparser.add_argument("output", help="a new folder for the report, as Parquet")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = build_session(f"strata {args.report.__name__}")
    args.report(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
