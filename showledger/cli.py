"""Command-line interface: ``showledger all --landing deliveries/ --warehouse tables/``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from showledger.operators.cleaning import LAYOUTS
from showledger.plans import stages
from showledger.session import get_session
from showledger.sources.csv_folder import read_csv_folder
from showledger.sources.warehouse import Warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="showledger",
        description="Load CSV exports, clean them and build the marts.",
    )
    parser.add_argument("stage", type=str.lower, choices=[*stages.STAGES, "all"])
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    parser.add_argument(
        "--landing", help="folder of delivered CSV files, for the bronze stage"
    )
    parser.add_argument(
        "--delivery-date",
        type=date.fromisoformat,
        help="delivery of the files that are not in a folder named like a day (default: today)",
    )
    parser.add_argument(
        "--date-format", help="a second date format to accept, such as dd/MM/yyyy"
    )
    parser.add_argument(
        "--layout", choices=LAYOUTS, help="optional columns of the silver tables"
    )
    parser.add_argument(
        "--refresh",
        action="store_true",
        help="in the silver stage, audit the bronze rows instead of the cleaned ones",
    )
    parser.add_argument(
        "--wide-totals",
        action="store_true",
        help="in the gold stage, store the dashboard's minutes as decimal(38,0), not bigint",
    )
    parser.add_argument(
        "--prefix", default="", help="goes before each namespace in the catalog"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected stages and print their reports. Exit with an error if a stage fails."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    includes_bronze = "bronze" in stages.resolve_stages(args.stage)
    if includes_bronze and not args.landing:
        parser.error("the bronze stage needs --landing")

    spark = get_session()
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    files = None
    if includes_bronze:
        files = read_csv_folder(spark, args.landing, args.delivery_date)
        files = replace(files, date_format=args.date_format)
    layout = LAYOUTS.get(args.layout)
    stages.run_stages(
        warehouse,
        args.stage,
        files,
        layout,
        args.refresh,
        args.wide_totals,
        _print_report,
    )


def _print_report(title: str, report_df: DataFrame) -> None:
    """Print a report in full. Reports are small, with at most one row per export or file."""
    print(title)
    report_df.orderBy(*report_df.columns).show(report_df.count(), truncate=False)


if __name__ == "__main__":
    main()
