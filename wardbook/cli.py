"""Command-line interface. Failed commands exit non-zero so that schedulers can detect them."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from wardbook import catalog
from wardbook.jobs.archive import RawArchive
from wardbook.jobs.export import export_reports
from wardbook.jobs.extract import extract, stage
from wardbook.jobs.refresh import read_last_refresh_audit, open_run_log, refresh
from wardbook.jobs.report import summarize_reports, write_reports
from wardbook.plans.recipes import (
    CLEANING_CONFIGS,
    with_date_recovery,
    with_sparse_threshold,
)
from wardbook.plans.salvage import RecoveryOptions
from wardbook.session import get_session
from wardbook.sources.csv_files import write_csv
from wardbook.sources.warehouse import ParquetWarehouse, open_warehouse

_MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "--sources": {
        "required": True,
        "help": "folder with the five <name>_etl.csv sources",
    },
    "--data": {
        "required": True,
        "help": "data folder with the raw tables as <name>.parquet",
    },
    "--warehouse": {
        "required": True,
        "help": "a folder, catalog:<database> or a JDBC URL",
    },
    "--reports": {
        "required": True,
        "help": "folder for the report tables and the run log",
    },
    "--as-of": {"type": date.fromisoformat, "help": "day that ages are counted to"},
    "--single-line": {
        "action": "store_true",
        "help": "promise that no CSV field holds a line break, so that huge files split cheaply",
    },
    "--recover-dates": {
        "action": "store_true",
        "help": "also read dates such as 3/4/2024 or 9 Aug 2023, instead of discarding them",
    },
    "--guess-formats": {
        "action": "store_true",
        "help": "read dates and times in any layout that can be guessed, such as 2:30PM",
    },
    "--repair-links": {
        "action": "store_true",
        "help": "replace ids that lead nowhere only because of their case or padding",
    },
    "--threshold": {
        "type": int,
        "default": 70,
        "help": "percentage of missing cells above which a row is dropped",
    },
    "--archive": {"help": "folder in which the raw extract of every run is kept"},
    "--to": {"required": True, "help": "folder for the CSV files"},
    "--state": {"help": "folder in which a stream keeps its progress between calls"},
    "--output": {
        "help": "new folder for the result; without it the first rows are shown"
    },
    "--conf": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("KEY", "VALUE"),
        "help": "a Spark setting; can be repeated",
    },
    "--format": {"choices": ["parquet", "csv"], "default": "parquet"},
}


def _session_from_args(args: Namespace) -> SparkSession:
    return get_session(settings=dict(args.conf))


def _refresh(args: Namespace) -> None:
    """Rebuild the warehouse and the nine reports from the CSV sources."""
    spark = _session_from_args(args)
    cleaning_configs = with_date_recovery() if args.recover_dates else CLEANING_CONFIGS
    refresh(
        spark,
        args.sources,
        args.warehouse,
        args.reports,
        args.as_of,
        recipes=with_sparse_threshold(args.threshold, cleaning_configs),
        multiline=not args.single_line,
        salvage=RecoveryOptions(args.guess_formats, args.repair_links),
        archive_dir=args.archive,
    )
    read_last_refresh_audit(spark, args.reports).orderBy("kind", "output_name").show(
        truncate=False
    )


def _export(args: Namespace) -> None:
    """Export the nine reports from the warehouse to CSV, with crosstabs in wide format."""
    export_reports(
        open_warehouse(_session_from_args(args), args.warehouse), args.to, args.as_of
    )


def _changes(args: Namespace) -> None:
    """Show the differences between an archived extract and the previous one."""
    RawArchive(_session_from_args(args), args.archive).changes(args.run_number).show()


def _replay(args: Namespace) -> None:
    """Rebuild a warehouse from an archived extract, without the original source files."""
    spark = _session_from_args(args)
    RawArchive(spark, args.archive).replay(
        args.run_number, open_warehouse(spark, args.warehouse)
    )


def _report(args: Namespace) -> None:
    """Regenerate the nine reports from the existing warehouse."""
    spark = _session_from_args(args)
    report_store = ParquetWarehouse(spark, args.reports)
    write_reports(open_warehouse(spark, args.warehouse), report_store, args.as_of)
    summarize_reports(report_store).show(truncate=False)


def _runs(args: Namespace) -> None:
    """Show the status of recent refresh runs."""
    runs = open_run_log(_session_from_args(args), args.reports).runs()
    runs.orderBy("run_number", ascending=False).show(_MAX_DISPLAY_ROWS, truncate=False)


def _extract(args: Namespace) -> None:
    """Extract the CSV sources and stage them in a data directory for querying."""
    stage(
        extract(_session_from_args(args), args.sources, multiline=not args.single_line),
        args.data,
    )


def _list(args: Namespace) -> None:
    """List the built-in queries."""
    for topic in catalog.TOPICS:
        print(f"{topic}:")
        for name, query in catalog.get_topic_queries(topic).items():
            print(f"  {name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(args: Namespace) -> None:
    """Run a built-in query against a data directory."""
    query = catalog.get_all_queries().get(args.name)
    if query is None:
        raise SystemExit(f"there is no query {args.name!r}; see the command 'list'")
    query_kwargs = {}
    cli_options = {"as_of": ("--as-of", args.as_of), "folder": ("--state", args.state)}
    for parameter, (flag, value) in cli_options.items():
        if value is None:
            continue
        if parameter not in inspect.signature(query).parameters:
            raise SystemExit(f"{args.name} does not take {flag}")
        query_kwargs[parameter] = value
    result = query(_session_from_args(args), args.data, **query_kwargs)
    if args.output is None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardbook", description="Clean and analyse hospital records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in (*flags, "--conf"):
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    report_flags = ("--warehouse", "--reports", "--as-of")
    cleaning_flags = (
        "--threshold",
        "--recover-dates",
        "--guess-formats",
        "--repair-links",
    )
    add_command(
        "refresh",
        _refresh,
        "--sources",
        *report_flags,
        "--single-line",
        *cleaning_flags,
        "--archive",
    )
    add_command("report", _report, *report_flags)
    add_command("export", _export, "--warehouse", "--to", "--as-of")
    for subparser in (
        add_command("changes", _changes),
        add_command("replay", _replay, "--warehouse"),
    ):
        subparser.add_argument("archive", **_OPTIONS["--archive"])
        subparser.add_argument("run_number", type=int)
    add_command("runs", _runs, "--reports")
    add_command("extract", _extract, "--sources", "--data", "--single-line")
    add_command("list", _list)
    query_parser = add_command(
        "query", _query, "--data", "--as-of", "--state", "--output", "--format"
    )
    query_parser.add_argument("name")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardbook").setLevel(logging.INFO)
    args.run(args)
