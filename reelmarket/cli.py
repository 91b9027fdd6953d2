"""Command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from reelmarket.jobs.registry import JOBS
from reelmarket.plans.reports import latest_movies_with_flags
from reelmarket.session import build_session
from reelmarket.sources.tables import read_symbol_list
from reelmarket.warehouse import audit, dashboard, export, ingest, studies
from reelmarket.warehouse.formats import CSV
from reelmarket.warehouse.store import Warehouse

MAX_DISPLAY_ROWS = 20

# Queries that need only a loaded warehouse, not the raw inputs.
REPORT_QUERIES = {
    **{name: partial(dashboard.report, name=name) for name in dashboard.REPORTS},
    "latest_movies_with_flags": lambda warehouse: latest_movies_with_flags(
        warehouse.read("movies")
    ),
    "release_window_returns": studies.release_window_returns,
    "release_study": studies.release_study,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmarket").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmarket")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of the raw tables")
    run_parser.add_argument(
        "--warehouse", help="folder in which the job keeps its tables"
    )

    load_parser = add_command("load", _load_warehouse)
    source_group = load_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--downloads", help="folder of ZIP archives")
    source_group.add_argument(
        "--folders", nargs=2, metavar=("MOVIES", "PRICES"), help="loose CSV files"
    )
    load_parser.add_argument(
        "--sector-map", required=True, help="CSV or Parquet: symbol, sector_name"
    )
    load_parser.add_argument(
        "--watch-list", required=True, help="CSV or Parquet: symbol"
    )
    load_parser.add_argument("--warehouse", required=True)

    report_parser = add_command("report", _run_report)
    report_parser.add_argument("name", choices=REPORT_QUERIES)
    report_parser.add_argument("--warehouse", required=True)

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument("--warehouse", required=True)

    export_parser = add_command("export", _export_warehouse)
    export_parser.add_argument("--warehouse", required=True)
    export_parser.add_argument("--to", required=True, help="folder for the CSV files")

    for subparser in (run_parser, report_parser, sql_parser):
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job on a directory of raw tables."""
    job = JOBS[options.job]
    if options.warehouse and "warehouse_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} keeps no tables; use --output to store its result."
        )
    job_kwargs = {"warehouse_dir": options.warehouse} if options.warehouse else {}
    _write_or_show(job(build_session(), options.data, **job_kwargs), options.output)


def _load_warehouse(options: argparse.Namespace) -> None:
    """Build a warehouse from downloaded archives or from directories of CSV files."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    sector_map = read_symbol_list(spark, options.sector_map, "sector_name")
    watch_list = read_symbol_list(spark, options.watch_list)
    if options.folders:
        ingest.load_folders(warehouse, *options.folders, sector_map, watch_list)
    else:
        ingest.load_downloads(warehouse, options.downloads, sector_map, watch_list)
    _write_or_show(audit.summarize_tables(warehouse, warehouse.tables()))


def _run_report(options: argparse.Namespace) -> None:
    """Run a report or study using only warehouse tables."""
    _write_or_show(
        REPORT_QUERIES[options.name](Warehouse(build_session(), options.warehouse)),
        options.output,
    )


def _run_sql(options: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    _write_or_show(
        Warehouse(build_session(), options.warehouse).sql(options.query), options.output
    )


def _export_warehouse(options: argparse.Namespace) -> None:
    """Export the warehouse tables to CSV."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    target = Warehouse(spark, options.to, CSV)
    exported = export.export_tables(warehouse, target)
    for name in exported:
        print(name, *target.folders(name))
    failed = sorted(set(warehouse.tables()) - set(exported))
    if failed:
        raise SystemExit(f"Not exported: {', '.join(failed)}")


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=40)
