"""Run a job from the command line: ``python -m rollbook <job> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import RollbookError
from rollbook.operators.columns import select_with_labels
from rollbook.plans.apprentices import dashboard, growth
from rollbook.plans.ingest import jobs, reports, snapshots
from rollbook.plans.ingest.refresh import refresh_growth
from rollbook.plans.ingest.store import SNAPSHOT_FOLDER, select_extracts, build_manifest
from rollbook.plans.sales.report import REPORT_HEADINGS, build_sales_report
from rollbook.plans.sales.stored import merge_report
from rollbook.plans.sales.tables import SCHEMAS, SalesTables
from rollbook.queries.catalog import all_queries
from rollbook.session import build_session
from rollbook.sources.csv_types import infer_column_types
from rollbook.sources.files import list_folder
from rollbook.sources.stored_table import StoredTable
from rollbook.sources.tables import table_uri
from rollbook.streaming.exports import STREAMS, run_stream
from rollbook.streaming.sink import StreamOptions

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

EXTRACT_REPORTS = {
    "audit": reports.audit,
    "problems": reports.parse_problems,
    "drift": reports.schema_drift,
    "headers": reports.header_spellings,
    "types": infer_column_types,
}
DASHBOARD_VIEWS = {
    "top-occupations": dashboard.top_occupations,
    "by-year": dashboard.apprentices_by_year,
    "detail": dashboard.apprentices_detail,
    "records": dashboard.filter_records,
}

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(args.master), args)
    except RollbookError as error:
        log.error("%s", error)
        return 1
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(args.show, truncate=60)
    return 0


def _run_convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a folder of workbooks to CSV extracts in a store."""
    return jobs.convert_workbooks(spark, args.workbooks, args.store)


def _run_consolidate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Union a folder of CSV extracts and publish them as a snapshot in a store."""
    return jobs.consolidate(spark, args.extracts, args.store, args.run_time).audit


def _run_load_new(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append new extracts from a folder to a stored table."""
    table = StoredTable(spark, args.table)
    jobs.load_new_extracts(spark, args.extracts, table)
    return table.read(jobs.LOAD_LOG)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert, consolidate and report growth; reuse the run name to resume an interrupted run."""
    return refresh_growth(spark, args.workbooks, args.store, args.run_name).growth


def _run_check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report on a folder of CSV extracts without loading them."""
    return EXTRACT_REPORTS[args.report](
        select_extracts(list_folder(spark, args.extracts))
    )


def _run_manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List every file in a store with its kind."""
    return build_manifest(list_folder(spark, args.store))


def _run_snapshots(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the snapshots in a store."""
    return snapshots.list_snapshots(
        list_folder(spark, args.store, subfolder=SNAPSHOT_FOLDER)
    ).orderBy("stamp")


def _run_diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the records added or removed between two snapshots."""
    return snapshots.compare_snapshots(spark, args.old, args.new)


def _run_growth(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report a snapshot's year-over-year growth by region."""
    report_df = growth.growth_from_snapshot(spark, _resolve_snapshot_uri(spark, args))
    return (
        select_with_labels(report_df, growth.GROWTH_HEADINGS)
        if args.headings
        else report_df
    )


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the datasets for the dashboard's initial view."""
    return dashboard.publish_dashboard(
        spark, _resolve_snapshot_uri(spark, args), args.table
    )


def _run_view(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a dashboard view from a snapshot with optional filters."""
    records_df = snapshots.read_published(spark, _resolve_snapshot_uri(spark, args))
    view_df = DASHBOARD_VIEWS[args.view](
        records_df, args.state, args.occupation, args.year
    )
    return view_df if args.view == "records" else dashboard.format_for_display(view_df)


def _run_choices(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the dashboard's drop-down choices for a snapshot, with All first in each list."""
    records_df = snapshots.read_published(
        spark, _resolve_snapshot_uri(spark, args), dashboard.DASHBOARD_COLUMNS
    )
    return dashboard.filter_choices(records_df).orderBy("dimension", "sort_position")


def _run_sales_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the sales report from a folder of exported tables or from a catalog schema."""
    is_folder = "/" in args.tables
    sources = {
        name: table_uri(args.tables, name) if is_folder else f"{args.tables}.{name}"
        for name in SCHEMAS
    }
    tables = SalesTables(spark, {**sources, **dict(args.table)})
    if args.merge_into:
        target_table = StoredTable(spark, args.merge_into)
        report_df = target_table.read(number=merge_report(tables, target_table))
    else:
        report_df = build_sales_report(tables)
    return (
        select_with_labels(report_df, REPORT_HEADINGS) if args.headings else report_df
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a stored table as Parquet files arrive in a folder of exported tables."""
    stream_options = StreamOptions(args.state_partitions, args.every)
    return run_stream(spark, args.stream, args.data_dir, args.table, stream_options)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a folder of exported tables."""
    return all_queries()[args.name](spark, args.data_dir)


def _resolve_snapshot_uri(spark: SparkSession, args: argparse.Namespace) -> str:
    return (
        snapshots.find_latest_snapshot(spark, args.snapshot)
        if args.newest
        else args.snapshot
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Folders and tables are given as paths or URIs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, job: Job, *positionals: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(run=job)
        for positional in positionals:
            command.add_argument(positional)
        if "snapshot" in positionals:
            command.add_argument(
                "--newest",
                action="store_true",
                help="SNAPSHOT is a store; use its newest snapshot",
            )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit has set one"
        )
        command.add_argument(
            "--save-to", metavar="URI", help="write the result as a new Parquet table"
        )
        command.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        return command

    add_job("convert", _run_convert, "workbooks", "store")
    consolidate = add_job("consolidate", _run_consolidate, "extracts", "store")
    consolidate.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the snapshot's time (default: now)",
    )
    add_job("load-new", _run_load_new, "extracts", "table")
    add_job("refresh", _run_refresh, "workbooks", "store", "run_name")
    add_job("check", _run_check, "extracts").add_argument(
        "--report", choices=EXTRACT_REPORTS, default="audit"
    )
    add_job("manifest", _run_manifest, "store")
    add_job("snapshots", _run_snapshots, "store")
    add_job("diff", _run_diff, "old", "new")
    add_job("growth", _run_growth, "snapshot").add_argument(
        "--headings", action="store_true", help="use display headings"
    )
    add_job("dashboard", _run_dashboard, "snapshot", "table")
    add_job("choices", _run_choices, "snapshot")

    view = add_job("view", _run_view, "snapshot")
    view.add_argument("view", choices=DASHBOARD_VIEWS)
    for name in ("state", "occupation", "year"):
        view.add_argument(f"--{name}", default=dashboard.ALL)

    sales = add_job("sales-report", _run_sales_report, "tables")
    sales.add_argument(
        "--table", nargs=2, action="append", default=[], metavar=("NAME", "SOURCE")
    )
    sales.add_argument(
        "--merge-into", metavar="URI", help="keep the report in this stored table"
    )
    sales.add_argument("--headings", action="store_true", help="use display headings")

    stream = add_job("stream", _stream)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("data_dir")
    stream.add_argument("table")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute' (default: drain and stop)",
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        required=True,
        help="fixed for good by the first start",
    )

    query = add_job("query", _run_query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    return parser
