"""The command line: `python -m kerbside <command> ...`."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.columns import clean_names
from kerbside.operators.constraints import ConstraintError
from kerbside.plans import dashboards, end_to_end, report, staging, view, warehouse
from kerbside.queries.catalog import get_entry_points
from kerbside.session import build_session
from kerbside.sources.deliveries import read_drivers_csv, read_rides_csv
from kerbside.sources.exports import export_to_path
from kerbside.sources.scratch import materialize
from kerbside.sources.store import MissingTableError, TableStore

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def load_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """clean, stage and load ride and driver CSV files into a star schema"""
    partitioning = warehouse.BY_MONTH if args.by_month else None
    loaded = end_to_end.load_files(
        spark,
        args.rides,
        args.drivers,
        args.store,
        partitioning=partitioning,
        line_breaks=args.line_breaks,
    )
    return end_to_end.summarize_load(loaded)


def explore_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """store the whole exploratory report on ride and driver CSV files"""
    rides = materialize(
        clean_names(read_rides_csv(spark, args.rides, args.line_breaks))
    )
    drivers = materialize(
        clean_names(read_drivers_csv(spark, args.drivers, args.line_breaks))
    )
    store = TableStore(spark, args.store)
    report.write_report(store, rides, drivers, skip_nulls=args.skip_nulls)
    return report.read_report_headlines(store)


def stage_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load cleaned ride and driver CSV from any tool into the staging tables"""
    store = TableStore(spark, args.store)
    return staging.stage_files(store, args.rides, args.drivers, args.line_breaks)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """write a stored table as CSV at a path, in place of an earlier export there"""
    export_to_path(TableStore(spark, args.store).read(args.table), args.path)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run one of the listed jobs on a folder of input tables"""
    stored_in = {"output_dir": args.store} if args.store else {}
    return get_entry_points()[args.job](spark, args.data_dir, **stored_in)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run SQL on the analytics view of a stored star"""
    return dashboards.query_view(
        TableStore(spark, args.store), args.query, dict(args.param)
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """put the analytics view of a stored star in a catalog database, for other sessions"""
    view.publish_catalog_view(TableStore(spark, args.store), args.database)


def show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """read a stored table"""
    return TableStore(spark, args.store, args.version).read(args.table)


def tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """list the folders of each stored table, and those that the newest version doesn't use"""
    store = TableStore(spark, args.store)
    for name in store.names():
        print(name, *store.locations(name), sep="\n    ")
    if unused := store.unused_folders():
        print("(unused)", *unused, sep="\n    ")


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """fold in the corrections and merge the small folders that feeds and streams leave"""
    store = TableStore(spark, args.store)
    store.after_commit(view.refresh_views)
    for name in store.names():
        store.compact(name)
    store.commit()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Ride analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="list the jobs").set_defaults(command=None)

    def add(
        command: Command, *positionals: str, shows: bool = True
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for positional in positionals:
            options.add_argument(positional)
        if "rides" in positionals:
            options.add_argument(
                "--line-breaks", action="store_true", help="allow them in quotes"
            )
        if shows:
            options.add_argument(
                "--rows", type=int, default=20, help="how many rows to print"
            )
            options.add_argument(
                "--save", help="a new folder to write the whole result to instead"
            )
        return options

    add(load_files, "rides", "drivers", "store").add_argument(
        "--by-month", action="store_true", help="partition the fact by month"
    )
    add(explore_files, "rides", "drivers", "store").add_argument(
        "--skip-nulls",
        action="store_true",
        help="take means over the values that are there",
    )
    add(stage_files, "rides", "drivers", "store")
    add(export, "store", "table", "path", shows=False)
    add(run, "job", "data_dir").add_argument(
        "--store", help="where the job keeps its tables"
    )
    add(sql, "store", "query").add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    add(show, "store", "table").add_argument(
        "--version", type=int, help="an earlier version"
    )
    add(publish, "store", "database", shows=False)
    add(tables, "store", shows=False)
    add(compact, "store", shows=False)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    parser = _parser()
    args = parser.parse_args(arguments)
    jobs = get_entry_points()
    if args.command is None:
        for name, job in jobs.items():
            print(f"{name:28} {inspect.getdoc(job)}")
        return 0
    if args.command is run:
        if args.job not in jobs:
            parser.error(f"there is no job {args.job}; see 'kerbside list'")
        if (
            args.store
            and "output_dir" not in inspect.signature(jobs[args.job]).parameters
        ):
            parser.error(f"{args.job} keeps no tables; use --save to keep its result")

    try:
        result = args.command(build_session(), args)
    except (ConstraintError, MissingTableError, FileExistsError) as error:
        print(f"kerbside: {error}", file=sys.stderr)
        return 1
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=40)
    return 0
