"""Command-line interface. Run with ``python -m growthframe COMMAND`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from growthframe import queries
from growthframe.defaults import DEFAULT_SCOPE, FIRST_DAY, Scope
from growthframe.operators.calendar import ShortHistoryError
from growthframe.operators.views import TABLE_KINDS, build_table_view
from growthframe.plans.refresh import refresh
from growthframe.session import start_session
from growthframe.sinks.site import NotPublishedError, Site
from growthframe.sources.archive import restore_landing
from growthframe.sources.tables import read_tables
from growthframe.streaming.days import LandedDays, PublishedTables


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the public functions in ``growthframe.queries`` that return a DataFrame, keyed by name."""
    modules = (
        import_module(info.name)
        for info in iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def publishes(query: Callable[..., DataFrame]) -> bool:
    return "target" in inspect.signature(query).parameters


def _refresh(args: argparse.Namespace) -> None:
    scope = Scope(args.country, tuple(args.exclude))
    report = refresh(
        start_session(), args.source, args.target, args.end_day, args.first_day, scope
    )
    print(f"Published {report.target} as of {report.latest_day}.")
    print(
        f"Days: {report.n_loaded} loaded, {report.n_missing} missing, {len(report.rejected)} rejected."
    )
    for day, reason in report.rejected.items():
        print(f"  {day}: {reason}")


def _follow(args: argparse.Namespace) -> None:
    spark = start_session()
    publisher = PublishedTables(
        spark, args.target, Scope(args.country, tuple(args.exclude))
    )
    LandedDays(spark, args.target, args.first_day, tables=publisher).follow(
        args.source, args.every
    ).awaitTermination()


def _restore(args: argparse.Namespace) -> None:
    restore_landing(
        *read_tables(start_session(), args.tables, "snapshot_files", "snapshot_lines"),
        args.landing,
    )


def _show(args: argparse.Namespace) -> None:
    page = Site(start_session(), args.site).read_table_page()
    build_table_view(page, args.table, args.search).show(args.rows, truncate=40)


def _query(args: argparse.Namespace) -> None:
    query = get_builtin_queries()[args.name]
    options = {"target": args.target} if args.target else {}
    if options and not publishes(query):
        raise SystemExit(
            f"growthframe: {args.name} publishes nothing; use --output to keep its result."
        )
    result_df = query(start_session(), args.tables, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=40)


def _list(_: argparse.Namespace) -> None:
    for name, query in get_builtin_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="growthframe", description="Growth analytics for daily cumulative counts."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    ingest = argparse.ArgumentParser(add_help=False)
    ingest.add_argument("source", help="folder in which the MM-DD-YYYY.csv files land")
    ingest.add_argument("target", help="folder for the outputs")
    ingest.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=FIRST_DAY,
        help="default: %(default)s",
    )
    ingest.add_argument(
        "--country",
        default=DEFAULT_SCOPE.country,
        help="country whose locales are published",
    )
    ingest.add_argument(
        "--exclude",
        nargs="*",
        default=DEFAULT_SCOPE.excluded,
        help="locales left out of its table",
    )
    display = argparse.ArgumentParser(add_help=False)
    display.add_argument("--rows", type=int, default=20, help="how many rows to print")

    command = commands.add_parser(
        "refresh", parents=[ingest], help="rebuild and publish every output"
    )
    command.add_argument(
        "--end-day",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    command.set_defaults(run=_refresh)

    command = commands.add_parser(
        "follow", parents=[ingest], help="keep the tables current as files land"
    )
    command.add_argument(
        "--every",
        help='polling interval such as "1 hour"; without it, catch up and stop',
    )
    command.set_defaults(run=_follow)

    command = commands.add_parser(
        "restore", help="rebuild a landing folder from the archive tables"
    )
    command.add_argument(
        "tables", help="folder with snapshot_files.parquet and snapshot_lines.parquet"
    )
    command.add_argument("landing", help="new folder for the deliveries")
    command.set_defaults(run=_restore)

    command = commands.add_parser(
        "show", parents=[display], help="print a published table as its page shows it"
    )
    command.add_argument("site", help="target folder of a refresh")
    command.add_argument("table", choices=TABLE_KINDS)
    command.add_argument("--search", help="a whole name, in any case")
    command.set_defaults(run=_show)

    command = commands.add_parser(
        "query", parents=[display], help="run a ready-made query"
    )
    command.add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="NAME",
        help="see the command 'list'",
    )
    command.add_argument("tables", help="folder with one NAME.parquet per input table")
    command.add_argument(
        "--target",
        help="folder in which the query publishes; a rerun replaces or resumes there",
    )
    command.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, rows are printed",
    )
    command.set_defaults(run=_query)

    commands.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("growthframe").setLevel(logging.INFO)
    try:
        args.run(args)
    except (NotPublishedError, ShortHistoryError) as error:
        raise SystemExit(f"growthframe: {error}") from error
