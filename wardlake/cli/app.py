"""Parse command-line arguments, run the selected job or query, and display its result."""

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from wardlake import queries
from wardlake.cli import options
from wardlake.cli.jobs import JOBS
from wardlake.functions.privacy import mask_pseudonym
from wardlake.schemas import SUBJECT_COLUMN
from wardlake.session import build_session
from wardlake.sources.layout import Stores
from wardlake.sources.scratch import cached

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``wardlake.queries`` that take (spark, snapshot), keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and inspect.getfullargspec(function)[:2] == (["spark", "snapshot"], None)
    }


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardlake", epilog="The exit code is 1 if a check or an erasure failed."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.run.__doc__, description=job.run.__doc__
        )
        for option in (
            options.ROOT,
            *job.options,
            options.STORE,
            options.OUTPUT,
            options.LOCAL,
        ):
            option.add_to(job_parser)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a snapshot."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    for option in (options.SNAPSHOT, options.OUTPUT, options.LOCAL):
        option.add_to(query_parser)
    for option in (options.SALT, options.NEW_SALT):
        option.add_to(query_parser, required=False)
    query_parser.add_argument(
        "--example-salt",
        action="store_true",
        help="use the public salts of the sample snapshots",
    )
    return parser


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    query = available_queries()[args.name]
    salts = {
        name: getattr(args, name)
        for name in ("salt", "new_salt")
        if name in inspect.signature(query).parameters
    }
    if None in salts.values() and not args.example_salt:
        # With the wrong salt no pseudonym matches, so a check would pass incorrectly.
        raise SystemExit(
            f"{args.name} needs its salt files, or --example-salt for sample data"
        )
    return query(
        spark, args.snapshot, **{name: salt for name, salt in salts.items() if salt}
    )


def _report_result(
    result_df: DataFrame, output_path: str | None, failure_condition: str | None = None
) -> int:
    """Optionally write the result, show it or its failing rows with pseudonyms masked, and return the exit code."""
    with cached(result_df):
        if output_path:
            result_df.write.parquet(output_path)
        failed = (
            failure_condition is not None
            and not result_df.filter(failure_condition).isEmpty()
        )
        display_df = result_df.filter(failure_condition) if failed else result_df
        if SUBJECT_COLUMN in display_df.columns:
            display_df = display_df.withColumn(
                SUBJECT_COLUMN, mask_pseudonym(SUBJECT_COLUMN)
            )
        display_df.show(_MAX_DISPLAY_ROWS, truncate=120)
    return int(failed)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    if args.command == "query":
        return _report_result(_run_query(spark, args), args.output)
    job = JOBS[args.command]
    stores = Stores.under(spark, args.root, **dict(args.store))
    if job.certifies and not stores.lake.exists():
        log.error("There is no lake at %s", stores.lake.path)
        return 1
    with stores.writing() if job.exclusive else nullcontext():
        result_df = job.run(stores, args)
    return (
        0 if result_df is None else _report_result(result_df, args.output, job.fails_if)
    )
