"""Run the lake's batch jobs, streams and ready-made queries."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from inspect import getdoc, signature

from pyspark.sql import SparkSession

from ledgerlake import commands
from ledgerlake.functions.dates import validate_processing_date
from ledgerlake.operators.snapshots import DIMENSIONS
from ledgerlake.plans.catalog import discover_queries
from ledgerlake.runtime import working_tables
from ledgerlake.session import build_session
from ledgerlake.streaming.catalog import STREAM_JOBS

Command = Callable[[SparkSession, Namespace], None]

# How the text of a query's parameter is read, by the parameter's type. Others stay text.
PARAMETER_PARSERS = {
    int: int,
    date: validate_processing_date,
    Mapping[str, str]: json.loads,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = parse_arguments(arguments)
    if options.run:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
        spark = build_session(options.master)
        with working_tables(spark):
            options.run(spark, options)
        return
    for name, function in discover_queries().items():
        print(f"{name}: {getdoc(function).splitlines()[0]}")


def parse_arguments(arguments: Sequence[str] | None = None) -> Namespace:
    """The checked options. A bad date or parameter ends the run before Spark is even started."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.run is commands.query:
        try:
            options.parameters = dict(
                _parse_parameter(options.name, text) for text in options.settings
            )
        except ValueError as error:
            parser.error(str(error))
    return options


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parsers = parser.add_subparsers(required=True, metavar="command")
    parsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    one_day = {"required": True, "type": _day, "metavar": "YYYY-MM-DD"}
    shared = {
        "--lake": {"required": True, "help": "the folder of the lake"},
        "--input": {"required": True, "help": "the folder of the input tables"},
        "--output": {"help": "a new folder for the result, as Parquet"},
        "--processing-date": {**one_day, "nargs": "+"},
        "--keep-missing": {
            "dest": "close_missing",
            "action": "store_false",
            "help": "leave keys current that a snapshot lacks",
        },
    }

    def add(command: Command, *flags: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = getdoc(command)
        added = parsers.add_parser(name, help=summary, description=summary)
        added.set_defaults(run=command)
        for flag in flags:
            added.add_argument(flag, **shared[flag])
        return added

    add(commands.daily, "--lake", "--input", "--processing-date", "--keep-missing")
    add(commands.ingest, "--lake", "--input", "--processing-date")
    add(commands.refine, "--lake", "--processing-date")
    add(commands.rewind, "--lake").add_argument("--since", **one_day)
    add(commands.review, "--lake", "--processing-date", "--output")
    add(commands.archive, "--lake", "--input", "--processing-date")
    add(commands.merge_prices, "--lake", "--processing-date")
    add(commands.adopt, "--lake", "--input")
    add(commands.sql, "--lake", "--output").add_argument("statement")
    add(commands.status, "--lake")

    load = add(commands.load, "--lake", "--processing-date", "--keep-missing")
    load.add_argument(
        "--dimension", choices=[one.name for one in DIMENSIONS], help="just this one"
    )

    append = add(commands.append, "--lake")
    append.add_argument(
        "--companies", required=True, help="Parquet with cik and company_name"
    )
    append.add_argument("--processing-date", **one_day)

    fetch = add(commands.fetch, "--lake", "--output")
    fetch.add_argument(
        "--cik", required=True, help="padded to ten characters, as it was requested"
    )

    land = add(commands.land, "--lake")
    land.add_argument("--feed", required=True, choices=commands.FEEDS)
    land.add_argument("--processing-date", **one_day)
    land.add_argument(
        "--files", required=True, help="a folder with one file per response"
    )
    land.add_argument(
        "--arrays", action="store_true", help="files hold arrays of documents"
    )
    land.add_argument("--watchlist", help="Parquet with the only companies to land")

    backfill = add(commands.backfill, "--lake")
    backfill.add_argument("--feed", required=True, choices=commands.REFINED_FEEDS)
    backfill.add_argument("--first", **one_day)
    backfill.add_argument("--last", **one_day)

    stream = add(commands.stream, "--lake", "--input")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--every", help="keep running at an interval like '1 minute'")

    query = add(commands.query, "--input", "--output")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'list'"
    )
    query.add_argument(
        "--set", dest="settings", action="append", default=[], metavar="NAME=VALUE"
    )
    return parser


def _day(text: str) -> date:
    try:
        return validate_processing_date(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _parse_parameter(query: str, setting: str) -> tuple[str, object]:
    name, _, text = setting.partition("=")
    parameter = signature(discover_queries()[query]).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise ValueError(f"{query} has no parameter {name!r}.")
    return name, PARAMETER_PARSERS.get(parameter.annotation, str)(text)
