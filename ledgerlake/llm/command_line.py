"""Command-line runner for corpus queries."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.runtime import working_tables
from ledgerlake.session import build_session


def run_command(
    queries: Sequence[Callable[[SparkSession, str], DataFrame]],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the query named in ``argv`` and write its result as Parquet.

    The query name is omitted when there is only one query.
    """
    queries_by_name = {query.__name__: query for query in queries}
    parser = ArgumentParser(
        description="\n".join(
            f"{name}: {getdoc(query)}" for name, query in queries_by_name.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.set_defaults(name=queries[0].__name__)
    if len(queries) > 1:
        parser.add_argument(
            "name", choices=queries_by_name, metavar="name", help="one of those above"
        )
    parser.add_argument("--input", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    with working_tables(spark):
        queries_by_name[args.name](spark, args.input).write.parquet(args.output)
