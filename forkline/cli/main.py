"""Parse command-line arguments, run the selected job and print its result."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from forkline.cli.commands import COMMANDS
from forkline.cli.options import ROWS
from forkline.queries.registry import QUERIES
from forkline.session import KAFKA_CONNECTOR, get_session
from forkline.sources.brokers import KAFKA_SCHEME


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "forkline", description="Restaurant analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, *arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
            formatter_class=RawDescriptionHelpFormatter,
        )
        for option in dict.fromkeys(
            option for argument in arguments for option in argument.options
        ):
            option.add_to(subparser)
        ROWS.add_to(subparser)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parsed_args = build_parser().parse_args(argv)
    if parsed_args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:32}{_get_doc_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forkline").setLevel(logging.INFO)
    uses_kafka = (vars(parsed_args).get("broker") or "").startswith(KAFKA_SCHEME)
    spark = get_session(
        f"forkline {parsed_args.command}",
        {"spark.jars.packages": KAFKA_CONNECTOR} if uses_kafka else None,
    )

    job, *arguments = COMMANDS[parsed_args.command]
    result = job(*(argument.make(spark, parsed_args) for argument in arguments))
    if result is not None and parsed_args.rows:
        _sort_for_display(result).show(parsed_args.rows, truncate=False)


def _sort_for_display(df: DataFrame) -> DataFrame:
    """Sort rankings by the columns up to and including `rank_no`, since tables do not preserve row order."""
    if "rank_no" not in df.columns:
        return df
    return df.orderBy(*df.columns[: df.columns.index("rank_no") + 1])
