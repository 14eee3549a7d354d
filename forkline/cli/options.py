"""CLI option definitions and their conversion to job arguments."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forkline.ml.trees import load_model
from forkline.operators.listings import clean_restaurants
from forkline.schemas import DEFAULT_TOPIC
from forkline.sources.brokers import Broker, open_broker
from forkline.sources.exports import read_listings
from forkline.sources.tables import read_table, parse_json_row, stream_table
from forkline.streaming.run import StreamRun


@dataclass(frozen=True)
class Option:
    """A CLI option `--some-name` that falls back to the environment variable FORKLINE_SOME_NAME."""

    name: str
    help: str
    required: bool = True
    default: object = None
    type: Callable[[str], object] = str

    def add_to(self, parser: ArgumentParser) -> None:
        env_var = f"FORKLINE_{self.name.upper()}"
        default = os.environ.get(env_var) or self.default
        parser.add_argument(
            f"--{self.name.replace('_', '-')}",
            default=default,
            required=self.required and default is None,
            type=self.type,
            help=f"{self.help} [{env_var}]",
        )


@dataclass(frozen=True)
class Argument:
    """A job argument, defined by its CLI options and a factory that builds it from their parsed values."""

    options: tuple[Option, ...]
    make: Callable[[SparkSession, Namespace], object]


ROWS = Option(
    "rows",
    "how many rows of the result to print; 120 by default",
    default=120,
    type=int,
)

_LISTINGS = Option(
    "listings",
    "a Latin-1 CSV export, a folder of them, or a Parquet table of raw listings",
)
_OUTPUT = Option("output", "the folder under which the job keeps its tables")
_MODEL = Option("model", "the folder of the saved rating model")
_BROKER = Option(
    "broker",
    "kafka://host:port, or a folder that stands in for it; OUTPUT/topics by default",
    False,
)
_SEND_EVENTS = Option(
    "send_events",
    "0, false, no or off keeps events as unsent; by default they go out",
    default="on",
)
_TOPIC = Option(
    "topic", f"the event topic; {DEFAULT_TOPIC} by default", default=DEFAULT_TOPIC
)
_MESSAGES = Option(
    "messages",
    "a Parquet table of messages to read in place of the broker's topic",
    False,
)
_CHECKPOINT = Option(
    "checkpoint",
    "the folder for the stream's progress; OUTPUT/checkpoints by default",
    False,
)
_INTERVAL = Option(
    "interval",
    "keep running, with a batch at this interval, such as '30 seconds'",
    False,
)
_BATCH_SIZE = Option(
    "batch_size", "the most files, or Kafka messages, in one batch", False, type=int
)


def _passthrough_argument(option: Option) -> Argument:
    return Argument((option,), lambda _, given: getattr(given, option.name))


def table_argument(name: str) -> Argument:
    """Build an argument that reads the named input table from a path."""
    option = Option(name, f"the Parquet table of {name.replace('_', ' ')}")
    return Argument(
        (option,), lambda spark, given: read_table(spark, name, getattr(given, name))
    )


def table_or_row_argument(name: str) -> Argument:
    """Build an argument that reads the named request or event table from a path or a single inline JSON row."""

    def read_input(spark: SparkSession, given: Namespace) -> DataFrame:
        source = getattr(given, name)
        return (
            parse_json_row(spark, name, source)
            if source.startswith("{")
            else read_table(spark, name, source)
        )

    return Argument(
        (
            Option(
                name,
                f"the Parquet table of {name.replace('_', ' ')}, or one as a JSON object",
            ),
        ),
        read_input,
    )


def stream(name: str) -> Argument:
    """Build an argument that reads the named input table as a file stream."""
    option = Option(
        name, f"the folder in which Parquet files of {name.replace('_', ' ')} arrive"
    )
    return Argument(
        (option, _BATCH_SIZE),
        lambda spark, given: stream_table(
            spark, name, getattr(given, name), given.batch_size
        ),
    )


def _resolve_broker(given: Namespace) -> Broker:
    return open_broker(given.broker or f"{given.output}/topics")


def _resolve_producer_broker(given: Namespace) -> Broker | None:
    return (
        None
        if given.send_events.strip().lower() in ("0", "false", "no", "off")
        else _resolve_broker(given)
    )


def _read_messages(spark: SparkSession, given: Namespace) -> DataFrame:
    if given.messages:
        return read_table(spark, "topic_messages", given.messages)
    return _resolve_broker(given).read(spark, given.topic)


def _read_message_stream(spark: SparkSession, given: Namespace) -> DataFrame:
    if given.messages:
        return stream_table(spark, "topic_messages", given.messages, given.batch_size)
    return _resolve_broker(given).stream(spark, given.topic, given.batch_size)


OUTPUT = _passthrough_argument(_OUTPUT)
TOPIC = _passthrough_argument(_TOPIC)
MODEL_PATH = _passthrough_argument(_MODEL)
BATCH_SIZE = _passthrough_argument(_BATCH_SIZE)
EXPORT_FOLDER = _passthrough_argument(
    Option("exports", "the folder in which CSV exports arrive")
)
ARCHIVE = _passthrough_argument(
    Option("archive", "the folder of events that the command 'archive' fills")
)
ALLOWED_LATENESS = _passthrough_argument(
    Option(
        "lateness",
        "drop events later than this, such as '7 days'; by default all count",
        False,
    )
)
QUERY_NAME = _passthrough_argument(
    Option("name", "the query; the command 'queries' lists them")
)
DATA_FOLDER = _passthrough_argument(
    Option("data", "the folder that holds the input tables as <table>.parquet")
)
OPTIONAL_OUTPUT = _passthrough_argument(
    Option("output", "a folder under which to write the result", False)
)

SESSION = Argument((), lambda spark, _: spark)
LISTINGS = Argument(
    (_LISTINGS,), lambda spark, given: read_listings(spark, given.listings)
)
RESTAURANTS = Argument(
    (_LISTINGS,),
    lambda spark, given: clean_restaurants(read_listings(spark, given.listings)),
)
MODEL = Argument((_MODEL,), lambda _, given: load_model(given.model))
BROKER = Argument(
    (_BROKER, _SEND_EVENTS, _OUTPUT), lambda _, given: _resolve_producer_broker(given)
)
MESSAGES = Argument((_BROKER, _TOPIC, _MESSAGES, _OUTPUT), _read_messages)
MESSAGE_STREAM = Argument((*MESSAGES.options, _BATCH_SIZE), _read_message_stream)
RUN = Argument(
    (_OUTPUT, _CHECKPOINT, _INTERVAL),
    lambda spark, given: StreamRun(
        spark, given.output, given.checkpoint, given.interval
    ),
)
