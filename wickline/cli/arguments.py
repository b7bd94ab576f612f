"""Helpers for declaring subcommands and their shared arguments."""

import re
from argparse import ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wickline.defaults import LIVE_START_DATE
from wickline.sources.price_csv import read_prices
from wickline.sources.streams import Topic
from wickline.sources.tables import require_input


class CommandError(Exception):
    """An error reported to the user as a one-line message."""


class Argument(NamedTuple):
    """A flag or positional name and its keyword arguments for `ArgumentParser.add_argument`."""

    flag: str
    settings: dict[str, Any]


class Command(NamedTuple):
    """A subcommand. `run` receives its arguments (and `spark`, if declared) by keyword; its docstring is the help text."""

    name: str
    run: Callable[..., Any]
    arguments: Sequence[Argument]


def argument(flag: str, description: str, **settings: Any) -> Argument:
    """Build an argument, appending any default to the help text unless an action is set."""
    if settings.get("default") is not None and "action" not in settings:
        description += " (default: %(default)s)"
    return Argument(flag, {"help": description, **settings})


def day(flag: str, description: str, default: date | None = None) -> Argument:
    """Build an optional ISO date argument."""
    return argument(
        flag,
        description,
        type=date.fromisoformat,
        default=default,
        metavar="YYYY-MM-DD",
    )


def year_range_argument(default: tuple[int, int]) -> Argument:
    """Build the `--years FIRST LAST` option."""
    return argument(
        "--years",
        "both included",
        type=int,
        nargs=2,
        default=default,
        metavar=("FIRST", "LAST"),
    )


def feed_argument(name: str) -> Argument:
    """Build an argument for a message source or sink: a Kafka topic or a folder."""
    return argument(
        name,
        "kafka://HOST:PORT/TOPIC, or a folder of messages",
        type=_parse_topic_or_folder,
    )


def _parse_topic_or_folder(text: str) -> Topic | str:
    if not text.startswith("kafka://"):
        return text
    if not (match := re.fullmatch(r"kafka://([^/]+)/([^/]+)", text)):
        raise ArgumentTypeError(f"{text!r} is not of the form kafka://HOST:PORT/TOPIC")
    return Topic(*match.groups())


def read_required_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read the price history or fail if missing, so commands that write output never treat a mistyped path as empty."""
    return read_prices(spark, require_input(spark, path))


PRICES_HELP = "the price history: a table whose path ends in .parquet, or CSV files"
PRICES_ARG = argument("prices", PRICES_HELP)
LANDING_ARG = argument("landing", "the folder of landed JSON-lines files")
CUTOFF_ARG = day("--cutoff", "the first day of the live period", LIVE_START_DATE)

RESULT_OPTIONS = (
    argument(
        "--save",
        "write the whole result to this new folder instead of showing it",
        metavar="FOLDER",
    ),
    argument(
        "--save-as",
        "the format for --save",
        choices=("parquet", "csv", "json"),
        default="parquet",
    ),
    argument("--rows", "how many rows to show", type=int, default=50),
)
