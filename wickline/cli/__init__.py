"""Command-line interface with one subcommand per job or dashboard panel. Run `wickline --help` to list them."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.cli import batch, dashboard, live
from wickline.cli.arguments import RESULT_OPTIONS, CommandError
from wickline.session import build_session
from wickline.storage.csv_files import write_csv_folder

COMMANDS = (*batch.COMMANDS, *live.COMMANDS, *dashboard.COMMANDS)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    log_level = options.pop("log_level")
    output_options = {
        name: options.pop(name)
        for name in ("save", "save_as", "rows")
        if name in options
    }
    if "spark" in inspect.signature(command.run).parameters:
        options["spark"] = SparkSession.getActiveSession() or build_session()
        options["spark"].sparkContext.setLogLevel(log_level)
    try:
        result = command.run(**options)
    except (CommandError, FileNotFoundError, ValueError) as error:
        print(f"wickline {command.name}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        _run_until_stopped(result)
    elif isinstance(result, DataFrame):
        _show_or_save(result, **output_options)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Subcommands that return a DataFrame also get options to show or save it."""
    parser = argparse.ArgumentParser(
        "wickline", description="Analytics for daily share prices and their live feed."
    )
    parser.add_argument(
        "--log-level",
        choices=("ERROR", "WARN", "INFO"),
        default="ERROR",
        help="of Spark's own log",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command.run)
        subparser = subcommands.add_parser(
            command.name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        returns_dataframe = (
            inspect.signature(command.run).return_annotation is DataFrame
        )
        for flag, settings in (
            *command.arguments,
            *(RESULT_OPTIONS if returns_dataframe else ()),
        ):
            subparser.add_argument(flag, **settings)
    return parser


def _show_or_save(df: DataFrame, save: str | None, save_as: str, rows: int) -> None:
    if not save:
        df.show(rows, truncate=False)
    elif save_as == "csv":
        write_csv_folder(df, save, mode="errorifexists")
    else:
        df.write.save(save, format=save_as, mode="errorifexists")


def _run_until_stopped(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()
