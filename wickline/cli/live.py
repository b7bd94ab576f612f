"""Subcommands for the feed and the streaming jobs."""

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.cli.arguments import (
    LANDING_ARG,
    PRICES_ARG,
    PRICES_HELP,
    Command,
    CommandError,
    argument,
    read_required_prices,
    feed_argument,
    year_range_argument,
)
from wickline.defaults import LIVE_YEARS, MESSAGES_PER_SECOND, REFRESH_SECONDS
from wickline.jobs import live_path, publish, recovery, upkeep
from wickline.models import anomalies
from wickline.sources.messages import messages_to_ticks
from wickline.sources.streams import StartAt, Topic, stream_files, stream_messages
from wickline.sources.tables import (
    DAILY_PRICES,
    TICK_MESSAGES,
    VIEW_REQUESTS,
    read_parquet,
    require_input,
)
from wickline.storage.files import get_checkpoint_path
from wickline.streaming import (
    chart_updates,
    ingest,
    keyed_topic,
    sector_upserts,
    sequence,
    serving,
    vwap,
    windows,
)
from wickline.streaming.runner import REFRESH_TRIGGER, AVAILABLE_NOW_TRIGGER, Trigger


class StreamingView(NamedTuple):
    """A view maintained from a tick stream. `needs` names the option its job requires, if any."""

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    needs: str | None = None


VIEWS = {
    "series": StreamingView(
        serving.start_series_refresh, serving.read_series, needs="prices"
    ),
    "quote-board": StreamingView(serving.start_quote_board, serving.read_quote_board),
    "sector-days": StreamingView(
        sector_upserts.start_live_sectors,
        sector_upserts.read_streamed_sector_days,
        needs="prices",
    ),
    "tick-rate": StreamingView(windows.start_tick_rate, windows.read_tick_rate),
    "most-active": StreamingView(windows.start_most_active, windows.read_most_active),
    "minute-candles": StreamingView(
        windows.start_minute_candles, windows.read_minute_candles
    ),
    "volatility": StreamingView(
        windows.start_sliding_volatility, windows.read_sliding_volatility
    ),
    "sessions": StreamingView(windows.start_sessions, windows.read_sessions),
    "vwap": StreamingView(vwap.start_vwap, vwap.read_vwap),
    "spike-alerts": StreamingView(
        sequence.start_spike_alerts, sequence.read_spike_alerts
    ),
    "distinct-ticks": StreamingView(
        sequence.start_replay_filter, sequence.read_first_occurrences
    ),
    "chart-updates": StreamingView(
        chart_updates.start_chart_updates,
        chart_updates.read_chart_updates,
        needs="requests",
    ),
    "anomalies": StreamingView(
        anomalies.start_anomaly_scoring,
        anomalies.read_anomaly_scores,
        needs="model_path",
    ),
}


def publish_prices(
    spark: SparkSession,
    prices: str,
    target: Topic | str,
    years: tuple[int, int],
    rate: int,
) -> None:
    """Publish the stored prices once, as JSON messages in date order."""
    publish.run_publish(read_required_prices(spark, prices), target, years, rate)


def land_ticks(
    spark: SparkSession,
    source: Topic | str,
    landing: str,
    start_at: StartAt,
    trigger: Trigger,
) -> StreamingQuery:
    """Parse messages as candlesticks and append them to a landing folder of JSON Lines files."""
    return ingest.start_ingest(spark, source, landing, start_at, trigger)


def validate_ticks(
    spark: SparkSession,
    source: Topic | str,
    output: str,
    start_at: StartAt,
    trigger: Trigger,
) -> StreamingQuery:
    """Append valid candlesticks to a table and quarantine all other messages with a rejection reason."""
    return ingest.start_validation(spark, source, output, start_at, trigger)


def show_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Show the messages quarantined by `validate`."""
    return ingest.read_quarantine(spark, output)


def recover_quarantined(spark: SparkSession, output: str) -> None:
    """Repair and ingest the messages quarantined by `validate` whose data is complete."""
    recovery.recover_messages(spark, require_input(spark, output))


def show_out_of_order(spark: SparkSession, output: str) -> DataFrame:
    """Show the ticks that arrived too late to be evaluated by the spike-alerts view."""
    return sequence.read_out_of_order_ticks(spark, output)


def relay(
    spark: SparkSession,
    messages: str,
    target: Topic | str,
    output: str,
    partitions: int,
    batch_limit: int | None,
) -> DataFrame:
    """Relay stored messages through a topic keyed by ticker, and show those that were out of order."""
    stored_messages = read_parquet(
        spark, require_input(spark, messages), TICK_MESSAGES.schema
    )
    keyed_topic.relay_messages(stored_messages, target, output, partitions, batch_limit)
    return keyed_topic.read_out_of_order_messages(spark, output)


def keep_landing_small(
    spark: SparkSession,
    prices: str,
    source: Topic | str,
    output: str,
    start_at: StartAt,
    trigger: Trigger,
) -> DataFrame:
    """Ingest to OUTPUT/landing, compact to OUTPUT/compacted and purge in a loop; with --once, show the charts."""
    refresh_cycles = upkeep.run_chart_refresh_loop(
        read_required_prices(spark, prices), source, output, start_at
    )
    while trigger != AVAILABLE_NOW_TRIGGER:
        next(refresh_cycles)
        time.sleep(REFRESH_SECONDS)
    return next(refresh_cycles)


def keep_view(
    spark: SparkSession,
    view: str,
    source: Topic | str,
    output: str,
    start_at: StartAt,
    trigger: Trigger,
    **options,
) -> StreamingQuery:
    """Start the streaming query that maintains a live view from the feed's messages."""
    job = VIEWS[view]
    job_options = {name: value for name, value in options.items() if value}
    if job.needs and job.needs not in job_options:
        raise CommandError(f"{view} needs {_option_to_flag(job.needs)}")
    if unsupported_options := sorted(job_options.keys() - {job.needs}):
        raise CommandError(
            f"{view} does not take {_option_to_flag(unsupported_options[0])}"
        )
    if "prices" in job_options:
        job_options["prices"] = read_required_prices(spark, job_options["prices"])
    if "requests" in job_options:
        job_options["requests"] = stream_files(
            spark, job_options["requests"], VIEW_REQUESTS.schema
        )
    ticks = messages_to_ticks(
        stream_messages(spark, source, get_checkpoint_path(output), start_at)
    )
    return job.start(ticks=ticks, output=output, trigger=trigger, **job_options)


def follow_prices(
    spark: SparkSession, prices: str, output: str, trigger: Trigger
) -> StreamingQuery:
    """Maintain a sector-days view by streaming price rows and corrections from a folder."""
    return sector_upserts.start_sector_upsert(
        stream_files(spark, prices, DAILY_PRICES.schema), output, trigger
    )


def show_view(spark: SparkSession, view: str, output: str) -> DataFrame:
    """Show a live view as of its last complete refresh."""
    return VIEWS[view].read(spark, output)


def run_live_path(
    spark: SparkSession,
    prices: str,
    messages: str,
    landing: str,
    passes: int,
    years: tuple[int, int],
) -> DataFrame:
    """Publish, ingest, land and merge with history in one run, and summarise each ticker's chart data."""
    return live_path.run_live_pipeline(
        read_required_prices(spark, prices), messages, landing, passes, years
    )


def _option_to_flag(option: str) -> str:
    return "--" + option.replace("_", "-")


_SOURCE_ARG = feed_argument("source")
_VIEW_ARG = argument("view", "the view", choices=VIEWS)
_OUTPUT_ARG = argument("output", "the folder of the job's tables and checkpoint")
_START_AT_ARG = argument(
    "--start-at",
    "where a first start begins",
    choices=("earliest", "latest"),
    default="latest",
)
_ONCE_ARG = argument(
    "--once",
    "stop when caught up",
    dest="trigger",
    action="store_const",
    const=AVAILABLE_NOW_TRIGGER,
    default=REFRESH_TRIGGER,
)

COMMANDS = (
    Command(
        "publish",
        publish_prices,
        [
            PRICES_ARG,
            feed_argument("target"),
            year_range_argument(LIVE_YEARS),
            argument(
                "--rate", "messages per second", type=int, default=MESSAGES_PER_SECOND
            ),
        ],
    ),
    Command("ingest", land_ticks, [_SOURCE_ARG, LANDING_ARG, _START_AT_ARG, _ONCE_ARG]),
    Command(
        "validate", validate_ticks, [_SOURCE_ARG, _OUTPUT_ARG, _START_AT_ARG, _ONCE_ARG]
    ),
    Command("quarantine", show_quarantine, [_OUTPUT_ARG]),
    Command("recover", recover_quarantined, [_OUTPUT_ARG]),
    Command("out-of-order", show_out_of_order, [_OUTPUT_ARG]),
    Command(
        "relay",
        relay,
        [
            argument("messages", "the folder of messages"),
            feed_argument("target"),
            _OUTPUT_ARG,
            argument(
                "--partitions",
                "of the topic",
                type=int,
                default=keyed_topic.TOPIC_PARTITIONS,
            ),
            argument("--batch-limit", "the most messages in a micro-batch", type=int),
        ],
    ),
    Command(
        "upkeep",
        keep_landing_small,
        [PRICES_ARG, _SOURCE_ARG, _OUTPUT_ARG, _START_AT_ARG, _ONCE_ARG],
    ),
    Command(
        "keep",
        keep_view,
        [
            _VIEW_ARG,
            _SOURCE_ARG,
            _OUTPUT_ARG,
            _START_AT_ARG,
            _ONCE_ARG,
            argument("--prices", f"for series and sector-days, {PRICES_HELP}"),
            argument(
                "--requests",
                "for chart-updates, the folder in which dashboard requests arrive",
            ),
            argument(
                "--model-path", "for anomalies, the model that `train anomalies` stored"
            ),
        ],
    ),
    Command(
        "follow-prices",
        follow_prices,
        [argument("prices", "a folder of Parquet files"), _OUTPUT_ARG, _ONCE_ARG],
    ),
    Command("show", show_view, [_VIEW_ARG, _OUTPUT_ARG]),
    Command(
        "live-path",
        run_live_path,
        [
            PRICES_ARG,
            argument("messages", "the folder of messages"),
            LANDING_ARG,
            argument("--passes", "how often the prices are sent", type=int, default=2),
            year_range_argument(LIVE_YEARS),
        ],
    ),
)
