"""Serialize price rows to the price feed's JSON messages, and parse those messages into ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from wickline.functions.candles import (
    CANDLE_COLUMNS,
    any_price_matches,
    is_inconsistent_candle,
)
from wickline.functions.columns import first_matching_label, is_unnamed
from wickline.functions.dates import iso_date, utc_day
from wickline.functions.json_text import (
    json_integer,
    parse_json_object,
    to_json_object,
    utf8_text,
)
from wickline.functions.numbers import finite
from wickline.operators.parsing import with_parsed
from wickline.sources.price_csv import PRICE_FILE_FIELDS

# The candlestick schema: the message fields that the stream keeps. Volume is read as a double because Spark
# rejects 10.0 as an integer, and producers use that format whenever their column has missing values.
TICK_FIELDS = {
    "Date": "string",
    "Ticker": "string",
    "Open": "double",
    "High": "double",
    "Low": "double",
    "Close": "double",
    "Volume": "double",
}
_PRICES = ("Open", "High", "Low", "Close")


def price_payload(nulls_as_empty: bool = True) -> Column:
    """Serialize a price row to JSON. Null and non-finite values become "" if `nulls_as_empty`, otherwise JSON null."""
    fields = {field: col(column) for field, column in PRICE_FILE_FIELDS.items()}
    fields.update({field: finite(fields[field]) for field in (*_PRICES, "Adj_Close")})
    fields["Date"] = utc_day("trade_ts").cast("string")
    return to_json_object(fields, nulls_as_empty)


def with_tick_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Parse a JSON string column into trade_date and ticker (both unvalidated strings) and the OHLCV columns.

    Missing, quoted and non-finite numbers become null. `is_object` indicates whether the input was one JSON object.
    """
    schema = ", ".join(
        f"{field} {data_type}" for field, data_type in TICK_FIELDS.items()
    )
    tick = col("tick")
    columns = {
        "is_object": tick.isNotNull(),
        "trade_date": tick["Date"],
        "ticker": tick["Ticker"],
        **{PRICE_FILE_FIELDS[field]: finite(tick[field]) for field in _PRICES},
        "volume": json_integer(json_col, "Volume", tick["Volume"]),
    }
    return (
        with_parsed(df, "tick", parse_json_object(json_col, schema))
        .withColumns(columns)
        .drop("tick")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed tick columns to a batch or streaming DataFrame of messages."""
    return with_tick_fields(
        messages.withColumn("text", utf8_text("payload")), "text"
    ).drop("text")


def messages_to_ticks(messages: DataFrame) -> DataFrame:
    """Convert batch or streaming messages to the parsed, unvalidated ticks that the live jobs consume."""
    tick_id = col("msg_id").alias("tick_id")
    return parse_messages(messages).select(
        tick_id, "msg_ts", "trade_date", "ticker", *CANDLE_COLUMNS
    )


def rejection_reason() -> Column:
    """Return the reason a parsed message fails candlestick validation, or null if it is valid."""
    return first_matching_label(
        {
            "not_json": ~col("is_object"),
            "no_ticker": is_unnamed("ticker"),
            "bad_date": iso_date("trade_date").isNull(),
            "missing_number": any_price_matches(isnull) | col("volume").isNull(),
            "bad_candle": is_inconsistent_candle(),
            "negative_volume": col("volume") < 0,
        }
    )
