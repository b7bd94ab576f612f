"""Helpers for building small test inputs. Rows specify only the fields a test needs; the rest are null."""

import json
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickline.sources.price_csv import HEADER
from wickline.sources.tables import DAILY_PRICES, LIVE_TICKS, Table

FEED_START = datetime(2026, 4, 7, 23, 58, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def utc_noon(iso_date: str) -> datetime:
    return datetime.fromisoformat(f"{iso_date}T12:00Z")


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the start of the live feed, which crosses midnight after two minutes."""
    return FEED_START + timedelta(seconds=seconds)


def arrow_table(schema: str, rows: list[dict | tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: list[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def price(ticker: str | None, trade_day: str | None, **fields) -> dict:
    return {
        "ticker": ticker,
        "trade_ts": trade_day and utc_noon(trade_day),
        "company_name": f"{ticker} Inc.",
        **fields,
    }


def make_price_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a daily prices DataFrame, defaulting row_id to each row's 1-based position."""
    return frame(
        spark,
        DAILY_PRICES.schema,
        [{"row_id": i, **row} for i, row in enumerate(rows, 1)],
    )


def closes(
    ticker: str, values: list[float], first_day: str = "2023-01-01", **fields
) -> list[dict]:
    """Build price rows for consecutive days, using each value as both the close and the adjusted close."""
    days = [str(day(first_day) + timedelta(days=i)) for i in range(len(values))]
    return [
        price(ticker, d, close_price=float(v), adj_close=float(v), **fields)
        for d, v in zip(days, values)
    ]


def tick(
    tick_id: int,
    seconds: float,
    ticker: str | None = "A",
    close: float | None = 10.0,
    **fields,
) -> dict:
    defaults = {
        "tick_id": tick_id,
        "msg_ts": at(seconds),
        "ticker": ticker,
        "trade_date": "2024-01-02",
    }
    return {**defaults, "close_price": close, **fields}


def make_tick_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, LIVE_TICKS.schema, rows)


def append_parquet_file(
    data_dir: Path, table: Table, rows: list[dict | tuple] | pa.Table
) -> None:
    """Add one Parquet file to a table in `data_dir` atomically, as streaming file sources require."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    target = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else arrow_table(table.schema, rows),
        table_dir / "_incoming",
    )
    (table_dir / "_incoming").rename(target)


def write_lines(path: Path, lines: list[str], seconds: float = 0) -> str:
    """Write a text file with a modification time `seconds` after the feed start, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    os.utime(path, (at(seconds).timestamp(),) * 2)
    return str(path)


def write_price_file(path: Path, records: list[str], seconds: float = 0) -> str:
    return write_lines(path, [HEADER, *records], seconds)


def record(
    trade_day: str,
    ticker: str,
    close: float | str,
    volume: int | str = 100,
    sector: str = "Tech",
) -> str:
    """Return a price CSV line for a candle that opens at 10."""
    return f"{trade_day},{ticker},{ticker} Inc.,{sector},Chips,10,99,1,{close},{close},{volume}"


def candle_json(trade_day: str, ticker: str, close: float, **fields) -> str:
    """Return the JSON for a candle that opens at 10, for use as a message payload or landed line."""
    candle = {
        "Date": trade_day,
        "Ticker": ticker,
        "Open": 10,
        "High": 99,
        "Low": 1,
        "Close": close,
        "Volume": 100,
    }
    return json.dumps({**candle, **fields})


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
