"""Small synthetic tables covering the edge cases their schemas allow. All rows, including malformed text, are test data.

They contain ties, values exactly on thresholds, non-finite numbers, text that sorts differently in UTF-16, negative
ids, dates before 1970, one skewed ticker with a third of the rows, and a tick that is redelivered hundreds of times.
Rows are shuffled and split across several files.
"""

import csv
import io
import json
import math
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

from tests.building import at, append_parquet_file
from wickline.sources.price_csv import HEADER
from wickline.sources.tables import (
    DAILY_PRICES,
    LANDED_LINES,
    LIVE_TICKS,
    PRICE_LINES,
    TICK_MESSAGES,
    VIEW_REQUESTS,
)

INPUT_TABLES = (
    DAILY_PRICES,
    PRICE_LINES,
    TICK_MESSAGES,
    LIVE_TICKS,
    LANDED_LINES,
    VIEW_REQUESTS,
)

HOT = "HOT"
TICKERS = [
    HOT,
    "AAPL",
    "aapl",
    " AAPL",
    "",
    " ",
    "BRK.B",
    "Ａ",
    "\U0001f4c8",
    "FLAT",
    "TWIN1",
    "TWIN2",
    "É",
    "Z",
]
SECTORS = ["Tech", "tech", " Tech ", "", 'Media, "Live"', "null", "Two\nLines"]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -5.25]
BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-2",
    "2024-01-02 ",
    "2024-01-02T00:00",
    "unknown",
]
EDGE_CASE_DATES = [*BAD_DATES, "2023-12-29", "2027-01-04"]
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

MALFORMED_JSON = [
    "",
    "  ",
    "{}",
    "null",
    "12",
    '"text"',
    "[]",
    '[{"Date":"2024-01-02","Ticker":"Z"}]',
    '{"Date":"2024-01-02","Ticker":"Z"',
    '{"Date":"2024-01-02","Ticker":"Z"} and more',
    '{"Date":"2024-01-02","Ticker":"Z"}{"Date":"2024-01-03"}',
    '{"Date":"2024-01-02","Ticker":"Z"},{"Date":"2024-01-03"}',
    "{'Date':'2024-01-02','Ticker':'Z'}",
    '{"Date":null}',
    '{"date":"2024-01-02","ticker":"Z"}',
    ' {"Date":"2024-01-02","Ticker":"Z","Open":1e2,"High":1E+3,"Low":5,"Close":1e999,"Volume":1e3} ',
    '{"Date":"2024-01-02","Ticker":"Z","Volume":9223372036854775807,"Venue":{"Date":"x","a":[{"Close":1}]}}',
    '{"Date":"2024-01-02","Ticker":"Z","Volume":9223372036854775808,"":"s","s":"\\"\\\\"}',
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    chance = random.Random(seed)
    generators = (
        _generate_prices,
        _generate_price_lines,
        _generate_messages,
        _ticks,
        _generate_landed_lines,
        _generate_requests,
    )
    for table, generate_rows in zip(INPUT_TABLES, generators):
        rows = generate_rows(chance)
        chance.shuffle(rows)
        for part in range(3):
            append_parquet_file(data_dir, table, rows[part::3])


def write_empty_tables(data_dir: Path) -> None:
    for table in INPUT_TABLES:
        append_parquet_file(data_dir, table, [])


def _maybe_replace(
    chance: random.Random, value, replacements: list, probability: float = 0.03
):
    return chance.choice(replacements) if chance.random() < probability else value


def _random_candle(chance: random.Random, close: float) -> dict:
    open_price = round(close * chance.choice([1, 1, 0.97, 0.99, 1.01, 1.03]), 2)
    high = round(max(open_price, close) + chance.choice([0, 0.1, 1]), 2)
    low = round(min(open_price, close) - chance.choice([0, 0.2, 2, -3]), 2)
    prices = {
        name: _maybe_replace(chance, value, EDGE_CASE_NUMBERS)
        for name, value in zip(PRICE_COLUMNS, (open_price, high, low, close))
    }
    volume = _maybe_replace(
        chance, chance.choice([100, 100, 200, 300, 10**6, 10**9]), [None, 0, -7], 0.1
    )
    return {**prices, "volume": volume}


def _generate_prices(chance: random.Random) -> list[dict]:
    days = [date(1969, 12, 31), date(2019, 12, 31), date(2020, 1, 1)]
    days += [date(2022, 12, 1) + timedelta(days=7 * i) for i in range(35)]
    days += [date(2023, 8, 1) + timedelta(days=i) for i in range(220) if i % 7 != 4]
    days += [
        date(2026, 12, 24),
        date(2026, 12, 25),
        date(2026, 12, 31),
        date(2027, 1, 1),
    ]
    trends = [[chance.gauss(0, 0.04) for _ in days] for _ in range(2)]
    rows = []
    for ticker_index, ticker in enumerate(TICKERS):
        price = 50.0
        sector = SECTORS[ticker_index % len(SECTORS)]
        for i, day in enumerate(days[: 40 if ticker == "Z" else None]):
            if ticker != "FLAT":
                price = max(
                    3.0,
                    price
                    * math.exp(
                        trends[ticker_index % 2][i]
                        + chance.gauss(0, 0.015 + ticker_index / 600)
                    ),
                )
            sector = _maybe_replace(chance, sector, SECTORS, 0.01)
            for _ in range(
                7 if ticker == HOT else _maybe_replace(chance, 1, [0, 0, 2], 0.1)
            ):
                close = round(price, 1)
                trade_time = _maybe_replace(
                    chance, time(5), [time.min, time.max, time(19)], 0.3
                )
                rows.append(
                    {
                        "trade_ts": _maybe_replace(
                            chance, datetime.combine(day, trade_time, UTC), [None]
                        ),
                        "ticker": _maybe_replace(chance, ticker, [None]),
                        "company_name": _maybe_replace(
                            chance, f"{ticker}, Inc.", [None, "", "Renamed"]
                        ),
                        "sector": (
                            None
                            if ticker == "É"
                            else _maybe_replace(chance, sector, [None])
                        ),
                        "industry": (
                            None
                            if ticker == " "
                            else _maybe_replace(
                                chance, ["Chips", ""][ticker_index % 2], [None]
                            )
                        ),
                        **_random_candle(chance, close),
                        "adj_close": _maybe_replace(
                            chance,
                            close * _adjustment_factor(ticker, i),
                            EDGE_CASE_NUMBERS,
                        ),
                    }
                )
    ids = chance.sample(range(-(10**12), 10**12), len(rows))
    return [{"row_id": row_id, **row} for row_id, row in zip(ids, rows)]


def _adjustment_factor(ticker: str, day_index: int) -> float:
    return 1.0 if ticker != "AAPL" else [0.5, 0.99, 1.0, 0.95, 0.5][day_index // 50]


def _generate_price_lines(chance: random.Random) -> list[dict]:
    numeric_edge_cases = [
        "",
        "N/A",
        "NaN",
        "Infinity",
        "1,200",
        "10.5",
        "1e3",
        "1.5d",
        "0x10",
        "-3",
        "+4",
        ".5",
        "1e999",
    ]
    rows = []
    for line_id in range(600):
        day = date(2023, 12, 28) + timedelta(days=chance.randrange(8))
        timestamp = f"{day}{chance.choice(['', ' 00:00:00-05:00', ' 22:00:00-05:00', ' 01:00:00+09:00'])}"
        fields = [
            _maybe_replace(
                chance,
                timestamp,
                [*EDGE_CASE_DATES, f"{day} 25:00:00-05:00", f"{day} 10:00:00"],
                0.1,
            ),
            chance.choice([*TICKERS, "NEW", "#1"]),
            chance.choice(
                [
                    'The "Best", Inc.',
                    "商事",
                    "",
                    " padded ",
                    "back\\slash",
                    "ends in \\",
                ]
            ),
            chance.choice(SECTORS[:-1]),
            "Chips",
            *[
                _maybe_replace(
                    chance,
                    str(chance.randrange(1, 9999) / 100),
                    numeric_edge_cases,
                    0.1,
                )
                for _ in range(5)
            ],
            _maybe_replace(
                chance,
                chance.choice(["100", "10.0", "9007199254740993"]),
                numeric_edge_cases,
                0.2,
            ),
        ]
        buffer = io.StringIO()
        record = _maybe_replace(
            chance,
            fields,
            [fields[:1], fields[:9], fields[:10], [*fields, ""], [*fields, "USD"]],
            0.1,
        )
        quoting = _maybe_replace(chance, csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.2)
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(record)
        file_index = line_id // 100
        rows.append(
            {
                "line_id": 3 * line_id,
                "file_name": f"prices-{file_index}.csv",
                "delivered_ts": at(-(file_index // 2) * 3600),
                "line_text": _maybe_replace(
                    chance, buffer.getvalue(), ["", " ", HEADER, ",,,,,,,,,,"], 0.05
                ),
            }
        )
    return rows


def _random_tick_json(chance: random.Random) -> str:
    edge_case_values = [None, "", "NaN", "12.5", True, [1], {"a": 1}, 10.5, -1]
    candle = _random_candle(chance, chance.choice([10.0, 11.0]))
    fields = {
        "Date": _maybe_replace(
            chance, chance.choice(["2024-01-02", "2024-01-03"]), EDGE_CASE_DATES, 0.1
        ),
        "Ticker": _maybe_replace(
            chance, chance.choice([HOT, "AAPL"]), [*TICKERS[:9], "NEW", None], 0.15
        ),
    }
    for name, value in zip(("Open", "High", "Low", "Close", "Volume"), candle.values()):
        fields[name] = _maybe_replace(
            chance,
            value if value is not None and math.isfinite(value) else 10.0,
            edge_case_values,
        )
    return json.dumps(
        {k: v for k, v in fields.items() if chance.random() > 0.02},
        ensure_ascii=chance.random() < 0.5,
    )


def _generate_messages(chance: random.Random) -> list[dict]:
    payloads = [
        text.encode()
        for text in (*MALFORMED_JSON, *(_random_tick_json(chance) for _ in range(500)))
    ]
    payloads += [None, b'{"Date":"2024-01-02","Ticker":"\xff"}', *payloads[:40]]
    return [
        {
            "msg_id": 5 * i - 50,
            "msg_ts": at(chance.randrange(10**8) / 10**6),
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]


def _random_timestamp(chance: random.Random, seconds: float) -> datetime:
    """Floor to three seconds and add occasional jitter, so that intervals often fall on or near a threshold."""
    return at(3 * (seconds // 3)) + timedelta(
        microseconds=chance.choice([0, 0, 0, 1, -1, 1500])
    )


def _ticks(chance: random.Random) -> list[dict]:
    rows, seconds, tick_id = [], 0.0, -1000
    for i in range(1500):
        seconds += _maybe_replace(chance, chance.random() * 1.5, [6, 57], 0.01)
        tick_id += chance.choice([1, 1, 2, 10**9])
        trade_date = str(date(2024, 1, 1) + timedelta(days=i // 100 % 4))
        row = {
            "tick_id": tick_id,
            "msg_ts": _random_timestamp(
                chance, seconds - _maybe_replace(chance, 0, [3, 60, 63, 900, 400_000])
            ),
            "trade_date": _maybe_replace(chance, trade_date, EDGE_CASE_DATES, 0.06),
            "ticker": _maybe_replace(chance, HOT, [*TICKERS[1:12], "NEW", None], 0.6),
            **_random_candle(
                chance,
                _maybe_replace(
                    chance, 100.0, [90.0, 110.0, 89.99, 90.01, 10.0, 1000.0], 0.3
                ),
            ),
        }
        rows += [row] * (700 if i == 333 else _maybe_replace(chance, 1, [2, 3]))
    return rows


def _generate_landed_lines(chance: random.Random) -> list[dict]:
    files = [
        [None],
        ["", " \t"],
        ["{}"],
        ['{"Ticker":"AAPL"}'],
        ['{"Date":null,"Ticker":"Z"}'],
    ]
    files += [
        [_random_tick_json(chance), text, _random_tick_json(chance)]
        for text in MALFORMED_JSON
    ]
    files += [
        [_random_tick_json(chance) for _ in range(size)]
        for size in (1, 2, 3, 5, 8, 13, 21, 200)
    ]
    rows = []
    for file_index, lines in enumerate(files):
        edge_case_names = [
            f"{file_index}.json.tmp",
            f"{file_index}.JSON",
            f"../a b/{file_index}.json",
        ]
        file_name = _maybe_replace(
            chance, f"ticks-{file_index}.json", edge_case_names, 0.2
        )
        offset_seconds = (
            chance.choice([0, 59.999999, 60, 120]) if len(lines) < 200 else 120
        )
        for text in lines:
            written_ts = at(offset_seconds - _maybe_replace(chance, 0, [1]))
            rows.append(
                {
                    "line_id": 2 * len(rows),
                    "file_name": file_name,
                    "written_ts": written_ts,
                    "line_text": text,
                }
            )
    return rows


def _generate_requests(chance: random.Random) -> list[dict]:
    edge_case_starts = [None, date(1900, 1, 1), date(1969, 12, 31), date(2030, 1, 1)]
    rows = []
    for request_id in range(400):
        start = date(2023, 12, 10) + timedelta(days=chance.randrange(30))
        end = start + timedelta(days=chance.choice([-1, 0, 1, 7, 30, 31, 32, 500]))
        row = {
            "request_id": request_id,
            "requested_ts": _random_timestamp(
                chance,
                _maybe_replace(chance, chance.uniform(-60, 1700), [-500_000], 0.1),
            ),
            "panel": chance.choice(["chart", "chart", "gainers", "sectors", "Chart"]),
            "ticker": _maybe_replace(
                chance, HOT, [*TICKERS, "NEW", "NOWHERE", None], 0.6
            ),
            "chart_type": chance.choice(["candlestick", "line", "line", "bars", None]),
            "start_date": _maybe_replace(chance, start, edge_case_starts, 0.1),
            "end_date": _maybe_replace(
                chance, end, [None, date(1970, 1, 2), date.max], 0.1
            ),
        }
        rows += [row] * _maybe_replace(chance, 1, [2], 0.1)
    return rows
