"""Fuzz tests comparing the JSON and CSV parsers with Python's standard library on thousands of synthetic inputs."""

import csv
import io
import json
import math
import random
from collections import Counter
from decimal import Decimal

import pytest

from tests.building import at, frame
from tests.comparing import assert_same_rows
from wickline.plans.feed import profile_fields
from wickline.sources.landed import validate_files
from wickline.sources.messages import parse_messages
from wickline.sources.price_csv import parse_price_lines
from wickline.sources.tables import TICK_MESSAGES

VALID_JSON_TEXTS = [
    '{"Date":"2024-01-02","Ticker":"AB","Close":10.5,"Volume":200}',
    '{"Ticker": "a\\"b\\u00e9", "More": {"a": [1, "]"]}, "Close": "", "Volume": 1e2, "Date": null}',
]
JSON_TYPE_NAMES = {
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def try_parse_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def mangled() -> dict[str, dict | None]:
    """Map fuzzed JSON strings (truncated, or with up to three character edits) to their parsed object or None."""
    rng = random.Random(5)
    texts = {
        text[:length] for text in VALID_JSON_TEXTS for length in range(1, len(text) + 1)
    }
    for _ in range(20_000):
        text = rng.choice(VALID_JSON_TEXTS)
        for _ in range(rng.choice([1, 1, 2, 3])):
            i = rng.randrange(len(text) + 1)
            text = (
                text[:i]
                + rng.choice(["", *'"\\,:{}[]01.-+e \t/s'])
                + text[i + rng.randrange(2) :]
            )
        texts.add(text)
    return {text: try_parse_object(text) for text in sorted(texts)}


@pytest.fixture
def messages(spark, mangled):
    return frame(
        spark,
        TICK_MESSAGES.schema,
        [(i, at(0), text.encode()) for i, text in enumerate(mangled)],
    )


def test_message_parsing_matches_stdlib_json(messages, mangled):
    def get_expected(fields: dict | None) -> tuple:
        close, volume = ((fields or {}).get(name) for name in ("Close", "Volume"))
        is_valid_price = isinstance(close, Decimal) and math.isfinite(float(close))
        is_valid_volume = (
            isinstance(volume, Decimal) and abs(volume) < 2**63 and volume % 1 == 0
        )
        return (
            fields is not None,
            float(close) if is_valid_price else None,
            int(volume) if is_valid_volume else None,
        )

    actual = (
        parse_messages(messages)
        .select("payload", "is_object", "close_price", "volume")
        .collect()
    )
    assert [
        row for row in actual if row[1:] != get_expected(mangled[row.payload.decode()])
    ] == []


def test_landed_line_validation_matches_stdlib_json(spark, mangled):
    lines_df = frame(
        spark, "file_name string, line_text string", [(text, text) for text in mangled]
    )
    expected = [
        (text, int(fields is None), int("Date" in (fields or {})))
        for text, fields in mangled.items()
    ]
    assert_same_rows(
        validate_files(lines_df).select("file_name", "bad_lines", "dated_lines"),
        expected,
    )


def test_field_profile_matches_stdlib_json(messages, mangled):
    members = [
        member for fields in mangled.values() if fields for member in fields.items()
    ]
    counts = Counter(
        (name, "empty_string" if value == "" else JSON_TYPE_NAMES[type(value)])
        for name, value in members
    )
    profile_df = profile_fields(messages).select(
        "field_name", "value_kind", "message_count"
    )
    assert_same_rows(profile_df, [(*field, count) for field, count in counts.items()])


def test_csv_parser_round_trips_stdlib_csv_records(spark):
    rng, expected_by_line = random.Random(6), {}
    for _ in range(10_000):
        texts = [
            "".join(rng.choices('""\\,, \t#\'aé', k=rng.randrange(5))) for _ in range(4)
        ]
        fields = ["2024-01-02", *texts, *["1"] * rng.choice([5, 6, 6, 6, 7])]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        expected_by_line[buffer.getvalue()] = (
            *[text or None for text in texts],
            len(fields) != 11,
        )
    parsed_df = parse_price_lines(
        frame(spark, "line_text string", [(line,) for line in expected_by_line])
    )
    result = parsed_df.selectExpr(
        "line_text",
        "ticker",
        "company_name",
        "sector",
        "industry",
        "reason <=> 'field_count'",
    )
    assert [
        row for row in result.collect() if row[1:] != expected_by_line[row.line_text]
    ] == []
