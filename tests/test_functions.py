"""Tests for column expressions on hand-picked and random values. The malformed strings are synthetic."""

import json
import math
import random
import re
from contextlib import suppress
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.building import frame, settings
from wickline.functions import dates, json_text, labels, numbers
from wickline.functions.columns import has_text, is_unnamed
from wickline.sources.messages import with_tick_fields


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert that an expression maps the keys of a dict to its values, with ANSI mode on and off."""

    def assert_maps(expression, data_type: str, expected: dict) -> None:
        df = frame(
            spark, f"position int, value {data_type}", list(enumerate(expected))
        ).orderBy("position")
        results = df.select(expression("value")).toArrow().column(0).to_pylist()
        assert dict(zip(expected, results)) == expected

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_maps


def test_volume_label_changes_unit_at_exact_thresholds(check):
    expected = {
        999_999: "999999",
        10**6: "1.00M",
        999_999_999: "1000.00M",
        10**9: "1.00B",
        -5 * 10**9: "-5000000000",
    }
    check(
        labels.volume_label,
        "bigint",
        {**expected, 1_234_565_000_000: "1234.57B", 2_675_000: "2.67M", None: None},
    )


def test_change_label_is_signed_and_rounds_exact_binary_value(check):
    expected = {
        2.675: "+2.67%",
        0.125: "+0.12%",
        1.005: "+1.00%",
        0.0: "0.00%",
        -0.001: "-0.00%",
        1234.5: "+1234.50%",
    }
    check(labels.change_label, "double", {**expected, None: None})


def test_format_two_decimals_matches_python_on_midpoints_and_random_values(check):
    rng = random.Random(1)
    values = [n / 1000 for n in range(5, 20_000, 10)] + [
        rng.random() * 10 ** (i % 12) for i in range(2000)
    ]
    check(
        lambda name: labels.format_two_decimals(col(name)),
        "double",
        {value: f"{value:.2f}" for value in values},
    )


def test_decimal_number_parses_only_finite_decimal_strings(check):
    invalid = dict.fromkeys(
        ["", "N/A", "NaN", "Infinity", "1,200", "1.5d", "0x10", "1e999", "1\n", None]
    )
    check(
        numbers.decimal_number,
        "string",
        {"12.5": 12.5, "-3": -3.0, "+.5": 0.5, "1e3": 1000.0, "7.": 7.0, **invalid},
    )


def test_whole_number_preserves_64_bit_precision(check):
    valid = {
        "10.0": 10,
        "1e3": 1000,
        "-4": -4,
        "9007199254740993.00": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
    }
    check(
        numbers.whole_number,
        "string",
        {**valid, **dict.fromkeys(["10.5", "1,200", str(2**63), "1e-3", "1e99"])},
    )


def test_nan_and_infinity_are_not_finite(check):
    check(
        numbers.finite,
        "double",
        {-1.5: -1.5, 0.0: 0.0, math.nan: None, math.inf: None, -math.inf: None},
    )
    check(
        numbers.positive,
        "double",
        {1.5: 1.5, 0.0: None, -1.0: None, math.nan: None, math.inf: None},
    )


def test_percent_change_from_zero_is_null(check):
    check(
        lambda start: numbers.percent_change(start, lit(15.0)),
        "double",
        {10.0: 50.0, 0.0: None, None: None},
    )


def test_floor_divide_rounds_toward_negative_infinity(check):
    check(
        lambda name: numbers.floor_divide(name, 3),
        "bigint",
        {n: n // 3 for n in (-4, -3, -1, 0, 5, 2**62 + 1)},
    )


def test_iso_date_requires_valid_date_in_strict_format(check):
    invalid = [
        "2023-02-29",
        "2024-1-2",
        "2024-01-02 ",
        "2024-01-02\n",
        "2024-01-02T00",
        "20240102",
        "0000-01-01",
        "",
    ]
    check(
        dates.iso_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_iso_date_matches_strict_parser_on_one_and_two_character_mutations(check):
    def parse_strict(text):
        with suppress(ValueError):
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
                else None
            )

    texts = {"2024-10-12"}
    for _ in range(2):
        texts |= {
            text[:i] + char + text[i + 1 :]
            for text in texts
            for i in range(10)
            for char in "09-+ T\t:٣"
        }
    check(dates.iso_date, "string", {text: parse_strict(text) for text in texts})


def test_trade_timestamp_maps_to_utc_date(check):
    expected = {
        "2024-03-01": date(2024, 3, 1),
        "2024-03-01 22:00:00-05:00": date(2024, 3, 2),
        "2024-03-01 01:00:00+09:00": date(2024, 2, 29),
        "1969-12-31 23:59:59+00:00": date(1969, 12, 31),
        **dict.fromkeys(
            ["2024-03-01 10:00:00", "2024-03-01 25:00:00-05:00", "03/01/2024"]
        ),
    }
    check(lambda name: dates.utc_day(dates.trade_instant(name)), "string", expected)


def test_has_text_and_is_unnamed_handle_blank_and_null_strings(check):
    check(has_text, "string", {"a": True, " \t\u2003": False, "": False, None: False})
    check(
        is_unnamed,
        "string",
        {" a": False, "\t": False, "  ": True, "": True, None: True},
    )


def test_parse_json_object_requires_single_complete_object(check):
    def parse(name):
        return json_text.parse_json_object(name, "a double")

    invalid = [
        "",
        "1",
        "null",
        "[{}]",
        '{"a":1',
        "{} x",
        "{}{}",
        "{},{}",
        "{},{}]",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
    ]
    valid = {
        ' {"a":1} ': {"a": 1.0},
        '{"a":"1"}': {"a": None},
        '{"A":1,"b":{"a":2}}': {"a": None},
    }
    check(parse, "string", {**valid, **dict.fromkeys(invalid)})


def test_is_plain_object_matches_only_valid_json(spark):
    line = '{"Date":"2024-01-02", "Ticker": "A","Open":-10.5,"Volume":0}'
    edits = [
        (i, skip, char)
        for i in range(len(line) + 1)
        for skip in (0, 1)
        for char in ["", *'"\\,:{}0.- \n']
    ]
    texts = [(line[:i] + char + line[i + skip :],) for i, skip, char in edits]
    texts.append((line[:-1] + ',"a":1' * 50_000 + "}",))
    matched = (
        frame(spark, "text string", texts)
        .filter(json_text.is_plain_object("text", "Date"))
        .collect()
    )
    assert (line,) in matched and all("Date" in json.loads(row.text) for row in matched)


def test_invalid_utf8_decodes_to_null(check):
    check(
        json_text.utf8_text, "binary", {"é".encode(): "é", b"\xff": None, b"\xc3": None}
    )


def test_json_volume_must_be_64_bit_integer(spark):
    expected = {
        "10.0": 10,
        "1e3": 1000,
        "9007199254740993": 2**53 + 1,
        str(-(2**63)): -(2**63),
        "1e18": 10**18,
    }
    expected |= dict.fromkeys(
        ["10.5", '"10"', '""', "true", str(2**63), "1e30", "9007199254740993.5"]
    )
    json_df = frame(
        spark,
        "spelled string, text string",
        [(v, f'{{"Volume":{v},"Close":2}}') for v in expected],
    )
    ticks = with_tick_fields(json_df, "text").collect()
    assert {tick.spelled: tick.volume for tick in ticks} == expected
    assert {tick.close_price for tick in ticks} == {2.0}


def test_nulls_as_empty_preserves_json_like_strings(spark):
    texts = ['a":null', '","b":null,"', "null", "\\", None]
    payload = json_text.to_json_object(
        {"a": col("text"), "b": lit(None).cast("double")}, nulls_as_empty=True
    )
    rows = (
        frame(spark, "text string", [(text,) for text in texts])
        .select("text", payload)
        .collect()
    )
    assert {text: json.loads(line) for text, line in rows} == {
        text: {"a": text or "", "b": ""} for text in texts
    }
