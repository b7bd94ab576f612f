"""End-to-end CLI tests, from CSV input to the dashboard panels."""

import pytest

from tests.building import record, write_price_file
from wickline.cli import COMMANDS, build_parser, main
from wickline.sources.streams import Topic


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command and return its output. `~` expands to a temporary directory with a small prices.csv."""
    close_by_date = {
        "2023-12-28": 11,
        "2023-12-29": 12,
        "2024-01-02": 13,
        "2024-01-03": 15,
    }
    records = [record(day, "AAPL", close) for day, close in close_by_date.items()] + [
        record("2023-12-29", "OLD", 8)
    ]
    write_price_file(tmp_path / "prices.csv", records)

    def run_command(line: str, exit_code: int = 0) -> str:
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in line.split()]) == exit_code
        )
        return "".join(capsys.readouterr())

    return run_command


def parse_show_output(output: str, *columns: str) -> list[tuple[str, ...]]:
    header, *rows = (
        [cell.strip() for cell in line.split("|")]
        for line in output.splitlines()
        if line.startswith("|")
    )
    return [tuple(row[header.index(column)] for column in columns) for row in rows]


def test_batch_layer_commands(run):
    run("sector-daily ~/prices.csv ~/result ~/result.csv")
    assert parse_show_output(
        run("sectors ~/result.csv --end 2023-12-31"), "sector", "avg_close_price"
    ) == [("Tech", "10.5")]

    run("load-prices ~/prices.csv ~/prices.parquet ~/quarantine")
    assert parse_show_output(run("gainers ~/prices.parquet"), "Ticker", "% Change") == [
        ("AAPL", "+50.00%"),
        ("OLD", "-20.00%"),
    ]
    assert parse_show_output(
        run("tickers ~/prices.parquet"), "ticker", "is_default"
    ) == [("AAPL", "true"), ("OLD", "false")]
    assert parse_show_output(
        run("dates ~/prices.parquet"), "last_date", "day_count"
    ) == [("2024-01-03", "4")]


def test_merged_history_can_be_saved_and_queried(run, tmp_path):
    write_price_file(tmp_path / "restated.csv", [record("2023-12-29", "OLD", 30)])
    run("merge-prices ~/restated.csv ~/merged --prices ~/prices.csv")
    assert parse_show_output(
        run("log-prices ~/restated.csv ~/prices.csv ~/log"), "changed_fields"
    ) == [("[Close, Adj_Close]",)]
    run("merged-prices ~/merged --save ~/current.parquet")
    assert parse_show_output(
        run("gainers ~/current.parquet --count 1"), "Ticker", "% Change"
    ) == [("OLD", "+200.00%")]


def test_speed_layer_commands(run):
    run("publish ~/prices.csv ~/messages")
    run("ingest ~/messages ~/landing --start-at earliest --once")
    closes = parse_show_output(
        run("chart ~/prices.csv ~/landing --kind line"), "close_price"
    )
    assert closes == [("11.0",), ("12.0",), ("13.0",), ("15.0",)]
    assert parse_show_output(run("status ~/prices.csv ~/landing"), "status") == [
        ("LIVE",),
        ("NO_TICKS",),
    ]
    assert parse_show_output(run("audit ~/landing"), "status") == [("accepted",)]
    assert parse_show_output(run("plan-purge ~/landing ~/log"), "file_name") == []

    assert (
        len(parse_show_output(run("compact-new ~/landing ~/store"), "file_name")) == 1
    )
    assert (
        parse_show_output(
            run("chart ~/prices.csv ~/landing --kind line --compacted ~/store"),
            "close_price",
        )
        == closes
    )
    upkeep_output = run(
        "upkeep ~/prices.csv ~/messages ~/kept --start-at earliest --once"
    )
    assert parse_show_output(upkeep_output, "ticker").count(("AAPL",)) == 4
    status_output = run(
        "status ~/prices.csv ~/kept/landing --compacted ~/kept/compacted"
    )
    assert parse_show_output(status_output, "live_rows") == [("2",), ("0",)]

    run("keep spike-alerts ~/messages ~/alerts --start-at earliest --once")
    assert parse_show_output(
        run("show spike-alerts ~/alerts"), "prev_close", "kind"
    ) == [("13.0", "spike")]
    run(
        "keep sector-days ~/messages ~/live --prices ~/prices.csv --start-at earliest --once"
    )
    assert parse_show_output(run("show sector-days ~/live"), "sector") == [
        ("Tech",),
        ("Tech",),
    ]


def test_forecast_uses_previously_trained_model(run, small_dir):
    prices_path = f"{small_dir}/daily_prices.parquet"
    assert "no model" in run(f"forecast close-band {prices_path} ~/model", exit_code=1)
    run(f"train close-band {prices_path} ~/model")
    assert (
        len(
            parse_show_output(
                run(f"forecast close-band {prices_path} ~/model --rows 3"), "band_low"
            )
        )
        == 3
    )


def test_named_query_is_listed_and_saved(spark, run, small_dir, tmp_path):
    assert "top_gainers " in run("queries")
    run(f"query top_gainers {small_dir} --save ~/saved")
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 10


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("gainers ~/missing.csv --start 2023-01-01 --end 2023-03-01", "31 days"),
        ("query nonsense ~", "no query"),
        ("sector-years ~/mistyped.parquet ~/table", "does not exist"),
        ("keep series ~/messages ~/out", "needs --prices"),
        (
            "keep quote-board ~/messages ~/out --prices ~/prices.csv",
            "does not take --prices",
        ),
        (
            "sector-daily ~/prices.csv nowhere://host/result ~/result.csv",
            "the result is in",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, line, complaint):
    assert complaint in run(line, exit_code=1)


def test_kafka_topic_is_parsed_from_url():
    options = build_parser().parse_args(
        ["ingest", "kafka://one:9092,two:9092/prices", "landing"]
    )
    assert options.source == Topic("one:9092,two:9092", "prices")
    with pytest.raises(SystemExit):
        build_parser().parse_args(["ingest", "kafka://one:9092", "landing"])


def test_every_command_has_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([command.name, "--help"])
        assert f"usage: wickline {command.name}" in capsys.readouterr().out
