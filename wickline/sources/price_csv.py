"""Read raw price files: RFC 4180 CSV with a header and one record per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv

from wickline.functions.columns import first_matching_label
from wickline.functions.dates import trade_instant
from wickline.functions.numbers import decimal_number, whole_number
from wickline.operators.parsing import with_parsed
from wickline.sources.lines import is_parquet, read_lines
from wickline.sources.tables import (
    DAILY_PRICES,
    PRICE_LINES,
    select_schema_columns,
    read_parquet,
)

# Maps each CSV header field to its column name. Messages use the same field names.
PRICE_FILE_FIELDS = {
    "Date": "trade_ts",
    "Ticker": "ticker",
    "Company_Name": "company_name",
    "Sector": "sector",
    "Industry": "industry",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Adj_Close": "adj_close",
    "Volume": "volume",
}
HEADER = ",".join(PRICE_FILE_FIELDS)

_NUMBER_FIELDS = ("Open", "High", "Low", "Close", "Adj_Close")
_CONVERTERS = {
    "Date": trade_instant,
    **dict.fromkeys(_NUMBER_FIELDS, decimal_number),
    "Volume": whole_number,
}

# Fields are parsed as strings and converted individually, so only a wrong field count makes a record malformed.
_RECORD_SCHEMA = ", ".join(
    f"{field} string" for field in (*PRICE_FILE_FIELDS, "malformed")
)
_RFC_4180 = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Add the typed price history columns to CSV lines, dropping empty lines and headers.

    Missing, empty and unparseable fields become null, and extra fields are ignored. `reason` holds the rejection
    reason ('field_count', 'bad_date' or 'no_ticker'), or null for a valid record.
    """
    records = with_parsed(
        lines.filter(~col("line_text").isin("", HEADER)),
        "record",
        from_csv("line_text", _RECORD_SCHEMA, _RFC_4180),
    )
    typed_cols = {
        column: _CONVERTERS.get(field, col)(f"record.{field}")
        for field, column in PRICE_FILE_FIELDS.items()
    }
    rejection_rules = {
        "field_count": col("record.malformed").isNotNull(),
        "bad_date": col("trade_ts").isNull(),
        "no_ticker": col("ticker").isNull(),
    }
    return (
        records.withColumns(typed_cols)
        .withColumn("reason", first_matching_label(rejection_rules))
        .drop("record")
    )


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with the price history schema, so any analysis can run on them without a separate load step."""
    records = parse_price_lines(read_lines(spark, path, PRICE_LINES)).withColumnRenamed(
        "line_id", "row_id"
    )
    return select_schema_columns(records, DAILY_PRICES.schema)


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read the price history from a Parquet table if the path ends in `.parquet`, otherwise from CSV files."""
    return (
        read_parquet(spark, path, DAILY_PRICES.schema)
        if is_parquet(path)
        else read_price_files(spark, path)
    )


def unpack_price_lines(lines: DataFrame, output_dir: str) -> None:
    """Write archived lines, unchanged, to a folder of CSV text files."""
    lines.select("line_text").write.text(output_dir)
