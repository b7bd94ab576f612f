"""Input table schemas and readers. Each is stored in the data directory as a `<name>.parquet` file or directory."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wickline.storage.files import Files

log = logging.getLogger(__name__)

PRICE_FIELDS = (
    "open_price double, high_price double, low_price double, close_price double"
)
CANDLE_FIELDS = f"{PRICE_FIELDS}, volume bigint"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)


def input_exists(spark: SparkSession, path: str) -> bool:
    """Return whether an input exists. Warn if not (e.g. before the first delivery), since it is treated as empty."""
    exists = Files(spark).exists(path)
    if not exists:
        log.warning("%s does not exist and is read as empty", path)
    return exists


def require_input(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise if it is missing. Use where treating the input as empty would corrupt stored results."""
    if not Files(spark).exists(path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def select_schema_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order, dropping extras such as partition columns appended by the reader."""
    column_names = StructType.fromDDL(schema).names
    return df if df.columns == column_names else df.select(*column_names)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema. Return an empty DataFrame if the path is missing."""
    if not input_exists(spark, path):
        return create_empty_df(spark, schema)
    return select_schema_columns(spark.read.schema(schema).parquet(path), schema)


@dataclass(frozen=True)
class Table:
    """The name and schema of an input table."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table. Return an empty DataFrame if it is missing."""
        return read_parquet(spark, self.path(data_dir), self.schema)


# Price history. One row per ticker and day is expected; among duplicates, the highest row_id is the latest.
DAILY_PRICES = Table(
    "daily_prices",
    "row_id bigint, trade_ts timestamp_ltz, ticker string, company_name string, sector string, industry string, "
    f"{PRICE_FIELDS}, adj_close double, volume bigint",
)

# Archives of delivered CSV files and of landed JSON-lines files, one row per line.
PRICE_LINES = Table(
    "price_lines",
    "line_id bigint, file_name string, delivered_ts timestamp_ltz, line_text string",
)
LANDED_LINES = Table(
    "landed_lines",
    "line_id bigint, file_name string, written_ts timestamp_ltz, line_text string",
)

# Raw messages from the price topic, and parsed but unvalidated ticks. IDs follow arrival order, and a
# redelivered tick is an exact duplicate row.
TICK_MESSAGES = Table(
    "tick_messages", "msg_id bigint, msg_ts timestamp_ltz, payload binary"
)
LIVE_TICKS = Table(
    "live_ticks",
    f"tick_id bigint, msg_ts timestamp_ltz, trade_date string, ticker string, {CANDLE_FIELDS}",
)

# User requests from the dashboard. A request that was logged twice is an exact duplicate row.
VIEW_REQUESTS = Table(
    "view_requests",
    "request_id bigint, requested_ts timestamp_ltz, panel string, ticker string, chart_type string, "
    "start_date date, end_date date",
)
