"""Reprocess quarantined messages: repair, revalidate and land those whose data is complete."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_substr,
    translate,
    try_element_at,
    when,
)

from wickline.catalog import query
from wickline.functions.candles import CANDLE_COLUMNS
from wickline.functions.json_text import json_members, utf8_text
from wickline.operators.parsing import with_parsed
from wickline.sources.messages import TICK_FIELDS, rejection_reason, with_tick_fields
from wickline.sources.tables import TICK_MESSAGES
from wickline.storage.scratch import create_scratch_folder
from wickline.streaming.ingest import (
    get_recovered_table,
    start_validation,
    read_unrecovered_messages,
)
from wickline.streaming.runner import AVAILABLE_NOW_TRIGGER

_JSON_NUMBER = r"^-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def repair_ticks(messages: DataFrame) -> DataFrame:
    """Apply three repairs to the messages and return the ticks that then pass validation.

    A missing field falls back to the last field whose name differs only in ASCII case, quoted numbers are unquoted,
    and the high and low prices are swapped if inverted.
    """
    parsed = with_parsed(
        messages, "members", json_members(utf8_text("payload"))
    ).filter(col("members").isNotNull())
    numeric_members = [
        concat(
            lit(f'"{name}":'), regexp_substr(_get_member_value(name), lit(_JSON_NUMBER))
        )
        for name, data_type in TICK_FIELDS.items()
        if data_type == "double"
    ]
    unquoted = parsed.withColumn(
        "numbers", format_string("{%s}", concat_ws(",", *numeric_members))
    )
    ticks = with_tick_fields(unquoted, "numbers")
    high = col("high_price")
    low = col("low_price")
    repairs = {
        "trade_date": _get_member_value("Date"),
        "ticker": _get_member_value("Ticker"),
        "high_price": when(high < low, low).otherwise(high),
        "low_price": when(high < low, high).otherwise(low),
    }
    return ticks.withColumns(repairs).filter(rejection_reason().isNull())


def recover_messages(spark: SparkSession, output_path: str) -> None:
    """Repair a validation job's quarantined messages and commit the valid ticks to the recovered table.

    A single commit both lands a tick and removes it from quarantine, so reruns are idempotent.
    """
    get_recovered_table(spark, output_path).commit(
        repair_ticks(read_unrecovered_messages(spark, output_path))
    )


def _get_member_value(name: str) -> Column:
    def matches_ignore_case(member: Column) -> Column:
        return (
            translate(
                member["field_name"], string.ascii_uppercase, string.ascii_lowercase
            )
            == name.lower()
        )

    exact_matches = F.filter("members", lambda member: member["field_name"] == name)
    return try_element_at(
        concat(F.filter("members", matches_ignore_case), exact_matches), lit(-1)
    )["value"]


@query
def recover_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery status of each rejected message, with its landed tick if it was repaired."""
    path = create_scratch_folder(spark, "recovery").path
    start_validation(
        spark, TICK_MESSAGES.path(data_dir), path, "earliest", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    recover_messages(spark, path)
    recovered = get_recovered_table(spark, path).read()
    recovered = recovered.select(
        "msg_id", lit(True).alias("recovered"), "ticker", "trade_date", *CANDLE_COLUMNS
    )
    unrecovered = read_unrecovered_messages(spark, path).select(
        "msg_id", lit(False).alias("recovered")
    )
    return recovered.unionByName(unrecovered, allowMissingColumns=True)
