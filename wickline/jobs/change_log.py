"""An audit trail of the records each price delivery added to or restated in the history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    nullif,
    size,
    struct,
    when,
)

from wickline.catalog import query
from wickline.functions.dates import utc_day
from wickline.functions.numbers import finite
from wickline.operators.bars import BAR_KEY, daily_bars, on_trade_days
from wickline.operators.ordering import filter_with_previous
from wickline.operators.pruning import collect_distinct_days, on_days
from wickline.sources.lines import read_lines
from wickline.sources.price_csv import PRICE_FILE_FIELDS, parse_price_lines
from wickline.sources.tables import DAILY_PRICES, PRICE_FIELDS, PRICE_LINES
from wickline.storage.scratch import materialize, create_scratch_folder, scratch_scope
from wickline.storage.table import TableSpec

_VALUES_SCHEMA = f"company_name string, sector string, industry string, {PRICE_FIELDS}, adj_close double, volume bigint"
_COMPARED_FIELDS = {
    field: column
    for field, column in PRICE_FILE_FIELDS.items()
    if field not in ("Date", "Ticker")
}
_DELIVERY_ORDER = ("delivered_ts", "line_id", "file_name")

# Store every record with its previous version, even if unchanged: a late-arriving file may fall between the two.
_VERSIONS_SPEC = TableSpec(
    "ticker string, trade_date date, delivered_ts timestamp_ltz, line_id bigint, file_name string, "
    f"old struct<{_VALUES_SCHEMA}>, new struct<{_VALUES_SCHEMA}>",
    keys=(*BAR_KEY, *_DELIVERY_ORDER),
    sort_by=("trade_date",),
)


def update_change_log(prices: DataFrame, input_path: str, log_path: str) -> None:
    """Upsert price file records into the change log in one commit, using the `prices` history as the baseline.

    Only the (ticker, date) keys present in the files are recomputed. Files may be logged twice or out of order.
    """
    spark = prices.sparkSession
    log_table = _VERSIONS_SPEC.at(spark, log_path)
    records = parse_price_lines(
        read_lines(spark, input_path, PRICE_LINES, across_files=False)
    )
    records = records.filter(col("reason").isNull()).withColumn(
        "trade_date", utc_day("trade_ts")
    )
    with scratch_scope():
        incoming = materialize(
            records.select(*_VERSIONS_SPEC.keys, _normalised_values(records)),
            "deliveries",
        )
        affected_days = collect_distinct_days(incoming, "trade_date")
        affected_keys = incoming.select(*BAR_KEY).distinct()
        history = daily_bars(
            prices.filter(on_trade_days(affected_days)), list(_COMPARED_FIELDS.values())
        )
        existing = (
            log_table.read().filter(on_days("trade_date", affected_days)).drop("old")
        )
        existing = existing.unionByName(
            history.select(*BAR_KEY, _normalised_values(history)),
            allowMissingColumns=True,
        )
        versions = (
            existing.join(affected_keys, list(BAR_KEY), "left_semi")
            .unionByName(incoming)
            .distinct()
        )
        # The baseline row has a null delivery timestamp, so it sorts first.
        keyed_versions = versions.withColumns(
            {"bar": struct(*BAR_KEY), "place": struct(*_DELIVERY_ORDER)}
        )
        version_pairs = filter_with_previous(
            keyed_versions, "bar", "place", col("line_id").isNotNull()
        )
        log_table.commit(version_pairs.withColumn("old", col("previous.new")))


def read_change_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Return the 'added' and 'restated' records, with their `changed_fields` and all `old` and `new` values."""
    is_added = col("old").isNull()
    changed_fields = [
        when(~is_added & ~col("old")[column].eqNullSafe(col("new")[column]), field)
        for field, column in _COMPARED_FIELDS.items()
    ]
    change_columns = {
        "kind": when(is_added, "added").otherwise("restated"),
        "changed_fields": array_compact(array(*changed_fields)),
    }
    return (
        _VERSIONS_SPEC.at(spark, log_path)
        .read()
        .withColumns(change_columns)
        .filter(is_added | (size("changed_fields") > 0))
    )


def _normalised_values(df: DataFrame) -> Column:
    """Build the `new` struct of compared fields, replacing empty strings and non-finite numbers with null."""
    normalisers = {"string": lambda name: nullif(name, lit("")), "double": finite}
    dtypes = dict(df.dtypes)
    return struct(
        *[
            normalisers.get(dtypes[name], col)(name).alias(name)
            for name in _COMPARED_FIELDS.values()
        ]
    ).alias("new")


@query
def delivery_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered additions and restatements to the price history, with old and new close prices."""
    log_path = create_scratch_folder(spark, "change-log").path
    update_change_log(
        DAILY_PRICES.read(spark, data_dir), PRICE_LINES.path(data_dir), log_path
    )
    close_columns = [
        col(f"{version}.close_price").alias(f"{version}_close")
        for version in ("old", "new")
    ]
    return read_change_log(spark, log_path).select(
        "line_id", "file_name", *BAR_KEY, "kind", "changed_fields", *close_columns
    )
