"""Display labels for the dashboard's tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, format_number, lit, replace, when

from wickline.functions.columns import ColumnOrName, as_column

# Volume suffixes and their thresholds, largest first.
VOLUME_UNITS = {"B": 1_000_000_000, "M": 1_000_000}


def format_two_decimals(value: Column) -> Column:
    """Format a double to two decimal places, rounding its exact binary value half to even, so 2.675 gives 2.67.

    `format_string` would round the shortest decimal representation instead and give 2.68.
    """
    return replace(format_number(value, 2), lit(","), lit(""))


def volume_label(volume: ColumnOrName) -> Column:
    """Format a volume as '1.50B', '2.25M' or a plain integer."""
    volume = as_column(volume)
    abbreviated_labels = [
        when(
            volume >= unit,
            concat(format_two_decimals(volume / float(unit)), lit(suffix)),
        )
        for suffix, unit in VOLUME_UNITS.items()
    ]
    return coalesce(*abbreviated_labels, volume.cast("string"))


def change_label(percent: ColumnOrName) -> Column:
    """Format a percent change as '+1.25%', '-0.40%' or '0.00%', preserving nulls."""
    percent = as_column(percent)
    sign = when(percent > 0, "+").when(percent < 0, "-").otherwise("")
    return concat(sign, format_two_decimals(F.abs(percent)), lit("%"))


def in_billions(volume: ColumnOrName) -> Column:
    """Convert a volume to billions of shares for chart axes."""
    return as_column(volume) / float(VOLUME_UNITS["B"])
