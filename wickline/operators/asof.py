"""As-of lookup: find the latest event for a key at or before a given time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    last,
    lead,
    lit,
    struct,
)

from wickline.functions.dates import MICROS_PER_SECOND
from wickline.functions.numbers import floor_divide
from wickline.storage.scratch import materialize


def latest_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    cell_width: int = 60 * MICROS_PER_SECOND,
) -> DataFrame:
    """For each distinct key and `time` in `probes`, return the latest event at or before it as the struct `event`.

    `events` must have at most one row per key and time. Times are integers, in microseconds by default.

    Time is bucketed into independently sorted cells, which spreads a hot key across many tasks. A probe with no
    match in its own cell falls back to the last event from earlier cells, which needs only one row per cell.
    """
    event = struct(
        "time", *[name for name in events.columns if name not in (key, "time")]
    )
    probe_keys = (
        probes.filter(col(key).isNotNull())
        .select(key, "time", lit(True).alias("is_probe"))
        .distinct()
    )
    combined = probe_keys.unionByName(
        events.select(key, "time", event.alias("event")), allowMissingColumns=True
    )

    by_cell = Window.partitionBy(key, "cell").orderBy(
        "time", asc_nulls_first("is_probe")
    )
    filled = combined.withColumn("cell", floor_divide("time", cell_width)).withColumns(
        {
            "event": last("event", ignorenulls=True).over(by_cell),
            "ends_cell": lead("time").over(by_cell).isNull(),
        }
    )
    filled = materialize(filled.filter(col("is_probe") | col("ends_cell")), "as-of")

    earlier_cells = (
        Window.partitionBy(key)
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallbacks = filled.filter("ends_cell").select(
        key, "cell", F.max("event").over(earlier_cells).alias("earlier")
    )
    joined = filled.filter("is_probe").join(fallbacks, [key, "cell"])
    return joined.select(key, "time", coalesce("event", "earlier").alias("event"))
