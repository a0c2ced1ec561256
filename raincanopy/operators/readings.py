"""The stored sparse rain series: clean-up, retention and dense cell series.

Readings are ``(id, geom_id, value, measured_at)`` rows, one per radar cell
and wet hour, ``id`` being an ingest sequence (a later load has a higher id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincanopy.config import RAIN_DAYS
from raincanopy.functions.timecols import HOUR_US, epoch_micros, first_slot, ntz, slot_index, window_start

READING_COLUMNS = ["id", "geom_id", "value", "measured_at"]


def dedup_readings(readings: DataFrame, keys: tuple[str, ...] = ("geom_id", "measured_at")) -> DataFrame:
    """Keep, per cell and hour, the rows with the highest id.

    A row stays when no other row has the same key and a higher id, so rows
    with a NULL key or id always stay.  One shuffle on the key.
    """
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    top = F.max("id").over(Window.partitionBy(*keys))
    return (
        readings.withColumn("_top", F.when(~key_null, top))
        .where(key_null | F.col("id").isNull() | (F.col("id") >= F.col("_top")))
        .drop("_top")
    )


def window_readings(readings: DataFrame, as_of: dt.datetime, days: int = RAIN_DAYS) -> DataFrame:
    """Readings measured strictly after ``as_of - days``; no upper bound."""
    return readings.where(F.col("measured_at") > ntz(window_start(as_of, days)))


def expire_readings(readings: DataFrame, as_of: dt.datetime, days: int = RAIN_DAYS) -> DataFrame:
    """Retention: drop readings older than ``as_of - days``; the cut-off stays."""
    return readings.where(F.col("measured_at") >= ntz(window_start(as_of, days)))


def filter_wet(pixels: DataFrame, value: str = "value") -> DataFrame:
    """Keep values above 0; NULL (no data) and dry values drop out."""
    return pixels.where(F.col(value) > 0)


def _densify(entries: str, n: int) -> Column:
    """Dense int array of length ``n`` from sorted distinct ``(k, v)`` entries.

    Gaps are filled with zeros by concatenating runs, which is linear in the
    series length (a map lookup per slot would be quadratic).
    """
    runs = (
        f"flatten(transform({entries}, (e, j) -> concat("
        f"array_repeat(0, e.k - IF(j = 0, 0, {entries}[j - 1].k + 1)), array(coalesce(e.v, 0)))))"
    )
    tail = f"array_repeat(0, {n - 1} - {entries}[size({entries}) - 1].k)"
    return F.expr(f"IF(size({entries}) = 0, array_repeat(0, {n}), concat({runs}, {tail}))")


def cell_series(readings: DataFrame, as_of: dt.datetime, days: int = RAIN_DAYS) -> DataFrame:
    """Dense hourly rain series and total per cell over the rolling window.

    One row per cell with at least one reading after ``as_of - days``.  Slot
    ``k`` holds the value of the highest-id reading measured exactly at
    slot ``k``; gaps, NULL values and never-loaded hours are 0.  Readings off
    the slot grid count nowhere.  The table is shuffled once, by cell; each
    group is bounded by the window length times the number of repeated loads.
    """
    n = 24 * days
    k = slot_index(as_of, days, "measured_at")
    entry = F.when(k.isNotNull(), F.struct(k.alias("k"), (-F.col("id")).alias("nid"), F.col("value").alias("v")))
    grouped = (
        window_readings(readings, as_of, days)
        .where(F.col("geom_id").isNotNull())
        .groupBy("geom_id")
        .agg(F.collect_list(entry).alias("_raw"))
    )
    ordered = grouped.select("geom_id", F.array_sort("_raw").alias("_o"))
    latest = ordered.select(
        "geom_id", F.expr("filter(_o, (e, j) -> j = 0 OR _o[j - 1].k != e.k)").alias("_s")
    )
    dense = latest.select("geom_id", _densify("_s", n).alias("radolan_days"))
    return dense.select(
        "geom_id",
        "radolan_days",
        F.aggregate("radolan_days", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("radolan_sum"),
    )


def cell_rain_totals(series: DataFrame) -> DataFrame:
    """Total, litres per square metre and wet hours of each dense series."""
    return series.select(
        "geom_id",
        "radolan_sum",
        (F.col("radolan_sum") / 10.0).alias("liters"),
        F.size(F.filter("radolan_days", lambda x: x > 0)).alias("wet_hours"),
    )


def collect_cell_series(readings: DataFrame) -> DataFrame:
    """All stored readings per cell as time-ordered aligned arrays, no window.

    Ties in time are ordered by id; NULL values keep their place.
    """
    entries = F.array_sort(F.collect_list(F.struct("measured_at", "id", "value")))
    return (
        readings.where(F.col("geom_id").isNotNull())
        .groupBy("geom_id")
        .agg(entries.alias("_e"))
        .select(
            "geom_id",
            F.transform("_e", lambda e: e["measured_at"]).alias("measured"),
            F.transform("_e", lambda e: e["value"]).alias("values"),
        )
    )


def daily_cell_rain(readings: DataFrame) -> DataFrame:
    """Rain per cell and calendar day over de-duplicated positive readings."""
    return (
        filter_wet(dedup_readings(readings))
        .groupBy("geom_id", F.to_date("measured_at").alias("day"))
        .agg(F.sum("value").cast("bigint").alias("rain"), F.count("*").alias("wet_hours"))
    )


def on_minute_50(ts: str = "measured_at") -> Column:
    """Whether a time lies exactly on an hourly slot."""
    return (F.minute(ts) == 50) & (F.second(ts) == 0) & (F.date_format(ts, "SSSSSS") == "000000")


def lattice_hourly_rain(
    readings: DataFrame, cells: DataFrame, as_of: dt.datetime, days: int = RAIN_DAYS
) -> DataFrame:
    """Areal rain per slot: mean over all cells, wet cells and maximum.

    Dry cells count as 0 in the mean.  Every slot of the window gets a row.
    """
    n = 24 * days
    k = slot_index(as_of, days, "measured_at")
    wet = (
        dedup_readings(window_readings(readings, as_of, days))
        .withColumn("k", k)
        .where(F.col("k").isNotNull() & (F.col("value") > 0))
        .groupBy("k")
        .agg(
            F.sum("value").cast("double").alias("_rain"),
            F.count("*").alias("wet_cells"),
            F.max("value").alias("max_rain"),
        )
    )
    n_cells = cells.agg(F.count("*")).scalar()
    slot0 = first_slot(as_of, days)
    slots = wet.sparkSession.range(n).select(F.col("id").cast("int").alias("k"))
    return (
        slots.join(wet, "k", "left")
        .select(
            F.timestamp_add("HOUR", F.col("k"), ntz(slot0)).alias("slot_time"),
            (F.coalesce(F.col("_rain"), F.lit(0.0)) / n_cells).alias("mean_rain"),
            F.coalesce("wet_cells", F.lit(0)).cast("bigint").alias("wet_cells"),
            F.coalesce("max_rain", F.lit(0)).alias("max_rain"),
        )
    )


def rain_events(readings: DataFrame, gap_hours: int = 3) -> DataFrame:
    """Split each cell's wet hours into events separated by more than ``gap_hours``.

    Uses de-duplicated on-slot readings with a positive value.  The window is
    per cell over its stored hours, which retention keeps bounded.
    """
    wet = filter_wet(dedup_readings(readings)).where(on_minute_50())
    w = Window.partitionBy("geom_id").orderBy("measured_at", "id")
    prev = F.lag("measured_at").over(w)
    gap = epoch_micros("measured_at") - epoch_micros(prev)
    starts = wet.withColumn("_new", F.when(prev.isNull() | (gap > gap_hours * HOUR_US), 1).otherwise(0))
    events = starts.withColumn("_event", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return events.groupBy("geom_id", "_event").agg(
        F.min("measured_at").alias("start_at"),
        F.max("measured_at").alias("end_at"),
        F.count("*").alias("hours"),
        F.sum("value").cast("bigint").alias("rain"),
    ).drop("_event")


def dry_spells(series: DataFrame, cells: DataFrame, as_of: dt.datetime, days: int = RAIN_DAYS) -> DataFrame:
    """Longest run of dry slots (value <= 0) per cell and when it started.

    Cells without a series are dry throughout.  Ties go to the earliest run.
    """
    n = 24 * days
    slot0 = first_slot(as_of, days)
    step = (
        "aggregate(sequence(0, {m}), named_struct('cl', 0, 'cs', -1, 'bl', 0, 'bs', -1), (acc, i) -> "
        "IF(coalesce(radolan_days[i], 0) <= 0, "
        "named_struct('cl', acc.cl + 1, 'cs', IF(acc.cl = 0, i, acc.cs), "
        "'bl', IF(acc.cl + 1 > acc.bl, acc.cl + 1, acc.bl), "
        "'bs', IF(acc.cl + 1 > acc.bl, IF(acc.cl = 0, i, acc.cs), acc.bs)), "
        "named_struct('cl', 0, 'cs', -1, 'bl', acc.bl, 'bs', acc.bs)))"
    ).format(m=n - 1)
    joined = cells.select(F.col("id").alias("geom_id")).join(series, "geom_id", "left").select(
        "geom_id", F.coalesce(F.col("radolan_days"), F.array_repeat(F.lit(0), n)).alias("radolan_days")
    )
    scanned = joined.select("geom_id", F.expr(step).alias("_r"))
    return scanned.select(
        "geom_id",
        F.col("_r.bl").cast("int").alias("longest_dry_hours"),
        F.when(F.col("_r.bl") > 0, F.timestamp_add("HOUR", F.col("_r.bs"), ntz(slot0))).alias("dry_from"),
    )


def readings_integrity_report(readings: DataFrame, cells: DataFrame, as_of: dt.datetime, days: int = RAIN_DAYS) -> DataFrame:
    """Counts of failing rows per check; checks overlap.

    ``duplicate``: a row with the same cell and hour and a higher id exists;
    ``off_slot``: not at minute 50 sharp; ``null_value``; ``nonpositive_value``;
    ``unknown_cell``: no such cell; ``expired``: older than ``as_of - days``.
    """
    ids = cells.select(F.col("id").alias("geom_id"), F.lit(True).alias("_known"))
    top = F.max("id").over(Window.partitionBy("geom_id", "measured_at"))
    flagged = readings.join(ids, "geom_id", "left").withColumn("_top", top)
    checks = {
        "duplicate": F.col("id") < F.col("_top"),
        "off_slot": ~on_minute_50(),
        "null_value": F.col("value").isNull(),
        "nonpositive_value": F.col("value") <= 0,
        "unknown_cell": F.col("_known").isNull(),
        "expired": F.col("measured_at") < ntz(window_start(as_of, days)),
    }
    counts = flagged.agg(*[F.count(F.when(c, 1)).alias(name) for name, c in checks.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return counts.select(F.expr(f"stack({len(checks)}, {stack}) AS (check, n_rows)"))
