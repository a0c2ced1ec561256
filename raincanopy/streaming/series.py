"""The stored rain series of every radar cell, kept current as archives arrive."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincanopy.config import RAIN_DAYS
from raincanopy.functions.timecols import first_slot, ntz
from raincanopy.operators.readings import cell_series, window_readings
from raincanopy.published import publish, published, read_if_written
from raincanopy.session import stage

SERIES_SCHEMA = "geom_id bigint, radolan_days array<int>, radolan_sum bigint"


def move_series(series: DataFrame, was: dt.datetime, as_of: dt.datetime, days: int = RAIN_DAYS) -> DataFrame:
    """Dense series of the window at ``was`` as they are at ``as_of``: old hours dropped, new ones dry."""
    slots = 24 * days
    moved = min(slots, 24 * (as_of.date() - was.date()).days)
    later = F.concat(F.slice("radolan_days", moved + 1, slots), F.array_repeat(F.lit(0), moved))
    total = F.aggregate("radolan_days", F.lit(0).cast("bigint"), lambda a, x: a + x)
    return series.withColumn("radolan_days", later).withColumn("radolan_sum", total)


def update_series(spark: SparkSession, folder: str, log_path: str, readings: DataFrame, as_of: dt.datetime, days: int = RAIN_DAYS) -> DataFrame:
    """Bring the series stored in ``folder`` to ``as_of`` and to the stream log at ``log_path``; returns them.

    ``readings`` (``geom_id, measured_at, value``) is the current state of the log
    over the stored readings.  Only cells that got rain since the last update,
    or whose newest hours now enter the window, are made anew from it; the
    others move along with the window.  A run time before the stored one, or
    another length, starts over.
    """
    numbered = readings.withColumn("id", F.lit(0).cast("bigint"))
    batches = read_if_written(spark, f"{log_path}/batches", "geom_id bigint, batch_id bigint")
    newest = batches.agg(F.max("batch_id")).first()[0]
    last, stored = published(spark, folder)
    was = dt.datetime.fromisoformat(stored["as_of"]) if stored else None
    if was is None or was > as_of or stored["days"] != str(days):
        series = cell_series(numbered, as_of, days)
    else:
        entered = numbered.where(F.col("measured_at") >= ntz(first_slot(was, 0))).select("geom_id")
        changed = batches.where(F.col("batch_id") > last).select("geom_id").unionByName(entered).distinct()
        before = spark.read.schema(SERIES_SCHEMA).parquet(stored["series"])
        known = window_readings(numbered, as_of, days).select("geom_id").distinct()
        carried = move_series(before, was, as_of, days).join(changed, "geom_id", "left_anti").join(known, "geom_id", "left_semi")
        series = carried.unionByName(cell_series(numbered.join(changed, "geom_id", "left_semi"), as_of, days))
    path = f"{folder}-versions/{uuid.uuid4().hex}"
    whole = stage(series.select("geom_id", "radolan_days", "radolan_sum"), path)
    # Versions grow with the batches; an update without a new one comes from the same batch.
    publish(spark, folder, {"series": path, "as_of": as_of.isoformat(), "days": str(days)}, version=last if newest is None else newest)
    return whole
