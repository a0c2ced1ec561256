"""Cell series kept current over days of archives, corrections and redeliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from raincanopy.operators.readings import cell_series
from raincanopy.streaming.series import update_series

AS_OF = dt.datetime(2024, 1, 31, 0, 1)


def _series(frame):
    return {row.geom_id: (row.radolan_sum, tuple(row.radolan_days)) for row in frame.collect()}


def test_ten_days_of_loads_equal_a_new_series(spark, scratch):
    # Made-up rain: each day brings its own hours and a late correction; cell 1 falls dry after the first day.
    schema = "geom_id bigint, value int, measured_at timestamp_ntz"
    log, seen = f"{scratch}/log", [(1, 5, dt.datetime(2024, 1, 1, 3, 50)), (2, 7, dt.datetime(2024, 1, 2, 3, 50))]
    for day in range(10):
        as_of = AS_OF + dt.timedelta(days=day)
        new = [(2 + day % 2, day + 1, as_of + dt.timedelta(minutes=49 - 60 * back)) for back in (3, 30, 200)]
        seen += new + [(4, 9, as_of + dt.timedelta(minutes=49))]
        spark.createDataFrame(new + seen[-1:], schema).write.parquet(f"{log}/batches/batch_id={day}")
        readings = spark.createDataFrame(seen, schema).groupBy("geom_id", "measured_at").agg(F.max("value").alias("value"))
        got = _series(update_series(spark, f"{scratch}/series", log, readings, as_of))
        if day in (0, 1, 5, 9):
            assert got == _series(cell_series(readings.withColumn("id", F.lit(0)), as_of))
