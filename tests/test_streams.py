"""Streams: restarts from the checkpoint merge nothing twice, and several
micro-batches give the same state as one."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F
from raincanopy.streaming.archives import reading_state
from raincanopy.streaming.waterings import start_watering_totals, watering_totals_state

AS_OF = dt.datetime(2024, 1, 31, 0, 1)
SCHEMA = "id bigint, tree_id string, uuid string, username string, amount double, timestamp timestamp_ntz, included_in_map_layer boolean"


def _watering_rows():
    # Made-up waterings for the test: a repeated id across files, a NULL amount,
    # and one tree spread over every file.
    t = dt.datetime(2024, 1, 10, 12, 0)
    return [
        [(1, "a", "u1", "x", 10.0, t, None), (2, "a", "u1", "x", 5.0, t + dt.timedelta(hours=1), None)],
        [(2, "a", "u1", "x", 5.0, t + dt.timedelta(hours=1), None), (3, "b", None, None, None, t, True)],
        [(4, "a", "u2", "y", 1.5, t + dt.timedelta(days=1), False), (5, "c", "u3", "z", -2.0, t, None)],
    ]


def test_watering_totals_restart(spark, scratch):
    source, sink, cp = f"{scratch}/src", f"{scratch}/totals", f"{scratch}/cp"
    batches = _watering_rows()

    def add(i):
        spark.createDataFrame(batches[i], SCHEMA).coalesce(1).write.parquet(f"{source}/part{i}")

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{source}/*")
        start_watering_totals(stream, sink, cp).awaitTermination()

    add(0)
    add(1)
    run()
    add(2)
    run()
    run()
    got = {(r.tree_id, r.n_waterings, r.liters, r.last_at) for r in watering_totals_state(spark, sink).collect()}
    t = dt.datetime(2024, 1, 10, 12, 0)
    assert got == {
        ("a", 3, 16.5, t + dt.timedelta(days=1)),
        ("b", 1, 0.0, t),
        ("c", 1, -2.0, t),
    }


def _add_files(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_states_without_arrivals_are_the_stored_rows(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    stored = spark.read.parquet(f"{path}/rain_readings.parquet")
    state = reading_state(spark, stored, f"{scratch}/none", AS_OF)
    keys = stored.where(F.col("measured_at") >= F.lit("2024-01-01 00:01").cast("timestamp_ntz")).select("geom_id", "measured_at")
    assert state.count() == keys.distinct().count() > 0
    assert watering_totals_state(spark, f"{scratch}/none").count() == 0
