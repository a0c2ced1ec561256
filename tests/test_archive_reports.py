"""Archive reports against a plain-Python reading of the same archives, and the
loads that must work without, or on top of, an earlier store."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from raincanopy.plans import rain
from test_archives import _archives, _members, _pixels, _time


def _rows(path):
    return duckdb.connect().execute(f"SELECT * FROM '{path}'").fetchall()


def _radar(folder):
    """Per stored cell and hour the candidates (fetched_at, id, member, value)."""
    best = {}
    for row in _archives(folder):
        members = _members(row[5]) if row[4] == 200 else None
        if members is not None and (row[1] not in best or (row[3], row[0]) > best[row[1]][0]):
            best[row[1]] = ((row[3], row[0]), members)
    cells = {(r, c): i for i, r, c in duckdb.connect().execute(f"SELECT id, grid_row, grid_col FROM '{folder}/grid_cells.parquet'").fetchall()}
    found = defaultdict(list)
    for (fetched, number), members in best.values():
        for name, _, text in members:
            if stamp := _time(name.rpartition("/")[2]):
                for row, col, value in _pixels(text):
                    if (row, col) in cells:
                        found[cells[row, col], stamp].append((fetched, number, name, value))
    return cells, found


def test_readings_are_rebuilt_without_a_store(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    for table in ("radar_archives", "grid_cells"):
        shutil.copy(f"{path}/{table}.parquet", f"{scratch}/{table}.parquet")
    rebuilt, known = (set(map(tuple, rain.rebuild_readings_from_archives(spark, folder).collect())) for folder in (scratch, path))
    assert rebuilt == known and rebuilt


def test_repeated_readings_go_with_the_first_load_after_expiry(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    for table in ("radar_archives", "grid_cells", "harvest_checkpoint"):
        shutil.copy(f"{path}/{table}.parquet", f"{scratch}/{table}.parquet")
    stored = spark.read.parquet(f"{path}/rain_readings.parquet")
    os.mkdir(f"{scratch}/before")
    stored.unionByName(stored.withColumn("id", F.col("id") - 1_000_000_000)).write.parquet(f"{scratch}/before/rain_readings.parquet")
    expired = rain.expire_readings(spark, f"{scratch}/before")
    assert expired.count() > expired.select("geom_id", "measured_at").distinct().count()
    shutil.copytree(os.path.dirname(os.path.dirname(expired.inputFiles()[0].removeprefix("file://"))), f"{scratch}/rain_readings.parquet")
    loaded = rain.radar_archive_ingest(spark, scratch)
    assert loaded.count() == loaded.select("geom_id", "measured_at").distinct().count()


def test_status_never_expands_an_archive(spark, data_root):
    plan = rain.archive_fetch_status(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInPandas") == 1  # the check whether an archive is readable
