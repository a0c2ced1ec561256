"""Runs that follow each other, survive odd archives and stops, and keep one rain window."""

from __future__ import annotations

import datetime as dt
import io
import os
import shutil
import tarfile

import duckdb
import pytest
from pyspark.sql import functions as F

from raincanopy.plans import grid, layer, rain
from raincanopy.published import publish, published
from raincanopy.session import read_table, settings

NIGHT = "2024-02-01 00:01"


def _tables(data_dir, folder, replaced):
    """A folder of tables with some of them replaced."""
    os.makedirs(folder)
    for name in os.listdir(data_dir):
        target = replaced.get(name.removesuffix(".parquet"), f"{data_dir}/{name}")
        os.symlink(target.removeprefix("file:"), f"{folder}/{name}")
    return folder


def _totals(frame):
    return {row.id: (row.radolan_sum, row.watering_sum, row.total_water_sum_liters) for row in frame.collect()}


def test_two_nights(spark, data_root, scratch):
    path = f"{data_root}/sf0.01"
    both = layer.consecutive_map_runs(spark, path).cache()
    with settings(spark, stateDir=f"{scratch}/state"):
        first = _totals(layer.daily_tree_map_run(spark, path))
        folders = published(spark, f"{scratch}/state")[1]
        with settings(spark, asOf=NIGHT):
            layer.daily_tree_map_run(spark, path)
            assert read_table(spark, path, "harvest_checkpoint").first().end_date == dt.datetime(2024, 1, 31)
            assert read_table(spark, path, "rain_readings").agg(F.min("measured_at")).first()[0] >= dt.datetime(2024, 1, 2)
    assert _totals(both.where("run_day = '2024-01-31'")) == first
    # The second night equals a run over tables in which the first one's results stand in their usual places.
    with settings(spark, asOf=NIGHT):
        second = _totals(layer.daily_tree_map_run(spark, _tables(path, f"{scratch}/tables", folders)))
    assert _totals(both.where("run_day = '2024-02-01'")) == second != first


def test_a_run_that_stops_leaves_the_former_state(spark, scratch):
    log = f"{scratch}/state"
    assert published(spark, log) == (-1, {})
    publish(spark, log, {"a": "1", "b": "1"})
    shutil.copytree(f"{scratch}/state", f"{scratch}/state/_temporary")  # what a stopped write leaves
    publish(spark, log, {"b": "2"})
    assert published(spark, log) == (1, {"a": "1", "b": "2"})


def _archive(members):
    packed = io.BytesIO()
    with tarfile.open(fileobj=packed, mode="w:gz", encoding="latin-1", format=tarfile.GNU_FORMAT) as tar:
        for name, content in members:
            info = tarfile.TarInfo(name)
            info.size = len(content)
            tar.addfile(info, io.BytesIO(content))
    return packed.getvalue()


@pytest.mark.parametrize("days", [10, 60])
def test_one_rain_window(spark, data_root, days):
    path = f"{data_root}/sf0.01"
    start, first = dt.datetime(2024, 1, 31, 0, 1) - dt.timedelta(days=days), dt.datetime(2024, 1, 31, 0, 50) - dt.timedelta(days=days)
    rows = duckdb.connect().execute(f"SELECT geom_id, measured_at, id, value FROM '{path}/rain_readings.parquet'").fetchall()
    latest = {}
    for cell, at, number, value in rows:
        latest[cell, at] = max(latest.get((cell, at), (number, value)), (number, value), key=lambda x: x[0])
    slots = {}
    for (cell, at), (_, value) in latest.items():
        hour, rest = divmod(at - first, dt.timedelta(hours=1))
        if not rest and 0 <= hour < 24 * days and (value or 0) > 0:
            slots.setdefault(cell, {})[hour] = value
    with settings(spark, rainDays=str(days)):
        hourly = rain.lattice_hourly_rain(spark, path).collect()
        spells = {row.geom_id: (row.longest_dry_hours, row.dry_from) for row in rain.dry_spells(spark, path).collect()}
        report = {row["check"]: row.n_rows for row in rain.readings_integrity_report(spark, path).collect()}
        districts = grid.district_rain_summary(spark, path).collect()
    assert len(hourly) == 24 * days and sum(row.wet_cells for row in hourly) == sum(map(len, slots.values()))
    assert report["expired"] == sum(row[1] < start for row in rows)
    for cell, (hours, since) in spells.items():
        wet = [-1, *sorted(slots.get(cell, {})), 24 * days]
        runs = [(b - a - 1, -a) for a, b in zip(wet, wet[1:])]
        longest, at = max(runs)
        assert (hours, since) == (longest, first + dt.timedelta(hours=1 - at) if longest else None)
    most = max(sum(found.values()) for found in slots.values()) / 10
    assert districts and all(row.max_rain_liters <= most for row in districts)
