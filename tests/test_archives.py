"""Radar archive jobs against a plain-Python reading of the same archives."""

from __future__ import annotations

import datetime as dt
import io
import re
import tarfile

import duckdb
import pytest

from raincanopy.plans import rain

AS_OF = dt.datetime(2024, 1, 31, 0, 1)
ORIGIN_X, ORIGIN_Y = -523462.2, -3758644.7
NAME = re.compile(r"^RW_(\d{4})(\d{2})(\d{2})-(\d{2})(\d{2})\.asc$")


def _archives(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT id, path, archive_day, fetched_at, http_status, content FROM '{folder}/radar_archives.parquet'"
    ).fetchall()


def _members(content):
    if content is None:
        return None
    try:
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
            return [(m.name, m.size, tar.extractfile(m).read().decode("utf-8")) for m in tar.getmembers() if m.isfile()]
    except Exception:
        return None


def _time(name):
    m = NAME.match(name)
    if not m:
        return None
    try:
        return dt.datetime(*(int(g) for g in m.groups()))
    except ValueError:
        return None


def _pixels(text):
    lines = [line for line in text.splitlines()]
    head = {}
    for line in lines[:6]:
        key, value = line.split()
        head[key.lower()] = float(value)
    rows = [line.split() for line in lines[6:] if line.strip()]
    cs, nrows = head["cellsize"], int(head["nrows"])
    row0 = round((ORIGIN_Y - head["yllcorner"] - nrows * cs) / cs)
    col0 = round((head["xllcorner"] - ORIGIN_X) / cs)
    for i, tokens in enumerate(rows):
        for j, tok in enumerate(tokens):
            v = int(tok)
            yield row0 + i, col0 + j, None if v == head["nodata_value"] else v


def _cells(folder):
    con = duckdb.connect()
    return {(r, c): i for i, r, c in con.execute(f"SELECT id, grid_row, grid_col FROM '{folder}/grid_cells.parquet'").fetchall()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_members(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    expected = set()
    for aid, _, _, _, status, content in _archives(path):
        members = _members(content) if status == 200 else None
        for name, size, text in members or []:
            expected.add((aid, name, name.rsplit("/", 1)[-1], size, text))
    got = {(r.archive_id, r.member, r.name, r.size, r.text) for r in rain.archive_members(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_member_times_and_pixels(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    times, pixels = set(), set()
    for aid, _, _, _, status, content in _archives(path):
        for name, _, text in (_members(content) if status == 200 else None) or []:
            ts = _time(name.rsplit("/", 1)[-1])
            times.add((aid, name, ts is not None, ts))
            if ts is not None:
                pixels.update((aid, ts, r, c, v) for r, c, v in _pixels(text))
    got_times = {(r.archive_id, r.member, r.valid, r.measured_at) for r in rain.raster_member_times(spark, path).collect()}
    assert got_times == times
    got_pixels = {
        (r.archive_id, r.measured_at, r.grid_row, r.grid_col, r.value)
        for r in rain.raster_pixels_job(spark, path).collect()
    }
    assert got_pixels == pixels


def _usable_by_tile_day(path, days=None):
    chosen = {}
    for aid, apath, day, fetched, status, content in sorted(_archives(path), key=lambda a: (a[3], a[0]), reverse=True):
        tile = apath.rsplit("/", 1)[0]
        if days is not None and day not in days:
            continue
        key = (tile, day)
        chosen.setdefault(key, None)
        if chosen[key] is None and status == 200:
            members = _members(content)
            if members is not None:
                chosen[key] = (aid, members)
    return chosen


def _wet_on_cells(path, chosen):
    cells = _cells(path)
    best = {}
    for (tile, day), pick in chosen.items():
        if pick is None:
            continue
        for name, _, text in pick[1]:
            ts = _time(name.rsplit("/", 1)[-1])
            if ts is None:
                continue
            for r, c, v in _pixels(text):
                if v is not None and v > 0 and (r, c) in cells:
                    key = (cells[(r, c)], ts)
                    order = (day, name)
                    if key not in best or order > best[key][0]:
                        best[key] = (order, v)
    return {k: v for k, (_, v) in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_radar_archive_ingest(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    end_day = con.execute(f"SELECT CAST(end_date AS DATE) FROM '{path}/harvest_checkpoint.parquet'").fetchone()[0]
    days = {end_day + dt.timedelta(days=k) for k in range((AS_OF.date() - end_day).days)}
    new = _wet_on_cells(path, _usable_by_tile_day(path, days))
    stored = con.execute(f"SELECT id, geom_id, value, measured_at FROM '{path}/rain_readings.parquet'").fetchall()
    top = max(r[0] for r in stored)
    state = {}
    for rid, g, v, ts in stored:
        if (g, ts) not in state or rid > state[(g, ts)][0]:
            state[(g, ts)] = (rid, v)
    for key, v in new.items():
        state[key] = (None, v)
    cut = AS_OF - dt.timedelta(days=30)
    expected = {(g, ts, v) for (g, ts), (_, v) in state.items() if ts >= cut}
    rows = rain.radar_archive_ingest(spark, path).collect()
    assert {(r.geom_id, r.measured_at, r.value) for r in rows} == expected
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    fresh = [r.id for r in rows if (r.geom_id, r.measured_at) in new]
    assert all(i > top for i in fresh)


def test_rebuild_readings_from_archives(spark, data_root):
    path = f"{data_root}/sf0.01"
    new = _wet_on_cells(path, _usable_by_tile_day(path))
    cut = AS_OF - dt.timedelta(days=30)
    expected = {(g, ts, v) for (g, ts), v in new.items() if ts >= cut}
    got = {(r.geom_id, r.measured_at, r.value) for r in rain.rebuild_readings_from_archives(spark, path).collect()}
    assert got == expected


def test_archive_fetch_status(spark, data_root):
    path = f"{data_root}/sf0.01"
    con = duckdb.connect()
    end_day = con.execute(f"SELECT CAST(end_date AS DATE) FROM '{path}/harvest_checkpoint.parquet'").fetchone()[0]
    days = [end_day + dt.timedelta(days=k) for k in range((AS_OF.date() - end_day).days)]
    chosen = _usable_by_tile_day(path, set(days))
    tiles = {a[1].rsplit("/", 1)[0] for a in _archives(path)}
    expected = set()
    for tile in tiles:
        for day in days:
            if (tile, day) not in chosen:
                expected.add((tile, day, None, "missing"))
            elif chosen[(tile, day)] is None:
                expected.add((tile, day, None, "failed"))
            else:
                expected.add((tile, day, chosen[(tile, day)][0], "ok"))
    got = {(r.tile, r.day, r.archive_id, r.status) for r in rain.archive_fetch_status(spark, path).collect()}
    assert got == expected


def test_ingest_and_refresh_are_repeatable(spark, data_root):
    path = f"{data_root}/sf0.01"
    first = {tuple(r) for r in rain.radar_archive_ingest(spark, path).collect()}
    second = {tuple(r) for r in rain.radar_archive_ingest(spark, path).collect()}
    assert first == second
    a = {(r.id, r.radolan_sum, None if r.radolan_days is None else tuple(r.radolan_days))
         for r in rain.tree_rainfall_refresh(spark, path).collect()}
    b = {(r.id, r.radolan_sum, None if r.radolan_days is None else tuple(r.radolan_days))
         for r in rain.tree_rainfall_refresh(spark, path).collect()}
    assert a == b


def test_refresh_equals_ingest_then_update(spark, data_root, scratch):
    import shutil

    path = f"{data_root}/sf0.01"
    ingested = rain.radar_archive_ingest(spark, path)
    for name in ("street_trees", "grid_cells"):
        shutil.copy(f"{path}/{name}.parquet", f"{scratch}/{name}.parquet")
    ingested.write.parquet(f"{scratch}/rain_readings.parquet")
    stepwise = {(r.id, r.radolan_sum) for r in rain.tree_rain_update(spark, scratch).collect()}
    whole = {(r.id, r.radolan_sum) for r in rain.tree_rainfall_refresh(spark, path).collect()}
    assert stepwise == whole


def test_empty_load_range(spark, data_root, scratch):
    import shutil

    path = f"{data_root}/sf0.01"
    for name in ("radar_archives", "rain_readings", "grid_cells", "street_trees"):
        shutil.copy(f"{path}/{name}.parquet", f"{scratch}/{name}.parquet")
    # A checkpoint already at the run day: nothing is left to load.
    spark.createDataFrame(
        [(1, dt.date(2024, 1, 31), dt.datetime(2024, 1, 30), dt.datetime(2024, 1, 31))],
        "id int, collection_date date, start_date timestamp_ntz, end_date timestamp_ntz",
    ).write.parquet(f"{scratch}/harvest_checkpoint.parquet")
    assert rain.archive_fetch_status(spark, scratch).count() == 0
    stored = duckdb.connect().execute(f"SELECT id, geom_id, value, measured_at FROM '{path}/rain_readings.parquet'").fetchall()
    newest = {}
    for rid, g, v, ts in stored:
        if (g, ts) not in newest or rid > newest[(g, ts)][0]:
            newest[(g, ts)] = (rid, v)
    cut = AS_OF - dt.timedelta(days=30)
    expected = {(rid, g, v, ts) for (g, ts), (rid, v) in newest.items() if ts >= cut}
    assert {tuple(r) for r in rain.radar_archive_ingest(spark, scratch).collect()} == expected


def test_ingest_applied_to_its_own_output_changes_no_value(spark, data_root, scratch):
    import glob
    import shutil

    path = f"{data_root}/sf0.01"
    first = rain.radar_archive_ingest(spark, path)
    run_dir = first.inputFiles()[0].replace("file://", "").replace("file:", "").split("/rain_readings/")[0]
    for name in ("radar_archives", "grid_cells"):
        shutil.copy(f"{path}/{name}.parquet", f"{scratch}/{name}.parquet")
    first.write.parquet(f"{scratch}/rain_readings.parquet")
    checkpoint = glob.glob(f"{run_dir}/harvest_checkpoint")[0]
    spark.read.parquet(checkpoint).write.parquet(f"{scratch}/harvest_checkpoint.parquet")
    moved = spark.read.parquet(checkpoint).collect()[0]
    assert moved.end_date == dt.datetime(2024, 1, 30)
    again = rain.radar_archive_ingest(spark, scratch)

    def values(df):
        return {(r.geom_id, r.measured_at, r.value) for r in df.collect()}

    assert values(again) == values(first)


def test_unreadable_archives_are_reported(spark, data_root):
    import glob

    path = f"{data_root}/sf0.01"
    members = rain.archive_members(spark, path)
    run_dir = members.inputFiles()[0].replace("file://", "").replace("file:", "").split("/expanded/")[0]
    reported = {r.archive_id for r in spark.read.parquet(glob.glob(f"{run_dir}/unreadable_archives")[0]).collect()}
    expected = {aid for aid, _, _, _, status, content in _archives(path)
                if status != 200 or _members(content) is None}
    assert reported == expected and expected
