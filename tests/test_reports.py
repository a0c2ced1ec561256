"""Tiles, approximate reports, the area mask and cell reports against
brute-force versions computed in plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math

import duckdb
import numpy as np
import pytest

from helpers import duck_rows
from raincanopy.operators import tiles as Ti
from raincanopy.plans import grid, layer, rain, tiles, trees, weather
from raincanopy.plans.oracles import reference_sql


def _con(path, *tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return con


def test_thin_tiles_is_brute_force_and_partition_free(spark, data_root):
    path = f"{data_root}/sf0.01"
    located = spark.read.parquet(f"{path}/street_trees.parquet").select("id", "lng", "lat")
    cap = 7
    one = {tuple(r) for r in Ti.thin_tiles(Ti.assign_tiles(located), cap).select("z", "x", "y", "id").collect()}
    many = {
        tuple(r)
        for r in Ti.thin_tiles(Ti.assign_tiles(located.repartition(13)), cap).select("z", "x", "y", "id").collect()
    }
    assert one == many
    per_tile = {}
    for r in Ti.assign_tiles(located).select("z", "x", "y", "id").collect():
        per_tile.setdefault((r.z, r.x, r.y), []).append(r.id)
    expected = set()
    for key, ids in per_tile.items():
        for tid in sorted(ids, key=lambda i: (hashlib.md5(i.encode()).hexdigest(), i))[:cap]:
            expected.add((*key, tid))
    assert one == expected


def test_choose_max_zoom(spark, data_root):
    path = f"{data_root}/sf0.01"
    pos = _con(path, "street_trees").execute(
        "SELECT DISTINCT lng, lat FROM street_trees WHERE lng IS NOT NULL AND lat IS NOT NULL").fetchall()
    expected = None
    for z in range(23):
        scale = 2.0 ** z * 256
        pix = {(math.floor((x + 180) / 360 * scale), math.floor((1 - math.asinh(math.tan(math.radians(y))) / math.pi) / 2 * scale))
               for x, y in pos}
        if len(pix) >= 0.95 * len(pos):
            expected = (z, len(pix))
            break
    got = tiles.choose_max_zoom(spark, path).collect()[0]
    assert (got.max_zoom, got.occupied) == expected


def test_approx_distinct_waterers_within_bounds(spark, data_root):
    path = f"{data_root}/sf0.01"
    exact = dict(
        ((d, m), (u, n))
        for d, m, u, n in _con(path, "tree_waterings", "street_trees").execute(
            "SELECT lower(trim(t.bezirk)), CAST(date_trunc('month', w.timestamp) AS DATE), COUNT(DISTINCT w.uuid), COUNT(*) "
            "FROM tree_waterings w JOIN street_trees t ON t.id = w.tree_id "
            "WHERE w.timestamp < TIMESTAMP '2024-01-31' AND w.amount > 0 GROUP BY 1, 2").fetchall()
    )
    got = trees.approx_distinct_waterers(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        users, n = exact[(r.district, r.month)]
        assert r.n_waterings == n
        assert abs(r.n_users - users) <= (5 if users < 100 else 0.05 * users)


def test_watering_amount_quantiles_ranks(spark, data_root):
    path = f"{data_root}/sf0.01"
    rows = _con(path, "tree_waterings").execute(
        "SELECT CAST(date_trunc('month', timestamp) AS DATE), amount FROM tree_waterings "
        "WHERE amount IS NOT NULL AND timestamp < TIMESTAMP '2024-01-31'").fetchall()
    by_month = {}
    for m, a in rows:
        by_month.setdefault(m, []).append(a)
    for r in trees.watering_amount_quantiles(spark, path).collect():
        values = np.sort(np.array(by_month[r.month]))
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(values.tolist())
            below = np.searchsorted(values, v, side="left") / len(values)
            upto = np.searchsorted(values, v, side="right") / len(values)
            assert below - 0.01 <= q <= upto + 0.01


def _mercator(lon, lat):
    return 6378137 * math.radians(lon), 6378137 * math.log(math.tan(math.radians(45 + lat / 2)))


def _seg(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / l2))
    return math.hypot(px - ax - t * dx, py - ay - t * dy)


def _inside(px, py, ring):
    c = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
            c = not c
    return c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_area_mask_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = _con(path, "grid_cells", "district_bounds")
    cells = [(i, json.loads(g)["coordinates"][0]) for i, g in con.execute("SELECT id, geometry FROM grid_cells").fetchall()]
    polys = []
    for (g,) in con.execute("SELECT geometry FROM district_bounds").fetchall():
        doc = json.loads(g)
        parts = [doc["coordinates"]] if doc["type"] == "Polygon" else doc["coordinates"]
        polys.append([[[_mercator(x, y) for x, y in ring] for ring in part] for part in parts])
    expected = {}
    for cid, ring in cells:
        cx = sum(x for x, _ in ring[:4]) / 4
        cy = sum(y for _, y in ring[:4]) / 4
        px, py = _mercator(cx, cy)
        best = None
        for poly in polys:
            inside = any(sum(_inside(px, py, r) for r in part) % 2 == 1 for part in poly)
            d = 0.0 if inside else min(_seg(px, py, *a, *b) for part in poly for r in part for a, b in zip(r, r[1:]))
            best = d if best is None else min(best, d)
        if best is not None and best <= 2000:
            expected[cid] = best
    got = {r.id: r.distance for r in grid.area_mask(spark, path).collect()}
    assert set(got) == set(expected)
    for cid, d in expected.items():
        assert got[cid] == pytest.approx(d, abs=1e-6)


def test_dry_spells_brute_force(spark, data_root):
    path = f"{data_root}/sf0.01"
    series = {g: days for g, days, _ in duck_rows(path, reference_sql()["cell_rain_series"], ["rain_readings"])}
    ids = [i for (i,) in _con(path, "grid_cells").execute("SELECT id FROM grid_cells").fetchall()]
    start = dt.datetime(2024, 1, 1, 0, 50)
    expected = {}
    for cid in ids:
        days = series.get(cid, (0,) * 720)
        best, best_at, run, run_at = 0, None, 0, None
        for k, v in enumerate(days):
            if v <= 0:
                run_at = k if run == 0 else run_at
                run += 1
                if run > best:
                    best, best_at = run, run_at
            else:
                run = 0
        expected[cid] = (best, None if best == 0 else start + dt.timedelta(hours=best_at))
    got = {r.geom_id: (r.longest_dry_hours, r.dry_from) for r in rain.dry_spells(spark, path).collect()}
    assert got == expected


def test_district_rain_summary_covers_all_inside_cells(spark, data_root):
    path = f"{data_root}/sf0.01"
    totals = {g: t for g, t, *_ in duck_rows(path, reference_sql()["cell_rain_totals"], ["rain_readings"])}
    con = _con(path, "grid_cells", "district_bounds")
    cells = [(i, json.loads(g)["coordinates"][0]) for i, g in con.execute("SELECT id, geometry FROM grid_cells").fetchall()]
    expected = {}
    for did, name, g in con.execute("SELECT id, name, geometry FROM district_bounds").fetchall():
        doc = json.loads(g)
        parts = [doc["coordinates"]] if doc["type"] == "Polygon" else doc["coordinates"]
        vals = []
        for cid, ring in cells:
            cx = sum(x for x, _ in ring[:4]) / 4
            cy = sum(y for _, y in ring[:4]) / 4
            inside = any(sum(_inside(cx, cy, r) for r in part) % 2 == 1 for part in parts)
            on_edge = any(_seg(cx, cy, *a, *b) == 0 for part in parts for r in part for a, b in zip(r, r[1:]))
            if inside and not on_edge:
                vals.append(totals.get(cid, 0) / 10.0)
        if vals:
            expected[did] = (name, len(vals), round(sum(vals) / len(vals), 9), max(vals))
    got = {r.id: (r.name, r.n_cells, round(r.mean_rain_liters, 9), r.max_rain_liters)
           for r in grid.district_rain_summary(spark, path).collect()}
    assert got == expected


def test_station_vs_radar_rain(spark, data_root):
    path = f"{data_root}/sf0.01"
    rows = weather.station_vs_radar_rain(spark, path).collect()
    daily = {(g, d): r for g, d, r, _ in duck_rows(path, reference_sql()["daily_cell_rain"], ["rain_readings"])}
    for r in rows:
        assert r.radar_mm == pytest.approx(daily.get((r.geom_id, r.day), 0) / 10.0)
    assert len({(r.location_id, r.day) for r in rows}) == len(rows)


def test_tree_rain_changes_agree_with_update(spark, data_root):
    path = f"{data_root}/sf0.01"
    old = {r.id: r.radolan_sum for r in spark.read.parquet(f"{path}/street_trees.parquet").collect()}
    new = {r.id: r.radolan_sum for r in rain.tree_rain_update(spark, path).collect()}
    expected = {k for k in old if old[k] != new[k]}
    got = rain.tree_rain_changes(spark, path).collect()
    assert {r.id for r in got} == expected
    assert all(r.source in ("covered", "nearby", "kept") for r in got)
    assert all(r.new_sum == new[r.id] and r.old_sum == old[r.id] for r in got)


def test_trees_per_cell(spark, data_root):
    path = f"{data_root}/sf0.01"
    cov = {r.tree_id: r.cell_id for r in trees.trees_covered_by_cells(spark, path).collect()}
    ages = {r.id: r.age for r in trees.tree_age(spark, path).collect()}
    expected = {}
    for tid, cid in cov.items():
        n, young, unknown = expected.get(cid, (0, 0, 0))
        a = ages[tid]
        expected[cid] = (n + 1, young + (a is not None and 0 <= a <= 15), unknown + (a is None))
    got = {r.cell_id: (r.n_trees, r.n_young, r.n_unknown_age) for r in trees.trees_per_cell(spark, path).collect()}
    assert got == expected


def test_station_vs_radar_rain_brute_force(spark, data_root):
    from fractions import Fraction

    path = f"{data_root}/sf0.01"
    con = _con(path, "weather_responses", "weather_days", "rain_readings", "grid_cells")
    positions = dict(((loc), (lat, lon)) for loc, lat, lon in con.execute(
        "SELECT location_id, min(lat), min(lon) FROM weather_responses GROUP BY 1").fetchall())
    cells = [(i, json.loads(g)["coordinates"][0]) for i, g in con.execute("SELECT id, geometry FROM grid_cells").fetchall()]

    def covering(lat, lon):
        px, py = Fraction(lon), Fraction(lat)
        hits = []
        for cid, ring in cells:
            pts = [(Fraction(x), Fraction(y)) for x, y in ring]
            on = any(((bx - ax) * (py - ay) - (by - ay) * (px - ax)) == 0 and min(ax, bx) <= px <= max(ax, bx)
                     and min(ay, by) <= py <= max(ay, by) for (ax, ay), (bx, by) in zip(pts, pts[1:]))
            inside = sum(1 for (ax, ay), (bx, by) in zip(pts, pts[1:])
                         if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax) % 2 == 1
            if on or inside:
                hits.append(cid)
        return max(hits) if hits else None

    lo, hi = con.execute("SELECT min(CAST(measured_at AS DATE)), max(CAST(measured_at AS DATE)) FROM rain_readings").fetchone()
    daily = {(g, d): r for g, d, r, _ in duck_rows(path, reference_sql()["daily_cell_rain"], ["rain_readings"])}
    chosen = con.execute(
        "SELECT location_id, measure_day, sum_precipitation_mm_per_sqm FROM weather_days "
        "QUALIFY row_number() OVER (PARTITION BY location_id, measure_day "
        "ORDER BY CASE WHEN day_finished = false THEN 1 ELSE 0 END, id) = 1").fetchall()
    expected = set()
    for loc, day, mm in chosen:
        if loc not in positions or not (lo <= day <= hi):
            continue
        cell = covering(*positions[loc])
        if cell is None:
            continue
        expected.add((loc, day, cell, mm, daily.get((cell, day), 0) / 10.0))
    got = {(r.location_id, r.day, r.geom_id, r.station_mm, r.radar_mm) for r in weather.station_vs_radar_rain(spark, path).collect()}
    assert got == expected


def test_pyramid_keeps_the_rows_of_a_ranking_per_tile(spark, data_root):
    located = spark.read.parquet(f"{data_root}/sf0.01/street_trees.parquet").select("id", "lng", "lat")
    for cap in (3, 40):
        whole = {tuple(r) for r in Ti.thin_tiles(Ti.assign_tiles(located), cap).select("z", "x", "y", "id").collect()}
        assert {tuple(r) for r in Ti.tile_pyramid(located, cap).select("z", "x", "y", "id").collect()} == whole


def test_water_calendar(spark, data_root, monkeypatch):
    path = f"{data_root}/sf0.001"
    cell_of = {r.tree_id: r.cell_id for r in trees.trees_near_cells(spark, path).collect()}
    cell_of |= {r.tree_id: r.cell_id for r in trees.trees_covered_by_cells(spark, path).collect()}
    fell = {(r.geom_id, r.day): r.rain for r in rain.daily_cell_rain(spark, path).collect()}
    con = _con(path, "street_trees", "tree_waterings")
    poured = {(tree, day): (litres, n) for tree, day, litres, n in con.execute(
        "SELECT tree_id, CAST(timestamp AS DATE), COALESCE(SUM(amount), 0), COUNT(*) FROM tree_waterings "
        "WHERE tree_id IN (SELECT id FROM street_trees) GROUP BY 1, 2").fetchall()}
    expected = {}
    for (tree,) in con.execute("SELECT id FROM street_trees").fetchall():
        for number in range(30):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=number)
            rained = (fell.get((cell_of.get(tree), day)) or 0) / 10
            if rained > 0 or (tree, day) in poured:
                litres, n = poured.get((tree, day), (0.0, 0))
                expected[tree, day] = (round(rained, 6), round(litres, 6), n)
    for trees_per_part in (20_000, 3):
        monkeypatch.setattr("raincanopy.operators.trees.TREES_PER_PART", trees_per_part)
        rows = trees.tree_daily_water(spark, path).collect()
        assert {(r.id, r.day): (round(r.rain_liters, 6), round(r.watering_liters, 6), r.n_waterings) for r in rows} == expected
        assert len(rows) == len(expected)


def test_nightly_run_publishes_the_updated_trees(spark, data_root):
    path = f"{data_root}/sf0.001"
    sums = {r.id: r.radolan_sum or 0 for r in rain.tree_rainfall_refresh(spark, path).collect()}
    old = {r.id: r for r in layer.build_layer(spark, path).collect()}
    new = {r.id: r for r in layer.daily_tree_map_run(spark, path).collect()}
    assert new.keys() == old.keys()
    assert all(row.radolan_sum == sums[tree] and row.watering_sum == old[tree].watering_sum for tree, row in new.items())


def test_dry_window_and_crowded_cells(spark, data_root, monkeypatch):
    path = f"{data_root}/sf0.001"
    usual = {r.id: (r.radolan_sum, r.radolan_days) for r in rain.tree_rain_update(spark, path).collect()}
    monkeypatch.setattr("raincanopy.operators.trees.TREES_PER_PART", 3)
    assert {r.id: (r.radolan_sum, r.radolan_days) for r in rain.tree_rain_update(spark, path).collect()} == usual
    covered = {r.tree_id for r in trees.trees_covered_by_cells(spark, path).collect()}
    spark.conf.set("raincanopy.asOf", "2024-06-30 00:01")  # months after the last reading
    spark.conf.set("raincanopy.rainDays", "10")
    try:
        dry = {r.id: r for r in rain.dry_cell_rain_update(spark, path).collect()}
    finally:
        spark.conf.unset("raincanopy.asOf")
        spark.conf.unset("raincanopy.rainDays")
    assert covered and all(dry[tree].radolan_days == [0] * 240 and dry[tree].radolan_sum == 0 for tree in covered)
