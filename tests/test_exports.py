"""Exports and composite jobs against brute-force versions of their rules."""

from __future__ import annotations

import glob
import hashlib
import json
import math

import duckdb

from helpers import assert_same, duck_rows, spark_rows
from raincanopy.plans import grid, layer, rain, tiles
from raincanopy.plans.oracles import reference_sql

LAYER_TABLES = ["street_trees", "grid_cells", "tree_waterings", "tree_adoptions"]


def test_layer_csv_export_reads_back_the_layer(spark, sf001):
    df = layer.layer_csv_export(spark, sf001)
    assert_same(spark_rows(df), duck_rows(sf001, reference_sql()["tree_water_layer"], LAYER_TABLES, df.columns))
    files = df.inputFiles()
    header = open(files[0].replace("file://", "").replace("file:", "")).readline().strip()
    assert header == "id,lat,lng,radolan_sum,age,watering_sum,total_water_sum_liters,is_adopted_by_users,district"


def test_tree_tile_pyramid_brute_force(spark, sf001):
    rows = duck_rows(sf001, reference_sql()["tree_water_layer"], LAYER_TABLES,
                     ["id", "lat", "lng", "total_water_sum_liters", "is_adopted_by_users"])
    tiles_of = {}
    for tid, lat, lng, total, adopted in rows:
        for z in range(15):
            x = math.floor((lng + 180) / 360 * 2 ** z)
            y = math.floor((1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2 * 2 ** z)
            tiles_of.setdefault((z, x, y), []).append((tid, total, adopted))
    expected = set()
    for (z, x, y), members in tiles_of.items():
        members.sort(key=lambda m: (hashlib.md5(m[0].encode()).hexdigest(), m[0]))
        expected.update((z, x, y, tid, round(total, 6), adopted) for tid, total, adopted in members[:2000])
    got = {(r.z, r.x, r.y, r.id, round(r.total_water_sum_liters, 6), r.is_adopted_by_users)
           for r in tiles.tree_tile_pyramid(spark, sf001).collect()}
    assert got == expected


def test_cell_geojson_export(spark, sf001):
    series = {g: (tuple(d), t) for g, d, t in duck_rows(sf001, reference_sql()["cell_rain_series"], ["rain_readings"])}
    cells = dict(duckdb.connect().execute(f"SELECT id, geometry FROM '{sf001}/grid_cells.parquet'").fetchall())
    df = rain.cell_geojson_export(spark, sf001)
    got = {r.id: (r.geometry, tuple(r.radolan_days), r.radolan_sum) for r in df.collect()}
    assert got == {g: (cells[g], d, t) for g, (d, t) in series.items() if g in cells}
    folder = df.inputFiles()[0].replace("file://", "").replace("file:", "").rsplit("/cells/", 1)[0] + "/features"
    lines = [json.loads(line) for f in glob.glob(f"{folder}/part-*") for line in open(f)]
    assert len(lines) == len(got)
    assert all(line["type"] == "Feature" and line["geometry"] == json.loads(got[line["properties"]["geom_id"]][0])
               for line in lines)


def test_district_features(spark, sf001):
    rows = duckdb.connect().execute(f"SELECT id, name, geometry FROM '{sf001}/district_bounds.parquet'").fetchall()
    got = {r.id: r for r in grid.district_features(spark, sf001).collect()}
    for did, name, text in rows:
        doc = json.loads(text)
        parts = [doc["coordinates"]] if doc["type"] == "Polygon" else doc["coordinates"]
        verts = [v for part in parts for ring in part for v in ring]
        r = got[did]
        assert r.name == name
        assert [[[list(v) for v in ring] for ring in part] for part in r.geometry] == parts
        assert (r.xmin, r.ymin, r.xmax, r.ymax) == (
            min(v[0] for v in verts), min(v[1] for v in verts), max(v[0] for v in verts), max(v[1] for v in verts))
        assert r.n_vertices == len(verts)


def test_wet_and_clipped_pixels(spark, sf001):
    pixels = rain.raster_pixels_job(spark, sf001).collect()
    cells = {(r, c): i for i, r, c in duckdb.connect().execute(
        f"SELECT id, grid_row, grid_col FROM '{sf001}/grid_cells.parquet'").fetchall()}
    wet = {(p.archive_id, p.measured_at, p.grid_row, p.grid_col, p.value) for p in pixels if p.value is not None and p.value > 0}
    clipped = {(p.archive_id, p.measured_at, cells[(p.grid_row, p.grid_col)], p.value)
               for p in pixels if (p.grid_row, p.grid_col) in cells}
    assert {tuple(r) for r in rain.wet_pixels(spark, sf001).collect()} == wet
    assert {tuple(r) for r in rain.clipped_pixels(spark, sf001).collect()} == clipped


def test_layer_csv_round_trips_awkward_text(spark, scratch):
    from raincanopy.sources.sinks import LAYER_SCHEMA, export_layer_csv

    # Made-up layer rows for the test with awkward district text.
    rows = [
        ("a", 52.5, 13.4, 0.0, None, 0.0, 0.0, False, None),
        ("b", 52.5, 13.4, 1.5, 3, 2.25, 2.4, True, ""),
        ("c", 52.5, 13.4, 10.0, -1, 0.1, 1.1, False, " leading blank"),
        ("d", 52.5, 13.4, 1e-7, 200, 1e9, 1e9, True, 'quote " and, comma'),
        ("e", 52.5, 13.4, 3.0, 7, 0.3, 0.6, False, "line\nbreak"),
        ("f,g", 52.5, 13.4, 3.0, 7, 0.3, 0.6, False, "Straße Süd"),
    ]
    df = spark.createDataFrame(rows, LAYER_SCHEMA)
    back = export_layer_csv(df, f"{scratch}/layer")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_layer_csv_round_trips_random_text(spark):
    import tempfile

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from raincanopy.sources.sinks import LAYER_SCHEMA, export_layer_csv

    text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")) | st.sampled_from(
        [",", '"', "\n", " ", "\r"]), max_size=12))

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.tuples(text, st.booleans()), min_size=1, max_size=8))
    def check(values):
        # Made-up layer rows with random district text.
        rows = [(f"id{i}", 52.5, 13.4, 1.0, i, 0.5, 0.6, flag, d) for i, (d, flag) in enumerate(values)]
        back = export_layer_csv(spark.createDataFrame(rows, LAYER_SCHEMA), tempfile.mkdtemp(prefix="csv-") + "/l")
        assert sorted(tuple(r) for r in back.collect()) == sorted(rows)

    check()
