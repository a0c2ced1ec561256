"""Lattice, projections and feature export round trips."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from raincanopy.operators import grid as G
from raincanopy.sources.sinks import export_features


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_lattice_rebuilds_the_stored_cells(spark, data_root, folder):
    cells = spark.read.parquet(f"{data_root}/{folder}/grid_cells.parquet")
    built = {r.id: (r.grid_row, r.grid_col, json.loads(r.geometry)) for r in G.lattice_cell_table(G.lattice_spec(cells)).collect()}
    stored = {r.id: (r.grid_row, r.grid_col, json.loads(r.geometry)) for r in cells.collect()}
    assert set(stored) <= set(built)
    for cid, (row, col, geometry) in stored.items():
        b = built[cid]
        assert (b[0], b[1]) == (row, col)
        ring_b, ring_s = b[2]["coordinates"][0], geometry["coordinates"][0]
        assert len(ring_b) == len(ring_s)
        for (xb, yb), (xs, ys) in zip(ring_b, ring_s):
            assert xb == pytest.approx(xs, abs=1e-9) and yb == pytest.approx(ys, abs=1e-9)


def test_feature_export_round_trip(spark, data_root, scratch):
    from raincanopy.functions.geometry import parse_geojson

    cells = spark.read.parquet(f"{data_root}/sf0.001/grid_cells.parquet")
    table = cells.select("id", parse_geojson(F.col("geometry")).alias("geom"))
    lines = export_features(table, f"{scratch}/geojson", "geom", ["id"]).collect()
    got = {json.loads(r.value)["properties"]["id"]: json.loads(r.value)["geometry"] for r in lines}
    stored = {r.id: json.loads(r.geometry) for r in cells.collect()}
    assert got == stored
    wkt = export_features(table, f"{scratch}/wkt", "geom", ["id"], fmt="wkt").collect()
    assert len(wkt) == len(stored) and all(r.wkt.startswith("POLYGON ((") for r in wkt)


def test_prepare_from_lattice_equals_prepare_from_stored_cells(spark, data_root):
    from raincanopy.functions.geometry import parse_geojson
    from raincanopy.plans import grid as jobs

    path = f"{data_root}/sf0.01"
    cells = spark.read.parquet(f"{path}/grid_cells.parquet")
    bounds = spark.read.parquet(f"{path}/district_bounds.parquet")
    districts = bounds.select("id", "name", parse_geojson(F.col("geometry")).alias("geom"))
    built = {(r.id, round(r.centroid_x, 9), round(r.centroid_y, 9)) for r in G.prepare_cells(G.lattice_spec(cells), districts).collect()}
    stored = {(r.id, round(r.centroid_x, 9), round(r.centroid_y, 9)) for r in jobs.prepare_grid(spark, path).collect()}
    assert built == stored
