"""Tree-to-cell matching against a brute-force check in exact arithmetic.

Every tree is tested against every cell with rational numbers built from the
stored doubles, so points exactly on corners and edges are classified
without rounding.
"""

from __future__ import annotations

import json
from fractions import Fraction

import duckdb
import pytest

from raincanopy.plans import trees as jobs


def _load(folder):
    con = duckdb.connect()
    trees = con.execute(
        f"SELECT id, lng, lat FROM '{folder}/street_trees.parquet' WHERE lng IS NOT NULL AND lat IS NOT NULL"
    ).fetchall()
    cells = [
        (cid, json.loads(g)["coordinates"][0])
        for cid, g in con.execute(f"SELECT id, geometry FROM '{folder}/grid_cells.parquet'").fetchall()
    ]
    return trees, cells


def _on_segment(px, py, ax, ay, bx, by):
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)


def _winding(px, py, ring):
    w = 0
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        if ay <= py < by and cross > 0:
            w += 1
        elif by <= py < ay and cross < 0:
            w -= 1
    return w


def _seg_dist2(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = Fraction(0) if l2 == 0 else min(Fraction(1), max(Fraction(0), ((px - ax) * dx + (py - ay) * dy) / l2))
    ex, ey = px - (ax + t * dx), py - (ay + t * dy)
    return ex * ex + ey * ey


def _relations(folder, tolerance=Fraction(2, 10000), keep_cells=None):
    trees, cells = _load(folder)
    if keep_cells is not None:
        cells = [(cid, ring) for cid, ring in cells if cid in keep_cells]
    exact_cells = [(cid, [(Fraction(x), Fraction(y)) for x, y in ring]) for cid, ring in cells]
    covered, near = {}, {}
    for tid, lng, lat in trees:
        px, py = Fraction(lng), Fraction(lat)
        hits, close = [], []
        for cid, ring in exact_cells:
            xs = [x for x, _ in ring]
            ys = [y for _, y in ring]
            if px < min(xs) - tolerance or px > max(xs) + tolerance or py < min(ys) - tolerance or py > max(ys) + tolerance:
                continue
            edges = list(zip(ring, ring[1:]))
            on = any(_on_segment(px, py, ax, ay, bx, by) for (ax, ay), (bx, by) in edges)
            if on or _winding(px, py, ring) != 0:
                hits.append(cid)
                continue
            d2 = min(_seg_dist2(px, py, ax, ay, bx, by) for (ax, ay), (bx, by) in edges)
            if d2 <= tolerance * tolerance:
                close.append((cid, d2))
        if hits:
            covered[tid] = (max(hits), len(hits))
        elif close:
            cid, d2 = min(close)
            near[tid] = (cid, float(d2) ** 0.5)
    return covered, near


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_covered_and_near_match_exact_check(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    covered, near = _relations(path)
    got_cov = {r.tree_id: (r.cell_id, r.n_cells) for r in jobs.trees_covered_by_cells(spark, path).collect()}
    assert got_cov == covered
    got_near = {r.tree_id: (r.cell_id, r.distance) for r in jobs.trees_near_cells(spark, path).collect()}
    assert set(got_near) == set(near)
    for tid, (cid, dist) in near.items():
        assert got_near[tid][0] == cid
        assert got_near[tid][1] == pytest.approx(dist, abs=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tree_rain_update_matches_brute_force(spark, data_root, folder):
    from helpers import duck_rows
    from raincanopy.plans import rain
    from raincanopy.plans.oracles import reference_sql

    path = f"{data_root}/{folder}"
    series = {
        g: (days, total)
        for g, days, total in duck_rows(path, reference_sql()["cell_rain_series"], ["rain_readings"])
    }
    covered, near = _relations(path, keep_cells=set(series))
    con = duckdb.connect()
    stored = con.execute(f"SELECT id, radolan_sum, radolan_days FROM '{path}/street_trees.parquet'").fetchall()
    expected = {}
    for tid, old_sum, old_days in stored:
        if tid in covered:
            days, total = series[covered[tid][0]]
            expected[tid] = (total, tuple(days))
        elif tid in near and old_sum is None:
            days, total = series[near[tid][0]]
            expected[tid] = (total, tuple(days))
        else:
            expected[tid] = (old_sum, None if old_days is None else tuple(old_days))
    got = {
        r.id: (r.radolan_sum, None if r.radolan_days is None else tuple(r.radolan_days))
        for r in rain.tree_rain_update(spark, path).collect()
    }
    assert got == expected


def test_dry_cell_rain_update_matches_brute_force(spark, data_root):
    from helpers import duck_rows
    from raincanopy.plans import rain
    from raincanopy.plans.oracles import reference_sql

    path = f"{data_root}/sf0.01"
    series = {
        g: (days, total)
        for g, days, total in duck_rows(path, reference_sql()["cell_rain_series"], ["rain_readings"])
    }
    covered, near = _relations(path)
    zero = (tuple([0] * 720), 0)
    con = duckdb.connect()
    stored = con.execute(f"SELECT id, radolan_sum, radolan_days FROM '{path}/street_trees.parquet'").fetchall()
    expected = {}
    for tid, old_sum, old_days in stored:
        if tid in covered:
            days, total = series.get(covered[tid][0], zero)
            expected[tid] = (total, tuple(days))
        elif tid in near and old_sum is None:
            days, total = series.get(near[tid][0], zero)
            expected[tid] = (total, tuple(days))
        else:
            expected[tid] = (old_sum, None if old_days is None else tuple(old_days))
    got = {
        r.id: (r.radolan_sum, None if r.radolan_days is None else tuple(r.radolan_days))
        for r in rain.dry_cell_rain_update(spark, path).collect()
    }
    assert got == expected
