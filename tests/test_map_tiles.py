"""Tiles within a size limit, and tiles refreshed after changes, against plain counting and full builds."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from raincanopy.operators import tiles as Ti
from raincanopy.plans.tiles import publish_tiles, refresh_map_tiles
from raincanopy.session import new_run_dir

LAYER = "id string, lng double, lat double, total_water_sum_liters double, is_adopted_by_users boolean"


def _trees(pick, names):
    return {name: (13.4 + pick.gauss(0, 0.05), 52.5 + pick.gauss(0, 0.02), pick.random(), pick.random() < 0.5) for name in names}


def _content(tiles):
    found = defaultdict(dict)
    for row in tiles.collect():
        found[row.z, row.x, row.y][row.id] = (row.lng, row.lat, row.total_water_sum_liters, row.is_adopted_by_users)
    return found


def test_fraction_ends_where_a_tile_fills_up(spark, scratch):
    pick = random.Random(2)
    rows = [(f"é{n}", *place[:2], pick.randint(10, 90)) for n, place in enumerate(_trees(pick, range(900)).values())]
    trees = spark.createDataFrame(rows, "id string, lng double, lat double, size long")
    tile = {(row.z, row.id): (row.x, row.y) for row in Ti.assign_tiles(trees).collect()}
    order = sorted(rows, key=lambda row: (hashlib.md5(row[0].encode()).hexdigest(), row[0]))
    for limit in (5, 700, 10**6):
        expected = set()
        for z in range(15):
            held, kept = Counter(), []
            for name, _, _, size in order:
                held[tile[z, name]] += size
                if held[tile[z, name]] > limit:
                    break
                kept.append((z, *tile[z, name], name))
            expected |= {(*row, len(kept) / len(rows)) for row in kept}
        found = Ti.tiles_by_fraction(trees, f"{scratch}/{limit}", limit)
        assert {(row.z, row.x, row.y, row.id, row.fraction) for row in found.collect()} == expected


def test_refreshed_tiles_equal_a_full_build(spark, monkeypatch):
    monkeypatch.setattr(Ti.refresh_tiles, "__defaults__", (20, Ti.MAX_ZOOM))
    monkeypatch.setattr(Ti.tile_pyramid, "__defaults__", (20, Ti.MIN_ZOOM, Ti.MAX_ZOOM))
    pick, folder = random.Random(6), new_run_dir(spark, "map_tiles")
    layer = _trees(pick, map(str, range(300))) | {"alone": (7.0, 50.0, 1.0, True)}

    def frame():
        return spark.createDataFrame([(name, *values) for name, values in layer.items()], LAYER)

    before = frame()
    publish_tiles(before, folder)
    for version in (1, 2):
        old = _content(Ti.tile_pyramid(before))
        # Trees are felled, planted, moved and watered; the tree that stands alone leaves empty tiles.
        for name in ["alone"] * (version == 1) + pick.sample(sorted(layer.keys() - {"alone"}), 4):
            del layer[name]
        layer |= _trees(pick, [f"new{version}{n}" for n in range(3)] + pick.sample(sorted(layer), 3))
        after = frame()
        report = {(row.z, row.x, row.y): (row.n_trees, row.n_changed) for row in refresh_map_tiles(before, after, folder, version).collect()}
        new = _content(Ti.tile_pyramid(after))
        assert _content(Ti.stored_tiles(spark, folder)) == new
        changes = {key: sum(old[key].get(name) != new[key].get(name) for name in {*old[key], *new[key]}) for key in {*old, *new}}
        assert report == {key: (len(new[key]), n) for key, n in changes.items() if n}
        before = after
