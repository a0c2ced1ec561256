"""Rain regions against a breadth-first search, and ring geometry checks."""

from __future__ import annotations

from collections import deque

import numpy as np
from raincanopy.plans import rain


def _bfs_regions(grid):
    h, w = grid.shape
    seen = np.zeros((h, w), dtype=bool)
    out = []
    for r in range(h):
        for c in range(w):
            if seen[r, c] or grid[r, c] is None:
                continue
            value = grid[r, c]
            comp, queue = [], deque([(r, c)])
            seen[r, c] = True
            while queue:
                y, x = queue.popleft()
                comp.append((y, x))
                for dy, dx in ((1, 0), (-1, 0), (0, 1), (0, -1)):
                    ny, nx = y + dy, x + dx
                    if 0 <= ny < h and 0 <= nx < w and not seen[ny, nx] and grid[ny, nx] == value:
                        seen[ny, nx] = True
                        queue.append((ny, nx))
            if value > 0:
                out.append((value, comp))
    return out


def _holes(comp, h, w):
    inside = set(comp)
    outside_seen = set()
    holes = 0
    for r in range(h):
        for c in range(w):
            if (r, c) in inside or (r, c) in outside_seen:
                continue
            queue, touches = deque([(r, c)]), False
            outside_seen.add((r, c))
            while queue:
                y, x = queue.popleft()
                if y in (0, h - 1) or x in (0, w - 1):
                    touches = True
                for dy, dx in ((1, 0), (-1, 0), (0, 1), (0, -1)):
                    ny, nx = y + dy, x + dx
                    if 0 <= ny < h and 0 <= nx < w and (ny, nx) not in inside and (ny, nx) not in outside_seen:
                        outside_seen.add((ny, nx))
                        queue.append((ny, nx))
            holes += 0 if touches else 1
    return holes


def test_feature_readers_and_wkt(spark, scratch):
    import json

    from raincanopy.functions.geometry import geometry_wkt
    from raincanopy.sources.features import read_feature_collection, read_geojson_lines

    square = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]
    feats = [
        {"type": "Feature", "properties": {"name": "a"}, "geometry": {"type": "Polygon", "coordinates": square}},
        {"type": "Feature", "properties": {"name": "b"}, "geometry": {"type": "MultiPolygon", "coordinates": [square, square]}},
    ]
    with open(f"{scratch}/lines.geojson", "w") as handle:
        handle.write("\n".join(json.dumps(f) for f in feats))
    with open(f"{scratch}/all.geojson", "w") as handle:
        json.dump({"type": "FeatureCollection", "features": feats}, handle)
    for df in (read_geojson_lines(spark, f"{scratch}/lines.geojson"), read_feature_collection(spark, f"{scratch}/all.geojson")):
        rows = df.select("properties", geometry_wkt(df["geom"]).alias("wkt"), "xmax").orderBy("properties").collect()
        assert [json.loads(r.properties)["name"] for r in rows] == ["a", "b"]
        assert rows[0].wkt == "POLYGON ((0.00000 0.00000, 1.00000 0.00000, 1.00000 1.00000, 0.00000 1.00000, 0.00000 0.00000))"
        assert rows[1].wkt.startswith("MULTIPOLYGON (((0.00000 0.00000")
        assert rows[0].xmax == 1.0
