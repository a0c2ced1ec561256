"""Planar polygon predicates as Spark SQL higher-order expressions.

Geometries are ``array<array<array<array<double>>>>``: parts, rings, vertices,
and ``[x, y]``.  Rings are closed and the first ring of a part is its shell.
All predicates stay inside the JVM; no geometry library is needed.  Each
builder returns SQL text so predicates can nest, and takes the names of the
point coordinates as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GEOM_TYPE = "array<array<array<array<double>>>>"
RING_TYPE = "array<array<array<double>>>"


def parse_geojson(text: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon text to the nested-array geometry.

    A Polygon becomes a single part; other geometry types give NULL.
    """
    kind = F.get_json_object(text, "$.type")
    coords = F.get_json_object(text, "$.coordinates")
    return (
        F.when(kind == "Polygon", F.array(F.from_json(coords, RING_TYPE)))
        .when(kind == "MultiPolygon", F.from_json(coords, GEOM_TYPE))
    )


def vertices(geom: Column) -> Column:
    """All vertices of all rings of all parts, closing vertices included."""
    return F.flatten(F.flatten(geom))


def bbox_columns(geom: Column) -> dict[str, Column]:
    """``xmin, ymin, xmax, ymax`` over every vertex."""
    vs = vertices(geom)
    xs = F.transform(vs, lambda v: v[0])
    ys = F.transform(vs, lambda v: v[1])
    return {
        "xmin": F.array_min(xs),
        "ymin": F.array_min(ys),
        "xmax": F.array_max(xs),
        "ymax": F.array_max(ys),
    }


def _edges(ring: str) -> str:
    return f"IF(size({ring}) < 2, array(), sequence(1, size({ring}) - 1))"


def _crossing(ring: str, i: str, px: str, py: str) -> str:
    ax, ay = f"{ring}[{i} - 1][0]", f"{ring}[{i} - 1][1]"
    bx, by = f"{ring}[{i}][0]", f"{ring}[{i}][1]"
    return (
        f"IF(({ay} > {py}) != ({by} > {py}), "
        f"IF({px} < ({bx} - {ax}) * ({py} - {ay}) / ({by} - {ay}) + {ax}, 1, 0), 0)"
    )


def inside_sql(geom: str, px: str, py: str, tag: str = "") -> str:
    """Even-odd interior test per part; true when any part has the point inside.

    Points exactly on a ring may come out either way; combine with
    :func:`on_boundary_sql` for covered-by or strict tests.
    """
    p, r, i, a, b = (f"{n}_{tag}" for n in ("p", "r", "i", "a", "b"))
    ring_count = (
        f"aggregate({_edges(r)}, 0, ({a}, {i}) -> {a} + {_crossing(r, i, px, py)})"
    )
    return f"exists({geom}, {p} -> aggregate({p}, 0, ({b}, {r}) -> {b} + {ring_count}) % 2 = 1)"


def on_boundary_sql(geom: str, px: str, py: str, tag: str = "") -> str:
    """True when the point lies exactly on some ring segment."""
    p, r, i = (f"{n}_{tag}" for n in ("pb", "rb", "ib"))
    ax, ay = f"{r}[{i} - 1][0]", f"{r}[{i} - 1][1]"
    bx, by = f"{r}[{i}][0]", f"{r}[{i}][1]"
    on_seg = (
        f"(({bx} - {ax}) * ({py} - {ay}) - ({by} - {ay}) * ({px} - {ax}) = 0"
        f" AND {px} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx})"
        f" AND {py} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))"
    )
    return f"exists({geom}, {p} -> exists({p}, {r} -> exists({_edges(r)}, {i} -> {on_seg})))"


def boundary_distance_sql(geom: str, px: str, py: str, tag: str = "") -> str:
    """Planar distance from the point to the nearest ring segment."""
    p, r, i = (f"{n}_{tag}" for n in ("pd", "rd", "id"))
    ax, ay = f"{r}[{i} - 1][0]", f"{r}[{i} - 1][1]"
    bx, by = f"{r}[{i}][0]", f"{r}[{i}][1]"
    dx, dy = f"({bx} - {ax})", f"({by} - {ay})"
    length2 = f"({dx} * {dx} + {dy} * {dy})"
    t = (
        f"IF({length2} = 0, 0D, greatest(0D, least(1D, "
        f"(({px} - {ax}) * {dx} + ({py} - {ay}) * {dy}) / {length2})))"
    )
    dist = f"hypot({px} - ({ax} + {t} * {dx}), {py} - ({ay} + {t} * {dy}))"
    segs = f"transform({p}, {r} -> transform({_edges(r)}, {i} -> {dist}))"
    return f"array_min(flatten(flatten(transform({geom}, {p} -> {segs}))))"


def covers(geom: str, px: str, py: str, tag: str = "c") -> Column:
    """Point inside or on the boundary (covered-by)."""
    return F.expr(f"({on_boundary_sql(geom, px, py, tag)}) OR ({inside_sql(geom, px, py, tag)})")


def strictly_contains(geom: str, px: str, py: str, tag: str = "s") -> Column:
    """Point in the interior: inside and not on any ring."""
    return F.expr(f"(NOT {on_boundary_sql(geom, px, py, tag)}) AND ({inside_sql(geom, px, py, tag)})")


def distance(geom: str, px: str, py: str, tag: str = "d") -> Column:
    """Distance from the point to the polygon: 0 inside or on it."""
    inside = f"({on_boundary_sql(geom, px, py, tag)}) OR ({inside_sql(geom, px, py, tag)})"
    return F.expr(f"IF({inside}, 0D, {boundary_distance_sql(geom, px, py, tag)})")


def polygon_area_centroid(ring: Column) -> tuple[Column, Column]:
    """Area centroid of one closed ring by the shoelace sums.

    Coordinates are taken relative to the first vertex, which keeps the sums
    well conditioned for small polygons far from the origin.
    """
    x0 = ring[0][0]
    y0 = ring[0][1]
    steps = F.sequence(F.lit(1), F.size(ring) - 1)

    def term(i, kind):
        ax = ring[i - 1][0] - x0
        ay = ring[i - 1][1] - y0
        bx = ring[i][0] - x0
        by = ring[i][1] - y0
        cross = ax * by - bx * ay
        if kind == "a":
            return cross
        if kind == "x":
            return (ax + bx) * cross
        return (ay + by) * cross

    zero = F.lit(0.0)
    a2 = F.aggregate(steps, zero, lambda acc, i: acc + term(i, "a"))
    cx = F.aggregate(steps, zero, lambda acc, i: acc + term(i, "x"))
    cy = F.aggregate(steps, zero, lambda acc, i: acc + term(i, "y"))
    return x0 + cx / (F.lit(3.0) * a2), y0 + cy / (F.lit(3.0) * a2)


# Radar cells are quadrilaterals.  Their four corners are unpacked into plain
# double columns ``qx0..qx3, qy0..qy3`` so that the point tests below are
# straight arithmetic, compiled with the rest of the stage, instead of
# interpreted lambdas over nested arrays.  The formulas are the same as in
# the ring versions above, edge by edge; they are built as SQL text so the
# whole expression crosses into the JVM in one call.


def quad_columns(ring: Column) -> list[Column]:
    """The first four vertices of a closed ring as ``qx0, qy0, .., qx3, qy3``."""
    cols = []
    for i in range(4):
        cols.append(ring[i][0].alias(f"qx{i}"))
        cols.append(ring[i][1].alias(f"qy{i}"))
    return cols


def _quad_edges():
    for i in range(4):
        j = (i + 1) % 4
        yield f"qx{i}", f"qy{i}", f"qx{j}", f"qy{j}"


def quad_on_boundary_sql(px: str, py: str) -> str:
    """SQL: true when the point lies exactly on one of the four edges."""
    terms = [
        f"(({bx} - {ax}) * ({py} - {ay}) - ({by} - {ay}) * ({px} - {ax}) = 0"
        f" AND {px} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx})"
        f" AND {py} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))"
        for ax, ay, bx, by in _quad_edges()
    ]
    return "(" + " OR ".join(terms) + ")"


def quad_inside_sql(px: str, py: str) -> str:
    """SQL: even-odd crossing test over the four edges."""
    terms = [
        f"IF(({ay} > {py}) != ({by} > {py}) AND {px} < ({bx} - {ax}) * ({py} - {ay}) / ({by} - {ay}) + {ax}, 1, 0)"
        for ax, ay, bx, by in _quad_edges()
    ]
    return "((" + " + ".join(terms) + ") % 2 = 1)"


def quad_boundary_distance_sql(px: str, py: str) -> str:
    """SQL: planar distance from the point to the nearest of the four edges."""
    dists = []
    for ax, ay, bx, by in _quad_edges():
        dx, dy = f"({bx} - {ax})", f"({by} - {ay})"
        length2 = f"({dx} * {dx} + {dy} * {dy})"
        t = f"IF({length2} = 0, 0D, greatest(0D, least(1D, (({px} - {ax}) * {dx} + ({py} - {ay}) * {dy}) / {length2})))"
        dists.append(f"hypot({px} - ({ax} + {t} * {dx}), {py} - ({ay} + {t} * {dy}))")
    return "least(" + ", ".join(dists) + ")"


def quad_covers(px: str, py: str) -> Column:
    """Point inside the quadrilateral or on its boundary."""
    return F.expr(f"{quad_on_boundary_sql(px, py)} OR {quad_inside_sql(px, py)}")


def quad_boundary_distance(px: str, py: str) -> Column:
    """Planar distance from the point to the nearest of the four edges."""
    return F.expr(quad_boundary_distance_sql(px, py))


def geometry_wkt(geom: Column, decimals: int = 5) -> Column:
    """WKT text of a nested-array geometry, coordinates rounded to ``decimals``.

    One part gives a POLYGON, several a MULTIPOLYGON.
    """
    fmt = f"%.{decimals}f %.{decimals}f"

    def ring_text(ring):
        return F.concat(
            F.lit("("),
            F.array_join(F.transform(ring, lambda v: F.format_string(fmt, F.round(v[0], decimals), F.round(v[1], decimals))), ", "),
            F.lit(")"),
        )

    def part_text(part):
        return F.concat(F.lit("("), F.array_join(F.transform(part, ring_text), ", "), F.lit(")"))

    return F.when(F.size(geom) == 1, F.concat(F.lit("POLYGON "), part_text(geom[0]))).otherwise(
        F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(geom, part_text), ", "), F.lit(")"))
    )
