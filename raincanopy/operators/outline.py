"""The outline of a set of radar cells as closed rings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincanopy.operators.components import connected_components
from raincanopy.operators.connected import connected_cells
from raincanopy.operators.grid import parse_cells
from raincanopy.session import new_run_dir, stage

RING_SCHEMA = "first_cell bigint, is_hole boolean, n_edges bigint, ring array<array<double>>"


def border_edges(cells: DataFrame) -> DataFrame:
    """Cell edges with no neighbour beyond them, each running with its cell on the left.

    Neighbours share their corner points exactly, so an edge that two cells
    have cancels out.  Returns ``edge, cell, start, end``.
    """
    ring = F.col("geom")[0][0]
    corners = parse_cells(cells).select("id", F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))).alias("p"))
    twice_area = F.expr("aggregate(sequence(0, 3), 0D, (sum, i) -> sum + p[i].x * p[i + 1].y - p[i + 1].x * p[i].y)")
    turned = corners.select("id", F.when(twice_area < 0, F.reverse("p")).otherwise(F.col("p")).alias("p"))
    edges = turned.select("id", "p", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("i")).select(
        (F.col("id") * 4 + F.col("i")).alias("edge"), F.col("id").alias("cell"), F.expr("p[i]").alias("start"), F.expr("p[i + 1]").alias("end")
    )
    both_ways = [F.least("start", "end").alias("low"), F.greatest("start", "end").alias("high")]
    single = edges.groupBy(*both_ways).agg(F.count("*").alias("n"), F.first(F.struct("edge", "cell", "start", "end")).alias("e"))
    return single.where("n = 1").select("e.*")


def _ring(edges: pd.DataFrame) -> pd.DataFrame:
    """One ring from its edges and the edge after each."""
    steps = dict(zip(edges["edge"], zip(edges["following"], edges["x"], edges["y"])))
    first = min(steps, key=lambda edge: (*steps[edge][1:], edge))
    ring, edge = [], first
    while not ring or edge != first:
        edge, x, y = steps[edge]
        ring.append([x, y])
    ring.append(ring[0])
    twice_area = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))
    return pd.DataFrame({"first_cell": [edges["cell"].min()], "is_hole": [twice_area < 0], "n_edges": [len(edges)], "ring": [ring]})


def outline(cells: DataFrame) -> DataFrame:
    """The closed rings around a set of cells, and around the holes in it.

    Where two cells meet only at a corner, a ring goes on along the cell that
    it came along.  Outer rings run anticlockwise and holes clockwise, from
    their smallest point.  Each ring is put in order by itself; it has at most
    as many edges as the lattice.
    """
    edges = stage(border_edges(cells), f"{new_run_dir(cells.sparkSession, 'outline')}/edges")
    after = edges.select(F.col("start").alias("end"), F.col("edge").alias("next"), F.col("cell").alias("next_cell"))
    following = edges.join(after, "end").groupBy("edge").agg(
        F.min_by("next", F.struct(F.col("next_cell") != F.col("cell"), "next")).alias("following")
    )
    rings = connected_components(following, "edge", "following")
    placed = edges.join(following, "edge").join(rings, F.col("edge") == F.col("node"), "left").select(
        F.coalesce("root", "edge").alias("number"), "edge", "following", "cell", F.col("start.x").alias("x"), F.col("start.y").alias("y")
    )
    return placed.groupBy("number").applyInPandas(_ring, RING_SCHEMA)


def outline_multipolygon(cells: DataFrame, rings: DataFrame) -> DataFrame:
    """One row with all ``rings`` of ``cells`` as GeoJSON: every connected part with its holes is one polygon."""
    parts = connected_cells(cells.select(F.lit(0).cast("long").alias("slot"), F.col("id").alias("geom_id"), F.lit(1).alias("value")))
    placed = rings.join(parts, F.col("first_cell") == F.col("geom_id"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("is_hole", "first_cell", "ring"))), lambda x: x["ring"])
    polygons = placed.groupBy("root").agg(in_order.alias("polygon"))
    return polygons.agg(F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), F.collect_list("polygon").alias("coordinates"))).alias("geometry"))
