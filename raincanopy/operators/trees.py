"""Street trees: age, water sums, adoption, spatial matching to radar cells.

Fact tables (waterings, adoptions) are always aggregated per tree before they
meet the tree table, so a tree with a tenth of all waterings becomes one row
after map-side partial aggregation and never skews the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincanopy.config import NEARBY_TOLERANCE_DEG, RAIN_DAYS, WATERING_DAYS
from raincanopy.functions import geometry as geo
from raincanopy.functions.timecols import date_lit, ntz
from raincanopy.operators.grid import grid_extent, parse_cells
from raincanopy.operators.spatial import point_candidates, with_bbox

# Side of the square buckets of the tree-to-cell join, in degrees; a radar
# cell (about 0.015 x 0.009 degrees) overlaps at most 2 x 2 buckets.
CELL_BUCKET_DEG = 0.02


# Trees that take their cell's series in one task; more crowded cells are split.
TREES_PER_PART = 20_000


def district_key(col: str | Column) -> Column:
    """District (or species) key: surrounding white space removed, lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def tree_age(trees: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Age in years; NULL when the planting year is NULL or 0."""
    return trees.select("id", age_column(as_of).alias("age"))


def age_column(as_of: dt.datetime) -> Column:
    return (F.lit(as_of.year) - F.nullif(F.col("pflanzjahr"), F.lit(0))).cast("int")


def window_waterings(waterings: DataFrame, as_of: dt.datetime, days: int = WATERING_DAYS) -> DataFrame:
    """Waterings of the last ``days`` complete days: midnight ``days`` ago up to today."""
    today = as_of.date()
    start = dt.datetime.combine(today - dt.timedelta(days=days), dt.time())
    end = dt.datetime.combine(today, dt.time())
    return waterings.where((F.col("timestamp") >= ntz(start)) & (F.col("timestamp") < ntz(end)))


def watering_totals(waterings: DataFrame, as_of: dt.datetime, days: int = WATERING_DAYS) -> DataFrame:
    """Per tree id: sum of non-NULL amounts and number of rows in the window."""
    return (
        window_waterings(waterings, as_of, days)
        .groupBy("tree_id")
        .agg(F.sum("amount").alias("_wsum"), F.count("*").alias("_wn"))
    )


def watering_sums(trees: DataFrame, waterings: DataFrame, as_of: dt.datetime, days: int = WATERING_DAYS) -> DataFrame:
    """True litres per tree in the window (0 when none) and the row count."""
    totals = watering_totals(waterings, as_of, days)
    return trees.select("id").join(totals, F.col("id") == F.col("tree_id"), "left").select(
        "id",
        F.coalesce("_wsum", F.lit(0.0)).alias("watering_sum"),
        F.coalesce("_wn", F.lit(0)).cast("bigint").alias("n_waterings"),
    )


def adoption_counts(adoptions: DataFrame) -> DataFrame:
    """Per tree id: adoption rows (NULL users and repeats included) and named users."""
    return adoptions.groupBy("tree_id").agg(
        F.count("*").alias("_an"), F.count("uuid").alias("_au")
    )


def adoption_flags(trees: DataFrame, adoptions: DataFrame) -> DataFrame:
    """Adoption row count and whether some row names a user, per tree."""
    counts = adoption_counts(adoptions)
    return trees.select("id").join(counts, F.col("id") == F.col("tree_id"), "left").select(
        "id",
        F.coalesce("_an", F.lit(0)).cast("bigint").alias("n_rows"),
        (F.coalesce("_au", F.lit(0)) > 0).alias("is_adopted_by_users"),
    )


def trees_in_extent(trees: DataFrame, extent: DataFrame) -> DataFrame:
    """Trees strictly inside the one-row box ``extent``; edges are out.

    The box is a scalar subquery, evaluated once and applied as a filter.
    """
    box = extent.select(F.struct("xmin", "ymin", "xmax", "ymax")).scalar()
    return trees.where(
        (F.col("lng") > box["xmin"]) & (F.col("lng") < box["xmax"])
        & (F.col("lat") > box["ymin"]) & (F.col("lat") < box["ymax"])
    )


def cell_quads(cells: DataFrame) -> DataFrame:
    """Cells as ``cell_id``, the four corners as plain columns, and the box."""
    parsed = parse_cells(cells)
    return parsed.select(
        F.col("id").alias("cell_id"), *geo.quad_columns(F.col("geom")[0][0]), "xmin", "ymin", "xmax", "ymax"
    )


def tree_cell_candidates(
    trees: DataFrame, cells: DataFrame, tolerance: float = NEARBY_TOLERANCE_DEG
) -> DataFrame:
    """Tree and cell pairs within ``tolerance`` degrees, with exact relation.

    Returns ``tree_id, cell_id, covered, distance`` and any further columns of
    ``trees``, which should be few and narrow; ``covered`` is inside or
    on the boundary, ``distance`` is 0 for covered pairs.  Candidates come
    from a bucket equi-join on padded cell boxes; the exact tests are plain
    arithmetic on the cell corners.
    """
    kept = [c for c in trees.columns if c not in ("id", "lng", "lat")]
    pts = trees.select(F.col("id").alias("tree_id"), F.col("lng").alias("_px"), F.col("lat").alias("_py"), *kept)
    pairs = point_candidates(pts, cell_quads(cells), "_px", "_py", CELL_BUCKET_DEG, tolerance)
    rel = pairs.select("tree_id", "cell_id", geo.quad_covers("_px", "_py").alias("covered"), *kept, *[
        c for c in pairs.columns if c.startswith("q") or c in ("_px", "_py")
    ])
    return rel.select(
        "tree_id",
        "cell_id",
        "covered",
        *kept,
        F.when(F.col("covered"), F.lit(0.0)).otherwise(geo.quad_boundary_distance("_px", "_py")).alias("distance"),
    ).where(F.col("distance") <= tolerance)


def trees_covered_by_cells(trees: DataFrame, cells: DataFrame) -> DataFrame:
    """Per covered tree: the highest covering cell id and the number of covering cells."""
    cand = tree_cell_candidates(trees.select("id", "lng", "lat"), cells, 0.0).where("covered")
    return cand.groupBy("tree_id").agg(F.max("cell_id").alias("cell_id"), F.count("*").cast("int").alias("n_cells"))


def trees_near_cells(trees: DataFrame, cells: DataFrame, tolerance: float = NEARBY_TOLERANCE_DEG) -> DataFrame:
    """Trees no cell covers: lowest-id cell within ``tolerance`` and its distance."""
    cand = tree_cell_candidates(trees.select("id", "lng", "lat"), cells, tolerance)
    per_tree = cand.groupBy("tree_id").agg(
        F.max(F.col("covered").cast("int")).alias("_cov"),
        F.min_by(F.struct("cell_id", "distance"), "cell_id").alias("_near"),
    )
    return per_tree.where(F.col("_cov") == 0).select("tree_id", "_near.cell_id", "_near.distance")


def assign_cells(
    trees: DataFrame,
    cells: DataFrame,
    tolerance: float = NEARBY_TOLERANCE_DEG,
    refresh_nearby: bool = False,
) -> DataFrame:
    """Resolve each tree to the cell whose rain it takes.

    Pass 1: the highest id among cells covering the point.  Pass 2, for trees
    unmatched in pass 1 whose stored total is NULL (or all unmatched trees with
    ``refresh_nearby``): the lowest id within ``tolerance``.  Returns
    ``tree_id, cell_id, source`` with source ``covered`` or ``nearby``.
    """
    narrow = trees.select("id", "lng", "lat", F.col("radolan_sum").isNull().alias("_open"))
    cand = tree_cell_candidates(narrow, cells, tolerance)
    per_tree = cand.groupBy("tree_id").agg(
        F.max(F.when(F.col("covered"), F.col("cell_id"))).alias("_cov"),
        F.min("cell_id").alias("_near"),
        F.first("_open").alias("_open"),
    )
    eligible = F.lit(True) if refresh_nearby else F.col("_open")
    return per_tree.select(
        "tree_id",
        F.coalesce(F.col("_cov"), F.when(eligible, F.col("_near"))).alias("cell_id"),
        F.when(F.col("_cov").isNotNull(), F.lit("covered")).when(eligible, F.lit("nearby")).alias("source"),
    ).where(F.col("cell_id").isNotNull())


def _crowded_cells(assigned: DataFrame) -> DataFrame:
    """Cells with more trees than one part takes, as ``cell_id, _parts``, to be broadcast.

    At most one row for each cell of the lattice (810,000 pairs of numbers).
    """
    return F.broadcast(
        assigned.groupBy("cell_id").agg(F.ceil(F.count("*") / TREES_PER_PART).alias("_parts")).where("_parts > 1")
    )


def update_tree_rain(
    trees: DataFrame,
    cells: DataFrame,
    series: DataFrame,
    tolerance: float = NEARBY_TOLERANCE_DEG,
    refresh_nearby: bool = False,
    include_dry_cells: bool = False,
    days: int = RAIN_DAYS,
) -> DataFrame:
    """Next tree table: matched trees take their cell's series and total.

    Only cells with a series take part, so a tree whose cell had no wet hour
    in the window keeps its stored values; ``include_dry_cells=True`` gives
    every cell a series (``24 * days`` zeros when dry) so such trees drop to 0.
    Other trees keep their stored values.  All other columns are unchanged; a
    ``_source`` column tells which rule set the rain (``covered``, ``nearby``
    or ``kept``).

    Tree and cell are resolved on narrow rows first; the long arrays are
    attached last, by cell and part.  A cell has one part for every
    ``TREES_PER_PART`` of its trees, so a crowded cell spreads over as many
    tasks as its trees need.
    """
    if include_dry_cells:
        zeros = F.array_repeat(F.lit(0), 24 * days)
        series = cells.select(F.col("id").alias("geom_id")).join(series, "geom_id", "left").select(
            "geom_id",
            F.coalesce("radolan_days", zeros).alias("radolan_days"),
            F.coalesce("radolan_sum", F.lit(0).cast("bigint")).alias("radolan_sum"),
        )
        live = cells
    else:
        live = cells.join(series.select(F.col("geom_id").alias("id")), "id", "left_semi")
    assigned = assign_cells(trees, live, tolerance, refresh_nearby)
    crowded = _crowded_cells(assigned)
    placed = trees.join(assigned, F.col("id") == F.col("tree_id"), "left").join(crowded, "cell_id", "left")
    # Trees without a cell find no series; a hash of their ids keeps them from meeting in one task.
    parts = F.when(F.col("cell_id").isNull(), 1 << 30).otherwise(F.coalesce("_parts", F.lit(1)))
    kept_days = F.when(F.col("source").isNull(), F.col("radolan_days"))
    placed = placed.withColumn("_part", F.pmod(F.xxhash64("id"), parts)).withColumn("radolan_days", kept_days)
    rain = series.join(crowded, F.col("geom_id") == F.col("cell_id"), "left").select(
        F.col("geom_id").alias("_cell"),
        F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)).alias("_cell_part"),
        F.col("radolan_sum").alias("_new_sum"),
        F.col("radolan_days").alias("_new_days"),
    )
    out = placed.join(rain, (F.col("cell_id") == F.col("_cell")) & (F.col("_part") == F.col("_cell_part")), "left")
    new = {
        "radolan_sum": F.coalesce(F.col("_new_sum"), F.when(F.col("source").isNull(), F.col("radolan_sum"))),
        "radolan_days": F.coalesce("_new_days", "radolan_days"),
    }
    return out.select(*(new.get(c, F.col(c)).alias(c) for c in trees.columns), F.coalesce(F.col("source"), F.lit("kept")).alias("_source"))


def tree_water_layer(
    trees: DataFrame,
    cells: DataFrame,
    waterings: DataFrame,
    adoptions: DataFrame,
    as_of: dt.datetime,
    days: int = WATERING_DAYS,
    adoption_fanout: bool = True,
) -> DataFrame:
    """The per-tree map layer.

    Trees strictly inside the grid's extent.  ``watering_sum`` is the window
    sum times the number of adoption rows (at least 1), as the stored layer
    has always counted it; ``adoption_fanout=False`` gives true litres.
    Both fact tables are aggregated per tree first, so the two joins meet
    hash-partitioned inputs on the same key.
    """
    inside = trees_in_extent(
        trees.select("id", "lng", "lat", "pflanzjahr", "bezirk", "radolan_sum"), grid_extent(cells)
    )
    w = watering_totals(waterings, as_of, days)
    a = adoption_counts(adoptions).withColumnRenamed("tree_id", "_atree")
    joined = inside.join(w, F.col("id") == F.col("tree_id"), "left").join(a, F.col("id") == F.col("_atree"), "left")
    rain = F.coalesce(F.col("radolan_sum"), F.lit(0)).cast("double")
    water = F.coalesce(F.col("_wsum"), F.lit(0.0))
    if adoption_fanout:
        water = water * F.greatest(F.lit(1), F.coalesce(F.col("_an"), F.lit(0)))
    return joined.select(
        "id",
        "lat",
        "lng",
        rain.alias("radolan_sum"),
        age_column(as_of).alias("age"),
        water.cast("double").alias("watering_sum"),
        (rain / 10.0 + water).cast("double").alias("total_water_sum_liters"),
        (F.coalesce(F.col("_au"), F.lit(0)) > 0).alias("is_adopted_by_users"),
        F.col("bezirk").alias("district"),
    )


def total_water(trees: DataFrame, waterings: DataFrame, as_of: dt.datetime, days: int = WATERING_DAYS) -> DataFrame:
    """Stored rain plus true watering litres per tree, without adoption fan-out."""
    sums = watering_sums(trees, waterings, as_of, days)
    rain = trees.select("id", (F.coalesce(F.col("radolan_sum"), F.lit(0)) / 10.0).alias("rain_liters"))
    return rain.join(sums, "id", "inner").select(
        "id", "rain_liters", "watering_sum", (F.col("rain_liters") + F.col("watering_sum")).alias("total_liters")
    )


def district_tree_summary(trees: DataFrame) -> DataFrame:
    """Per district key: trees, distinct species and the most frequent species.

    Ties in frequency go to the smallest species string.  Two aggregations over
    (district, species) and district; no per-district collect.
    """
    keyed = trees.select(district_key("bezirk").alias("district"), district_key("species").alias("sp"))
    per_species = keyed.groupBy("district", "sp").agg(F.count("*").alias("n"))
    rank = F.when(F.col("sp").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("sp").alias("s")))
    return per_species.groupBy("district").agg(
        F.sum("n").cast("bigint").alias("n_trees"),
        F.count("sp").cast("bigint").alias("n_species"),
        F.min_by(F.col("sp"), rank).alias("top_species"),
    )


def tree_species_summary(trees: DataFrame) -> DataFrame:
    """The register's species by frequency, with the totals of all trees and species.

    ``rank`` 1 is the most frequent species; ties go to the smaller name.  Only
    one row per species is ranked.
    """
    counts = trees.groupBy(district_key("species").alias("species")).agg(F.count("*").alias("n_trees"))
    totals = counts.agg(F.struct(F.sum("n_trees").alias("trees"), F.count("species").alias("species"))).scalar()
    order = Window.orderBy(F.desc("n_trees"), F.asc("species"))
    return counts.where(F.col("species").isNotNull()).select(
        "species", "n_trees", F.row_number().over(order).alias("rank"),
        totals["trees"].alias("total_trees"), totals["species"].alias("total_species"),
    )


def tree_daily_water(
    trees: DataFrame, cells: DataFrame, daily_rain: DataFrame, waterings: DataFrame, as_of: dt.datetime, days: int = WATERING_DAYS
) -> DataFrame:
    """Litres from rain and from people per tree and day of the last complete days.

    ``daily_rain`` carries ``geom_id, day, rain``, one row per cell and day.  A
    tree takes the rain of the cell covering it (highest id), else of the nearest
    by rule (lowest id).  Days without either kind of water have no row.

    Trees meet their waterings and their cell's rain as one row each, with at
    most ``days`` entries; the days become rows last, so none of them is
    shuffled or grouped.  The trees of a crowded cell meet its rain in parts, as
    in :func:`update_tree_rain`.
    """
    first = as_of.date() - dt.timedelta(days=days)
    recent = daily_rain.where((F.col("day") >= date_lit(first)) & (F.col("day") < date_lit(as_of.date())) & (F.col("rain") > 0))
    rained = recent.groupBy("geom_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "rain"))).alias("_rain"))
    poured = window_waterings(waterings, as_of, days).groupBy("tree_id", F.to_date("timestamp").alias("day")).agg(
        F.sum("amount").alias("liters"), F.count("*").alias("n")
    )
    watered = poured.groupBy("tree_id").agg(
        F.map_from_entries(F.collect_list(F.struct("day", F.struct("liters", "n")))).alias("_watered")
    ).join(trees.select(F.col("id").alias("tree_id")), "tree_id", "left_semi")
    assigned = assign_cells(trees, cells, refresh_nearby=True)
    crowded = _crowded_cells(assigned)
    # Trees without a cell find no rain; a hash of their ids keeps them from meeting in one task.
    parts = F.when(F.col("cell_id").isNull(), 1 << 30).otherwise(F.coalesce("_parts", F.lit(1)))
    placed = assigned.join(watered, "tree_id", "full_outer").join(crowded, "cell_id", "left").select(
        "tree_id", "_watered", F.col("cell_id").alias("geom_id"), F.pmod(F.xxhash64("tree_id"), parts).alias("_part")
    )
    rained = rained.join(crowded, F.col("geom_id") == F.col("cell_id"), "left").select(
        "geom_id", "_rain", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)).alias("_part")
    )
    days_of = [F.coalesce(F.map_keys(c), F.array().cast("array<date>")) for c in ("_rain", "_watered")]
    calendar = placed.join(rained, ["geom_id", "_part"], "left").select(
        F.col("tree_id").alias("id"), "_rain", "_watered", F.explode(F.array_union(*days_of)).alias("day")
    )
    water = F.try_element_at("_watered", F.col("day"))
    return calendar.select(
        "id", "day",
        F.coalesce(F.try_element_at("_rain", F.col("day")) / 10.0, F.lit(0.0)).alias("rain_liters"),
        F.coalesce(water["liters"], F.lit(0.0)).alias("watering_liters"),
        F.coalesce(water["n"], F.lit(0)).cast("long").alias("n_waterings"),
    )


def tree_register_quality(trees: DataFrame, cells: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Counts of trees failing each data-quality check; checks overlap."""
    box = grid_extent(cells).select(F.struct("xmin", "ymin", "xmax", "ymax")).scalar()
    t = trees
    inside = (
        (F.col("lng") > box["xmin"]) & (F.col("lng") < box["xmax"])
        & (F.col("lat") > box["ymin"]) & (F.col("lat") < box["ymax"])
    )
    days_sum = F.aggregate("radolan_days", F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x, F.lit(0)))
    checks = {
        "null_position": F.col("lng").isNull() | F.col("lat").isNull(),
        "outside_extent": ~F.coalesce(inside, F.lit(False)),
        "unknown_age": F.col("pflanzjahr").isNull() | (F.col("pflanzjahr") == 0),
        "future_planting": F.col("pflanzjahr") > as_of.year,
        "null_district": F.col("bezirk").isNull(),
        "untidy_district": F.col("bezirk") != F.regexp_replace("bezirk", r"^\s+|\s+$", ""),
        "null_species": F.col("species").isNull(),
        "sum_mismatch": F.col("radolan_days").isNotNull()
        & (F.col("radolan_sum").isNull() | (days_sum != F.col("radolan_sum"))),
    }
    counts = t.agg(*[F.count(F.when(c, 1)).alias(k) for k, c in checks.items()])
    stack = ", ".join(f"'{k}', `{k}`" for k in checks)
    return counts.select(F.expr(f"stack({len(checks)}, {stack}) AS (check, n_trees)"))


def trees_per_cell(trees: DataFrame, cells: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Trees, young trees (age 0..15) and unknown ages per covering cell."""
    covered = trees_covered_by_cells(trees, cells)
    ages = trees.select(F.col("id").alias("tree_id"), age_column(as_of).alias("age"))
    joined = covered.join(ages, "tree_id", "inner")
    return joined.groupBy("cell_id").agg(
        F.count("*").alias("n_trees"),
        F.count(F.when(F.col("age").between(0, 15), 1)).alias("n_young"),
        F.count(F.when(F.col("age").isNull(), 1)).alias("n_unknown_age"),
    )


def find_districts(trees: DataFrame, districts: DataFrame, bucket_deg: float) -> DataFrame:
    """Each tree's district by its position: ``id, district, n_districts, status``.

    ``districts`` carries ``id, name, geom``.  Of several districts that contain a
    tree, one with the registered name goes first, then the lowest id.
    ``status`` is ``no_position``, ``outside`` (no district), ``missing`` (none
    registered), ``agrees`` or ``differs``.
    """
    polys = with_bbox(districts.select(F.col("id").alias("_district"), "name", "geom"))
    points = trees.select("id", "lng", "lat", "bezirk")
    inside = point_candidates(points, polys, "lng", "lat", bucket_deg).where(geo.strictly_contains("geom", "lng", "lat", "td"))
    same = district_key("name").eqNullSafe(district_key("bezirk"))
    found = inside.select("id", "name", "_district", same.alias("_same")).groupBy("id").agg(
        F.count("*").alias("_n"), F.max("_same").alias("_agrees"), F.min_by("name", F.struct(~F.col("_same"), "_district")).alias("district")
    )
    status = (
        F.when(F.col("lng").isNull() | F.col("lat").isNull(), "no_position")
        .when(F.col("_n").isNull(), "outside")
        .when(F.coalesce(district_key("bezirk"), F.lit("")) == "", "missing")
        .when(F.col("_agrees"), "agrees")
        .otherwise("differs")
    )
    return points.join(found, "id", "left").select(
        "id", "district", F.coalesce("_n", F.lit(0)).cast("long").alias("n_districts"), status.alias("status")
    )
