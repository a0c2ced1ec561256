"""Web-Mercator map tiles for point layers.

Every point is placed in its tile at each zoom level, the maximum zoom can be
chosen from how well tile pixels separate the points, and overfull tiles are
thinned to a fixed number of points by a repeatable choice (md5 of the id),
so the result never depends on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raincanopy.session import stage

# Points kept per tile when thinning, and the zoom range of the layer.
MAX_FEATURES = 2000
MIN_ZOOM = 0
MAX_ZOOM = 14
# Zooms built together from one higher zoom: a tile's candidates are then at
# most the capped rows of 4 ** ZOOMS_AT_ONCE tiles.
ZOOMS_AT_ONCE = 5


def tile_x(lng: Column, scale: Column) -> Column:
    return F.floor((lng + F.lit(180.0)) / F.lit(360.0) * scale)


def tile_y(lat: Column, scale: Column) -> Column:
    merc = F.asinh(F.tan(F.radians(lat)))
    return F.floor((F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0) * scale)


def assign_tiles(points: DataFrame, min_zoom: int = MIN_ZOOM, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """One row per point and zoom with the tile ``x, y``; points need ``lng, lat``.

    Points with a NULL coordinate are left out.
    """
    located = points.where(F.col("lng").isNotNull() & F.col("lat").isNotNull())
    zoomed = located.withColumn("z", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))))
    scale = F.pow(F.lit(2.0), F.col("z"))
    return zoomed.withColumn("x", tile_x(F.col("lng"), scale).cast("int")).withColumn(
        "y", tile_y(F.col("lat"), scale).cast("int")
    )


def choose_max_zoom(points: DataFrame, share: float = 0.95, top_zoom: int = 22, tile_pixels: int = 256) -> DataFrame:
    """The lowest zoom whose tile pixels separate ``share`` of the distinct positions.

    A pixel at zoom ``z`` is the tile formula at ``2^z * tile_pixels``.  One
    row: ``max_zoom`` (``top_zoom`` when no zoom reaches the share) and the
    occupied pixels at it.  A pixel's parent is found by halving its indexes,
    so lower zooms are counted from the distinct pixels of a higher one.
    """
    positions = points.where(F.col("lng").isNotNull() & F.col("lat").isNotNull()).select("lng", "lat").distinct()
    total = positions.agg(F.count("*")).scalar()
    scale = F.lit(2.0**top_zoom * tile_pixels)
    pixels = positions.select(tile_x(F.col("lng"), scale).alias("px"), tile_y(F.col("lat"), scale).alias("py")).distinct()
    counts, zoom = None, top_zoom
    while zoom >= 0:
        lowest = max(0, zoom - ZOOMS_AT_ONCE + 1)
        up = F.lit(zoom) - F.col("z")
        parents = pixels.withColumn("z", F.explode(F.sequence(F.lit(lowest), F.lit(zoom)))).select(
            "z", F.floor(F.col("px") / F.pow(F.lit(2.0), up)).alias("px"), F.floor(F.col("py") / F.pow(F.lit(2.0), up)).alias("py")
        ).distinct()
        some = parents.groupBy("z").agg(F.count("*").alias("occupied"))
        counts = some if counts is None else counts.unionByName(some)
        pixels = pixels.select(*(F.floor(F.col(c) / 2.0 ** (zoom - lowest + 1)).alias(c) for c in ("px", "py"))).distinct()
        zoom = lowest - 1
    met = F.col("occupied") >= F.lit(share) * total
    best = counts.agg(F.min(F.when(met, F.struct("z", "occupied"))).alias("met"), F.max(F.struct("z", "occupied")).alias("top"))
    found = best.where("top is not null").select(F.coalesce("met", "top").alias("found"))
    return found.select(F.col("found.z").cast("int").alias("max_zoom"), F.col("found.occupied").cast("bigint").alias("occupied"))


def thin_tiles(tiles: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """Keep, per tile ``(z, x, y)``, the ``max_features`` rows with the smallest
    ``(md5(id), id)``.

    Two rounds keep a crowded tile from landing whole in one task: it is first
    capped within each input partition's share of it, then the survivors are
    capped together.  The number of shares grows with the data, and the kept
    rows are the same as those of a single ranking over the whole tile.
    """
    keyed = tiles.withColumn("_h", F.md5(F.col("id"))).withColumn("_share", F.spark_partition_id())
    survivors = _smallest(keyed, max_features, "z", "x", "y", "_share")
    return _smallest(survivors, max_features, "z", "x", "y").drop("_h", "_share")


def _smallest(keyed: DataFrame, count: int, *tile: str) -> DataFrame:
    order = Window.partitionBy(*tile).orderBy("_h", "id")
    return keyed.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= count).drop("_rank")


def tile_pyramid(
    points: DataFrame, max_features: int = MAX_FEATURES, min_zoom: int = MIN_ZOOM, max_zoom: int = MAX_ZOOM
) -> DataFrame:
    """Points placed in their tiles at all zooms and capped per tile as by :func:`thin_tiles`.

    The order within a tile is the same at every zoom, so a tile's rows are
    found among the survivors of the tiles inside it.  Only the top zoom ranks
    all points; the zooms below are built a few at a time from the survivors,
    whose number per tile is bounded.
    """
    level = thin_tiles(assign_tiles(points, max_zoom, max_zoom), max_features).withColumn("_h", F.md5(F.col("id")))
    pyramid, zoom = level, max_zoom
    while zoom > min_zoom:
        lowest = max(min_zoom, zoom - ZOOMS_AT_ONCE)
        up = F.pow(F.lit(2.0), F.lit(zoom) - F.col("z"))
        parents = (
            level.withColumn("z", F.explode(F.sequence(F.lit(lowest), F.lit(zoom - 1))))
            .withColumn("x", F.floor(F.col("x") / up).cast("int"))
            .withColumn("y", F.floor(F.col("y") / up).cast("int"))
        )
        below = _smallest(parents, max_features, "z", "x", "y")
        pyramid = pyramid.unionByName(below)
        level, zoom = below.where(F.col("z") == lowest), lowest
    return pyramid.drop("_h")


# Bytes that a tile may hold, and bytes of a tree beside its texts.
TILE_BYTES = 500_000
TREE_BYTES = 45
#: Leading hexadecimal digits of a tree's hash by which crowded tiles are searched first.
PREFIX = 3


def tiles_by_fraction(points: DataFrame, folder: str, limit: int = TILE_BYTES, min_zoom: int = MIN_ZOOM, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Thin all tiles of a zoom alike, so that none holds more than ``limit`` bytes.

    ``points`` carries ``id, lng, lat, size`` (bytes).  Trees are ordered by
    ``(md5(id), id)``; a zoom keeps the longest beginning of that order with which
    every tile fits.  Returns the kept trees of every tile with ``fraction``,
    the zoom's share of all trees.

    Only tiles over the limit can end a zoom's beginning.  Their sizes are
    summed by the start of the hash, which finds the part of the order where a
    tile fills up; the trees of that part alone are then ranked.
    """
    hashed = points.withColumn("_h", F.md5("id")).withColumn("_part", F.substring("_h", 1, PREFIX))
    placed = stage(assign_tiles(hashed, min_zoom, max_zoom), f"{folder}/placed")
    tile = ["z", "x", "y"]
    crowded = placed.groupBy(*tile).agg(F.sum("size").alias("_all")).where(F.col("_all") > limit).drop("_all")
    inside = placed.join(crowded, tile, "left_semi")
    parts = inside.groupBy(*tile, "_part").agg(F.sum("size").alias("_size"))
    so_far = F.sum("_size").over(Window.partitionBy(*tile).orderBy("_part"))
    filled = parts.withColumn("_upto", so_far)
    full = filled.where(F.col("_upto") > limit).groupBy("z").agg(F.min("_part").alias("_full"))
    # The first part in which some tile of the zoom fills up, with what each tile holds before it.
    before = filled.join(full, "z").where(F.col("_part") == F.col("_full")).select(*tile, "_part", (F.col("_upto") - F.col("_size")).alias("_before"))
    tail = inside.join(before, [*tile, "_part"])
    held = F.col("_before") + F.sum("size").over(Window.partitionBy(*tile).orderBy("_h", "id").rowsBetween(Window.unboundedPreceding, 0))
    ends = tail.withColumn("_held", held).where(F.col("_held") > limit).groupBy("z").agg(F.min(F.struct("_h", "id")).alias("_end"))
    kept = placed.join(F.broadcast(ends), "z", "left").where(F.col("_end").isNull() | (F.struct("_h", "id") < F.col("_end")))
    total = points.agg(F.count("*")).scalar()
    shares = kept.groupBy("z").agg((F.count("*") / total).alias("fraction"))
    return kept.select(*tile, "id").join(F.broadcast(shares), "z")


TILE = ["z", "x", "y"]


def write_tiles(tiles: DataFrame, folder: str, version: int, replaced: DataFrame) -> None:
    """Add a version of some tiles to the stored ones.

    ``replaced`` lists the tiles (``z, x, y``) that this version stands for; one
    without rows in ``tiles`` is gone.  It is written last, so a write that
    stops earlier changes nothing.  Versions count from 0.
    """
    tiles.write.mode("overwrite").parquet(f"{folder}/rows/version={version}")
    replaced.select(*TILE).write.mode("overwrite").parquet(f"{folder}/replaced/version={version}")


def stored_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of every stored tile in its newest version."""
    newest = spark.read.parquet(f"{folder}/replaced").groupBy(*TILE).agg(F.max("version").alias("version"))
    return spark.read.parquet(f"{folder}/rows").join(newest, [*TILE, "version"], "left_semi").drop("version")


def refresh_tiles(
    stored: DataFrame, before: DataFrame, after: DataFrame, differs: Column, folder: str, max_features: int = MAX_FEATURES, max_zoom: int = MAX_ZOOM
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the tiles that changed rows of a layer lie in.

    ``stored`` holds the tiles of :func:`tile_pyramid` over the layer ``before``;
    ``after`` is the layer now.  Both have the same columns, ``id, lng, lat``
    among them; ``differs`` compares the aliases ``b`` and ``a`` of one tree.
    Changed trees mark the tile that they were in and the one that they are in,
    and every tile above.  A marked tile is ranked again: at the top zoom from
    the layer's rows in it, below from the tiles inside it, stored or rebuilt.
    Returns the rebuilt tiles and the marked ones.
    """
    pairs = before.alias("b").join(after.alias("a"), "id", "full")
    changed = pairs.where(F.col("b.lng").isNull() | F.col("a.lng").isNull() | differs)
    places = F.explode(F.array(F.struct("b.lng", "b.lat"), F.struct("a.lng", "a.lat")))
    marks = assign_tiles(changed.select(places.alias("p")).select("p.*"), MIN_ZOOM, max_zoom).select(*TILE).distinct()
    marks = stage(marks, f"{folder}/marks")

    placed = assign_tiles(after, max_zoom, max_zoom)
    level = thin_tiles(placed.join(marks, TILE, "left_semi"), max_features)
    rebuilt, zoom = stage(level, f"{folder}/zoom-{max_zoom}"), max_zoom
    level = rebuilt
    while zoom > MIN_ZOOM:
        lowest = max(MIN_ZOOM, zoom - ZOOMS_AT_ONCE)
        whole = stored.where(F.col("z") == zoom).join(marks, TILE, "left_anti").unionByName(level.where(F.col("z") == zoom))
        up = F.pow(F.lit(2.0), F.lit(zoom) - F.col("z"))
        parents = (
            whole.withColumn("z", F.explode(F.sequence(F.lit(lowest), F.lit(zoom - 1))))
            .withColumn("x", F.floor(F.col("x") / up).cast("int"))
            .withColumn("y", F.floor(F.col("y") / up).cast("int"))
        )
        again = parents.join(marks, TILE, "left_semi").withColumn("_h", F.md5("id"))
        level = stage(_smallest(again, max_features, *TILE).drop("_h"), f"{folder}/zoom-{lowest}")
        rebuilt, zoom = rebuilt.unionByName(level), lowest
    return rebuilt, marks


def changed_tiles(before: DataFrame, after: DataFrame, differs: Column) -> DataFrame:
    """Tiles whose trees or values differ between two sets of tiles: ``z, x, y, n_trees`` (now) and ``n_changed``."""
    pairs = before.withColumn("_was", F.lit(1)).alias("b").join(after.withColumn("_is", F.lit(1)).alias("a"), [*TILE, "id"], "full")
    changed = F.col("_was").isNull() | F.col("_is").isNull() | differs
    counts = pairs.groupBy(*TILE).agg(F.count("_is").alias("n_trees"), F.count(F.when(changed, 1)).alias("n_changed"))
    return counts.where("n_changed > 0")
