"""Tile jobs for the tree map layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raincanopy.operators import tiles as Ti
from raincanopy.plans.layer import build_layer
from raincanopy.session import new_run_dir, read_table, stage

# What a tile stores of each tree.
TILE_VALUES = ["id", "lng", "lat", "total_water_sum_liters", "is_adopted_by_users"]


def tree_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web-Mercator tile of every located tree at zooms 0 to 14."""
    trees = read_table(spark, data_dir, "street_trees").select("id", "lng", "lat")
    return Ti.assign_tiles(trees).select("id", "z", "x", "y")


def choose_max_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest zoom at which tile pixels separate 95% of the distinct tree positions."""
    return Ti.choose_max_zoom(read_table(spark, data_dir, "street_trees"))


def thin_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree tiles capped at 2000 trees each by a repeatable md5 choice."""
    trees = read_table(spark, data_dir, "street_trees").select("id", "lng", "lat")
    return Ti.tile_pyramid(trees).select("z", "x", "y", "id")


def tree_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree layer placed in tiles at zooms 0 to 14, capped per tile, written by zoom."""
    layer = build_layer(spark, data_dir).select("id", "lng", "lat", "total_water_sum_liters", "is_adopted_by_users")
    thinned = Ti.tile_pyramid(layer)
    out = new_run_dir(spark, "tree_tile_pyramid")
    staged = stage(
        thinned.select("z", "x", "y", "id", "total_water_sum_liters", "is_adopted_by_users"), f"{out}/tiles", ["z"]
    )
    return staged.select(F.col("z").cast("int"), "x", "y", "id", "total_water_sum_liters", "is_adopted_by_users")


def tree_tiles_by_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer tiles within a size limit, thinned by the same fraction everywhere at a zoom, written by zoom.

    The limit is the session setting ``raincanopy.tileBytes``, else 500,000.
    """
    limit = int(spark.conf.get("raincanopy.tileBytes", None) or Ti.TILE_BYTES)
    texts = F.octet_length("id") + F.coalesce(F.octet_length("district"), F.lit(0))
    out = new_run_dir(spark, "tree_tiles_by_fraction")
    layer = stage(build_layer(spark, data_dir).select("id", "lng", "lat", (texts + Ti.TREE_BYTES).alias("size")), f"{out}/layer")
    staged = stage(Ti.tiles_by_fraction(layer, out, limit), f"{out}/tiles", ["z"])
    return staged.select(F.col("z").cast("int"), "x", "y", "id", "fraction")


def _values_differ() -> Column:
    """Whether the published values of a tree changed by more than rounding."""
    numbers = [F.abs(F.col(f"b.{name}") - F.col(f"a.{name}")) >= 0.001 for name in ("lng", "lat", "total_water_sum_liters")]
    return F.coalesce(reduce(Column.__or__, numbers), F.lit(True)) | (F.col("b.is_adopted_by_users") != F.col("a.is_adopted_by_users"))


def publish_tiles(layer: DataFrame, folder: str) -> None:
    """Build all tiles of a layer and store them as the first version in ``folder``."""
    tiles = stage(Ti.tile_pyramid(layer.select(*TILE_VALUES)), f"{folder}/first")
    Ti.write_tiles(tiles, folder, 0, tiles.select(*Ti.TILE).distinct())


def refresh_map_tiles(before: DataFrame, after: DataFrame, folder: str, version: int) -> DataFrame:
    """Bring the tiles stored in ``folder`` from the layer ``before`` to the layer ``after``.

    Only tiles in which a tree came, went, moved or changed its values are
    built again and written, as ``version``.  Returns the tiles that differ, with
    their trees now and the number of changed ones.
    """
    spark = before.sparkSession
    before, after, stored = before.select(*TILE_VALUES), after.select(*TILE_VALUES), Ti.stored_tiles(spark, folder)
    work = new_run_dir(spark, "refresh_map_tiles")
    rebuilt, marks = Ti.refresh_tiles(stored, before, after, _values_differ(), work)
    report = stage(Ti.changed_tiles(stored.join(marks, Ti.TILE, "left_semi"), rebuilt, _values_differ()), f"{work}/report")
    Ti.write_tiles(rebuilt, folder, version, marks)
    return report
