"""Hourly text rasters: member names, headers and pixels, as Spark expressions.

A raster member is ``RW_YYYYMMDD-HHMM.asc``: six header lines (``ncols``,
``nrows``, ``xllcorner``, ``yllcorner``, ``cellsize``, ``NODATA_value``; key
case varies) and then rows of integers, north row first, in the polar
stereographic metres of the national radar lattice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincanopy.config import LATTICE_COLS, LATTICE_ORIGIN_X, LATTICE_ORIGIN_Y
from raincanopy.sources.archives import base_name

RASTER_NAME = r"^RW_([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})([0-9]{2})\.asc$"

HEADER_KEYS = ["ncols", "nrows", "xllcorner", "yllcorner", "cellsize", "nodata_value"]


def member_time(name: Column) -> Column:
    """Zoneless measurement time of a raster name, NULL when it does not parse.

    The name must be exactly ``RW_yyyyMMdd-HHmm.asc`` and form a real date
    and time (no 30 February, no hour 24).
    """
    year, month, day, hour, minute = (F.regexp_extract(name, RASTER_NAME, i).cast("int") for i in range(1, 6))
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(name.rlike(RASTER_NAME), ts)


def stamp_members(members: DataFrame) -> DataFrame:
    """Add ``name``, ``measured_at`` and ``valid`` to member rows."""
    name = base_name("member")
    return members.withColumn("name", name).withColumn("measured_at", member_time(F.col("name"))).withColumn(
        "valid", F.col("measured_at").isNotNull()
    )


def _header(key: str) -> Column:
    return F.regexp_extract(F.col("text"), rf"(?im)^\s*{key}\s+(\S+)\s*$", 1)


def raster_headers(members: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per valid raster member with its parsed header and data lines.

    ``members`` carries ``archive_id``, ``member`` and ``text``.  Returns
    ``archive_id, member, measured_at, ncols, nrows, xll, yll, cs, nodata,
    rows`` (the non-empty data lines, north first) and ``row0, col0``: the
    lattice row and column of the raster's north-west pixel.  Member columns
    named in ``keep`` stay.
    """
    stamped = stamp_members(members).where("valid")
    lines = F.split(F.col("text"), r"\r?\n")
    heads = stamped.select(
        "archive_id",
        "member",
        "measured_at",
        *keep,
        _header("ncols").cast("int").alias("ncols"),
        _header("nrows").cast("int").alias("nrows"),
        _header("xllcorner").cast("double").alias("xll"),
        _header("yllcorner").cast("double").alias("yll"),
        _header("cellsize").cast("double").alias("cs"),
        _header("nodata_value").cast("double").alias("nodata"),
        F.filter(F.slice(lines, 7, 1 << 30), lambda s: F.trim(s) != "").alias("rows"),
    )
    return heads.select(
        "*",
        (F.round((F.lit(LATTICE_ORIGIN_Y) - F.col("yll") - F.col("nrows") * F.col("cs")) / F.col("cs")))
        .cast("int")
        .alias("row0"),
        F.round((F.col("xll") - F.lit(LATTICE_ORIGIN_X)) / F.col("cs")).cast("int").alias("col0"),
    )


def raster_pixels(members: DataFrame, block: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per pixel of every valid raster member.

    ``members`` carries ``archive_id``, ``member`` and ``text``.  Returns
    ``archive_id, member, measured_at, grid_row, grid_col, x, y, value``;
    ``x, y`` is the pixel centre in stereographic metres and ``value`` is
    NULL for NODATA.  When ``block`` is a struct column with ``row_min,
    row_max, col_min, col_max``, raster rows and columns outside it are cut
    before exploding, so a clip to a small area never materialises the rest.
    Member columns named in ``keep`` stay.
    """
    based = raster_headers(members, keep)
    if block is not None:
        based = based.withColumn("_blk", block)
        first_i = F.greatest(F.lit(0), F.col("_blk.row_min") - F.col("row0"))
        last_i = F.least(F.size("rows") - 1, F.col("_blk.row_max") - F.col("row0"))
        based = based.withColumn("_i0", first_i).withColumn(
            "rows", F.slice("rows", first_i + 1, F.greatest(F.lit(0), last_i - first_i + 1))
        )
        first_j = F.greatest(F.lit(0), F.col("_blk.col_min") - F.col("col0"))
        last_j = F.col("_blk.col_max") - F.col("col0")
        based = based.withColumn("_j0", first_j).withColumn("_j1", last_j)
    else:
        based = based.withColumn("_i0", F.lit(0)).withColumn("_j0", F.lit(0)).withColumn("_j1", F.lit(1 << 30))
    by_row = based.select(
        "*", F.posexplode("rows").alias("_pi", "_line")
    ).withColumn("_i", F.col("_pi") + F.col("_i0"))
    tokens = F.split(F.trim(F.col("_line")), r"\s+")
    cut = F.slice(tokens, F.col("_j0") + 1, F.greatest(F.lit(0), F.col("_j1") - F.col("_j0") + 1))
    by_pixel = by_row.select("*", F.posexplode(cut).alias("_pj", "_tok")).withColumn(
        "_j", F.col("_pj") + F.col("_j0")
    )
    raw = F.col("_tok").try_cast("double")
    return by_pixel.select(
        "archive_id",
        "member",
        "measured_at",
        *keep,
        (F.col("row0") + F.col("_i")).cast("int").alias("grid_row"),
        (F.col("col0") + F.col("_j")).cast("int").alias("grid_col"),
        (F.col("xll") + (F.col("_j") + 0.5) * F.col("cs")).alias("x"),
        (F.col("yll") + (F.col("nrows") - F.col("_i") - 0.5) * F.col("cs")).alias("y"),
        F.when(raw != F.col("nodata"), raw.cast("int")).alias("value"),
    )


def pixel_cell_id(row: str = "grid_row", col: str = "grid_col") -> Column:
    """Lattice cell id of a pixel: ``grid_row * 900 + grid_col + 1``."""
    return F.col(row).cast("bigint") * LATTICE_COLS + F.col(col) + 1


def lattice_block(cells: DataFrame, margin: int = 0) -> Column:
    """Scalar subquery: the block of rows and columns spanned by the cells, ``margin`` wider on each side."""
    return cells.agg(
        F.struct(
            (F.min("grid_row") - margin).alias("row_min"),
            (F.max("grid_row") + margin).alias("row_max"),
            (F.min("grid_col") - margin).alias("col_min"),
            (F.max("grid_col") + margin).alias("col_max"),
        )
    ).scalar()


def clip_to_cells(pixels: DataFrame, cells: DataFrame) -> DataFrame:
    """Pixels lying on a stored cell, with that cell's id as ``geom_id``.

    An equi-join on the lattice indexes; the cell side is two int columns
    and a long per cell, and the optimizer broadcasts it while it is small.
    """
    keys = cells.select(F.col("id").alias("geom_id"), "grid_row", "grid_col")
    return pixels.join(keys, ["grid_row", "grid_col"], "inner")
