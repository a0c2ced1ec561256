"""The radar lattice: cell polygons, extent, centroids, area of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincanopy.config import (
    AREA_BUFFER_M,
    LATTICE_CELL_M,
    LATTICE_COLS,
    LATTICE_ORIGIN_X,
    LATTICE_ORIGIN_Y,
)
from raincanopy.functions import geometry as geo
from raincanopy.functions.projection import from_stereo, geom_to_mercator, to_mercator, to_stereo
from raincanopy.operators.spatial import point_candidates, with_bbox


def parse_cells(cells: DataFrame) -> DataFrame:
    """Cells with their GeoJSON polygon parsed to a nested-array ``geom`` and box."""
    parsed = cells.select("id", "grid_row", "grid_col", geo.parse_geojson(F.col("geometry")).alias("geom"))
    return with_bbox(parsed)


def grid_extent(cells: DataFrame) -> DataFrame:
    """One row: the bounding box over every vertex of every cell."""
    boxed = parse_cells(cells)
    return boxed.agg(
        F.min("xmin").alias("xmin"),
        F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"),
        F.max("ymax").alias("ymax"),
    )


def cell_centres(cells: DataFrame) -> DataFrame:
    """Centre of each cell as the mean of the four distinct corners (lon/lat)."""
    parsed = parse_cells(cells)
    ring = F.col("geom")[0][0]
    corners = F.slice(ring, 1, 4)
    cx = F.aggregate(corners, F.lit(0.0), lambda a, v: a + v[0]) / 4.0
    cy = F.aggregate(corners, F.lit(0.0), lambda a, v: a + v[1]) / 4.0
    return parsed.select("id", "grid_row", "grid_col", cx.alias("centroid_x"), cy.alias("centroid_y"))


def cell_centroids(cells: DataFrame) -> DataFrame:
    """Area centroid of each cell polygon, planar in degrees, rounded vertices."""
    parsed = parse_cells(cells)
    cx, cy = geo.polygon_area_centroid(F.col("geom")[0][0])
    return parsed.select("id", cx.alias("centroid_x"), cy.alias("centroid_y"))


def lattice_spec(cells: DataFrame) -> DataFrame:
    """The block of rows and columns spanned by the stored cells."""
    return cells.agg(
        F.min("grid_row").alias("row_min"),
        F.max("grid_row").alias("row_max"),
        F.min("grid_col").alias("col_min"),
        F.max("grid_col").alias("col_max"),
    )


def build_lattice_cells(spec: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Square lattice cells for a block of rows and columns.

    ``id = grid_row * 900 + grid_col + 1``.  Corners are exact stereographic
    kilometres, inverted to lon/lat and rounded to 5 decimals, listed NW, NE,
    SE, SW.  Rows are spread over partitions before columns are generated.
    """
    rows = spec.select(F.explode(F.sequence("row_min", "row_max")).alias("grid_row"), "col_min", "col_max")
    n = num_partitions or rows.sparkSession.sparkContext.defaultParallelism
    cells = rows.repartition(n, "grid_row").select(
        F.col("grid_row").cast("int").alias("grid_row"),
        F.explode(F.sequence("col_min", "col_max")).alias("grid_col"),
    ).withColumn("grid_col", F.col("grid_col").cast("int"))
    km = LATTICE_CELL_M
    x0 = F.lit(LATTICE_ORIGIN_X) + F.col("grid_col") * km
    y0 = F.lit(LATTICE_ORIGIN_Y) - F.col("grid_row") * km

    def corner(x, y):
        lon, lat = from_stereo(x, y)
        return F.array(F.round(lon, 5), F.round(lat, 5))

    nw = corner(x0, y0)
    ne = corner(x0 + km, y0)
    se = corner(x0 + km, y0 - km)
    sw = corner(x0, y0 - km)
    out = cells.select(
        (F.col("grid_row").cast("bigint") * LATTICE_COLS + F.col("grid_col") + 1).alias("id"),
        "grid_row",
        "grid_col",
        F.array(F.array(nw, ne, se, sw, nw)).alias("_ring"),
    )
    return out.select(
        "id",
        "grid_row",
        "grid_col",
        F.array("_ring").alias("geom"),
        F.col("_ring")[0][0][0].alias("nw_lon"),
        F.col("_ring")[0][0][1].alias("nw_lat"),
        F.col("_ring")[0][2][0].alias("se_lon"),
        F.col("_ring")[0][2][1].alias("se_lat"),
    )


def geom_to_geojson(geom: str = "geom") -> F.Column:
    """GeoJSON text of a nested-array geometry: Polygon for one part, else MultiPolygon."""
    return F.when(
        F.size(geom) == 1,
        F.to_json(F.struct(F.lit("Polygon").alias("type"), F.col(geom)[0].alias("coordinates"))),
    ).otherwise(F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), F.col(geom).alias("coordinates"))))


def area_mask(
    cells: DataFrame,
    districts: DataFrame,
    buffer_m: float = AREA_BUFFER_M,
    bucket_m: float = 4000.0,
) -> DataFrame:
    """Cells whose centre is inside, or within ``buffer_m`` of, any district.

    Compared in Web Mercator metres.  ``districts`` carries ``geom`` in lon/lat.
    Returns ``id, grid_row, grid_col, centroid_x, centroid_y, distance``
    (the smallest distance to any district, 0 when inside).
    """
    centres = cell_centres(cells)
    mx, my = to_mercator(F.col("centroid_x"), F.col("centroid_y"))
    points = centres.select("*", mx.alias("_mx"), my.alias("_my"))
    polys = with_bbox(districts.select(F.col("id").alias("_district"), geom_to_mercator(F.col("geom")).alias("_mgeom")), "_mgeom")
    # Cell centres lie on a lattice, so a bucket holds a bounded number of them: no salt.
    pairs = point_candidates(points, polys, "_mx", "_my", bucket_m, buffer_m, spread=1)
    dist = pairs.select(
        "id", "grid_row", "grid_col", "centroid_x", "centroid_y",
        geo.distance("_mgeom", "_mx", "_my", "am").alias("distance"),
    ).where(F.col("distance") <= buffer_m)
    return dist.groupBy("id", "grid_row", "grid_col", "centroid_x", "centroid_y").agg(
        F.min("distance").alias("distance")
    )


def reproject_points(df: DataFrame, lon: str = "lng", lat: str = "lat") -> DataFrame:
    """Add stereographic and Web Mercator coordinates of a point table."""
    sx, sy = to_stereo(F.col(lon), F.col(lat))
    mx, my = to_mercator(F.col(lon), F.col(lat))
    return df.select("*", sx.alias("stereo_x"), sy.alias("stereo_y"), mx.alias("merc_x"), my.alias("merc_y"))


def lattice_cell_table(spec: DataFrame) -> DataFrame:
    """Lattice cells in the shape of the stored cell table:
    ``id, grid_row, grid_col, geometry`` with the polygon as GeoJSON text."""
    cells = build_lattice_cells(spec)
    return cells.select("id", "grid_row", "grid_col", geom_to_geojson("geom").alias("geometry"))


def prepare_cells(spec: DataFrame, districts: DataFrame, buffer_m: float = AREA_BUFFER_M) -> DataFrame:
    """From a block of lattice rows and columns and the district boundaries to the
    cell table of the area of interest: lattice cells whose centre lies inside or
    within ``buffer_m`` Web-Mercator metres of a district, with polygon and centre."""
    cells = lattice_cell_table(spec)
    mask = area_mask(cells, districts, buffer_m)
    return mask.join(cells.select("id", "geometry"), "id", "inner").select(
        "id", "grid_row", "grid_col", "geometry", "centroid_x", "centroid_y"
    )
