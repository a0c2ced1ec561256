"""Grid jobs: district boundaries, the radar lattice, the area of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincanopy.config import AREA_BUFFER_M
from raincanopy.functions import geometry as geo
from raincanopy.operators import grid as G
from raincanopy.operators import readings as R
from raincanopy.operators import trees as T
from raincanopy.operators.outline import outline, outline_multipolygon
from raincanopy.operators.spatial import point_candidates, with_bbox
from raincanopy.session import new_run_dir, rain_days, read_table, run_time, stage

# Side of the square buckets of the cell-in-district join, in degrees.
DISTRICT_BUCKET_DEG = 0.05


def _districts(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds = read_table(spark, data_dir, "district_bounds")
    return bounds.select("id", "name", geo.parse_geojson(F.col("geometry")).alias("geom"))


def district_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """District boundaries as multipolygons with bounding boxes and vertex counts."""
    d = with_bbox(_districts(spark, data_dir))
    return d.select(
        "id", "name", F.col("geom").alias("geometry"), "xmin", "ymin", "xmax", "ymax",
        F.size(geo.vertices(F.col("geom"))).alias("n_vertices"),
    )


def area_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose centre is inside or within 2000 Web-Mercator units of a district."""
    cells = read_table(spark, data_dir, "grid_cells")
    return G.area_mask(cells, _districts(spark, data_dir), AREA_BUFFER_M).select("id", "distance")


def prepare_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The radar cell table of the area of interest, written as the new cell table.

    The written table keeps each cell's polygon and adds its centre.
    """
    cells = read_table(spark, data_dir, "grid_cells")
    mask = G.area_mask(cells, _districts(spark, data_dir), AREA_BUFFER_M)
    table = mask.join(cells.select("id", "geometry"), "id", "inner").select(
        "id", "grid_row", "grid_col", "geometry", "centroid_x", "centroid_y"
    )
    out = new_run_dir(spark, "prepare_grid")
    return stage(table, f"{out}/grid_cells").select("id", "grid_row", "grid_col", "centroid_x", "centroid_y")


def area_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closed rings around the area of interest, holes included, also written as one GeoJSON multipolygon."""
    out = new_run_dir(spark, "area_outline")
    cells = read_table(spark, data_dir, "grid_cells")
    area = stage(cells.join(G.area_mask(cells, _districts(spark, data_dir), AREA_BUFFER_M).select("id"), "id", "left_semi"), f"{out}/area")
    rings = stage(outline(area), f"{out}/rings")
    outline_multipolygon(area, rings).select("geometry").write.text(f"{out}/outline")
    return rings


def tree_district_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tree's district by its position, held against the register.

    Writes the next tree table, in which missing districts are filled in.
    """
    trees = read_table(spark, data_dir, "street_trees")
    out = new_run_dir(spark, "tree_district_check")
    found = stage(T.find_districts(trees, _districts(spark, data_dir), DISTRICT_BUCKET_DEG), f"{out}/districts")
    missing = found.where("status = 'missing'").select("id", "district")
    filled = F.coalesce("district", "bezirk").alias("bezirk")
    trees.join(missing, "id", "left").select(*(filled if c == "bezirk" else c for c in trees.columns)).write.parquet(f"{out}/street_trees")
    return found


def lattice_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square lattice cells for the block of rows and columns of the stored cells."""
    spec = G.lattice_spec(read_table(spark, data_dir, "grid_cells"))
    return G.build_lattice_cells(spec).select("id", "grid_row", "grid_col", "nw_lon", "nw_lat", "se_lon", "se_lat")


def cell_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area centroid of each radar cell polygon, in degrees."""
    return G.cell_centroids(read_table(spark, data_dir, "grid_cells"))


def district_rain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum 30-day rain over the cells whose centre lies in each district."""
    cells = read_table(spark, data_dir, "grid_cells")
    readings = read_table(spark, data_dir, "rain_readings")
    totals = R.cell_rain_totals(R.cell_series(readings, run_time(spark), rain_days(spark)))
    centres = G.cell_centres(cells).select("id", "centroid_x", "centroid_y")
    polys = with_bbox(_districts(spark, data_dir).withColumnRenamed("id", "district_id"))
    # Cell centres lie on a lattice, so a bucket holds a bounded number of them: no salt.
    pairs = point_candidates(centres, polys, "centroid_x", "centroid_y", DISTRICT_BUCKET_DEG, spread=1)
    inside = pairs.where(geo.strictly_contains("geom", "centroid_x", "centroid_y", "dr"))
    rain = inside.select("district_id", "name", "id").join(
        totals.select(F.col("geom_id").alias("id"), "radolan_sum"), "id", "left"
    )
    liters = F.coalesce(F.col("radolan_sum"), F.lit(0)) / 10.0
    return rain.groupBy(F.col("district_id").alias("id"), "name").agg(
        F.count("*").alias("n_cells"),
        F.avg(liters).alias("mean_rain_liters"),
        F.max(liters).alias("max_rain_liters"),
    )
