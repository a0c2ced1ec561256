"""Tree register and watering jobs: per-tree figures, matching to radar cells,
quality checks and watering reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincanopy.config import WATERING_DAYS
from raincanopy.operators import grid as G
from raincanopy.operators import trees as T
from raincanopy.operators import waterings as W
from raincanopy.operators.readings import daily_cell_rain
from raincanopy.session import new_run_dir, read_table, run_time, stage


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def tree_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of every tree in years from its planting year."""
    return T.tree_age(_t(spark, data_dir, "street_trees"), run_time(spark))


def total_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres per tree: stored rain plus the true watering sum of the last 30 complete days."""
    return T.total_water(_t(spark, data_dir, "street_trees"), _t(spark, data_dir, "tree_waterings"), run_time(spark))


def trees_in_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees strictly inside the bounding box of the radar grid."""
    trees = _t(spark, data_dir, "street_trees").select("id", "lng", "lat")
    return T.trees_in_extent(trees, G.grid_extent(_t(spark, data_dir, "grid_cells")))


def grid_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of all radar cell vertices."""
    return G.grid_extent(_t(spark, data_dir, "grid_cells"))


def window_waterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waterings of the last 30 complete days."""
    w = T.window_waterings(_t(spark, data_dir, "tree_waterings"), run_time(spark), WATERING_DAYS)
    return w.select("id", "tree_id", "amount", "timestamp")


def watering_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """True litres and number of waterings per tree in the last 30 complete days."""
    return T.watering_sums(_t(spark, data_dir, "street_trees"), _t(spark, data_dir, "tree_waterings"), run_time(spark))


def adoption_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption rows per tree and whether a named user adopted it."""
    return T.adoption_flags(_t(spark, data_dir, "street_trees"), _t(spark, data_dir, "tree_adoptions"))


def trees_covered_by_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tree, the highest-id radar cell covering it (edges included) and how many do."""
    return T.trees_covered_by_cells(_t(spark, data_dir, "street_trees"), _t(spark, data_dir, "grid_cells"))


def trees_near_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """For trees no cell covers: the lowest-id cell within 0.0002 degrees and its distance."""
    return T.trees_near_cells(_t(spark, data_dir, "street_trees"), _t(spark, data_dir, "grid_cells"))


def district_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: trees, species and the most frequent species."""
    return T.district_tree_summary(_t(spark, data_dir, "street_trees"))


def tree_species_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide: trees, species, and the species by frequency."""
    return T.tree_species_summary(_t(spark, data_dir, "street_trees"))


def tree_daily_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water calendar: per tree and day of the last 30 complete days, litres from rain and from people."""
    rain = daily_cell_rain(_t(spark, data_dir, "rain_readings"))
    return T.tree_daily_water(
        _t(spark, data_dir, "street_trees"), _t(spark, data_dir, "grid_cells"), rain, _t(spark, data_dir, "tree_waterings"), run_time(spark)
    )


def tree_register_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of register rows failing each data-quality check."""
    return T.tree_register_quality(_t(spark, data_dir, "street_trees"), _t(spark, data_dir, "grid_cells"), run_time(spark))


def trees_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree density and age mix per covering radar cell."""
    return T.trees_per_cell(_t(spark, data_dir, "street_trees"), _t(spark, data_dir, "grid_cells"), run_time(spark))


def reproject_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree points in radar stereographic metres and in Web Mercator."""
    trees = _t(spark, data_dir, "street_trees").where(F.col("lng").isNotNull() & F.col("lat").isNotNull())
    return G.reproject_points(trees.select("id", "lng", "lat")).select(
        "id", "stereo_x", "stereo_y", "merc_x", "merc_y"
    )


def adopted_unwatered_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adopted trees without watering in the last 30 complete days, with adopters."""
    return W.adopted_unwatered_trees(
        _t(spark, data_dir, "street_trees"),
        _t(spark, data_dir, "tree_adoptions"),
        _t(spark, data_dir, "tree_waterings"),
        run_time(spark),
    )


def duplicate_waterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double submissions within 10 seconds; writes a cleaned watering table."""
    waterings = _t(spark, data_dir, "tree_waterings")
    out = new_run_dir(spark, "duplicate_waterings")
    repeats = stage(W.duplicate_waterings(waterings), f"{out}/repeats")
    cleaned = waterings.join(repeats.select("id"), "id", "left_anti")
    cleaned.write.parquet(f"{out}/tree_waterings")
    return repeats


def watering_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing waterings with their first failing rule.

    Writes one table with a folder for the rows that passed and one for those
    in quarantine.  Each folder is written by itself, so no task has to sort its
    rows by folder.
    """
    waterings = _t(spark, data_dir, "tree_waterings")
    out = new_run_dir(spark, "watering_quality_check")
    listed = stage(W.checked_trees(waterings, _t(spark, data_dir, "street_trees")), f"{out}/checked_trees")
    checked = W.watering_quality_check(waterings, listed, run_time(spark))
    checked.where(F.col("reason").isNull()).write.parquet(f"{out}/tree_waterings/passed=true")
    return stage(checked.where(F.col("reason").isNotNull()), f"{out}/tree_waterings/passed=false").select("id", "reason")


def user_watering_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user over the whole history: waterings, litres, trees, days and span."""
    return W.user_watering_activity(_t(spark, data_dir, "tree_waterings"), run_time(spark))


def watering_daily_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres, waterings and trees per district and day over the whole history."""
    return W.watering_daily_by_district(
        _t(spark, data_dir, "tree_waterings"), _t(spark, data_dir, "street_trees"), run_time(spark)
    )


def approx_distinct_waterers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct watering users per district and month."""
    return W.approx_distinct_waterers(
        _t(spark, data_dir, "tree_waterings"), _t(spark, data_dir, "street_trees"), run_time(spark)
    )


def watering_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of watering amounts per month."""
    return W.watering_amount_quantiles(_t(spark, data_dir, "tree_waterings"), run_time(spark))


def most_watered_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 trees with the most litres watered over the whole history."""
    return W.most_watered_trees(_t(spark, data_dir, "tree_waterings"), _t(spark, data_dir, "street_trees"), run_time(spark))
