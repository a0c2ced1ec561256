"""The tree water layer and the reports built on it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raincanopy.functions.timecols import date_lit
from raincanopy.operators import trees as T
from raincanopy.operators import waterings as W
from raincanopy.operators.grid import grid_extent
from raincanopy.plans.rain import refresh_tree_rain, updated_trees
from raincanopy.published import publish
from raincanopy.session import STATE_TABLES, new_run_dir, read_table, run_time, settings, stage
from raincanopy.sources.sinks import export_layer_csv, write_table


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "street_trees"),
        read_table(spark, data_dir, "grid_cells"),
        read_table(spark, data_dir, "tree_waterings"),
        read_table(spark, data_dir, "tree_adoptions"),
    )


def build_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layer rows without any write step."""
    trees, cells, waterings, adoptions = _inputs(spark, data_dir)
    return T.tree_water_layer(trees, cells, waterings, adoptions, run_time(spark))


def tree_water_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: one row per tree inside the radar grid with rain, age,
    watering of the last 30 complete days, total water and adoption, written
    as CSV for the tiling step and read back."""
    out = new_run_dir(spark, "tree_water_layer")
    return export_layer_csv(build_layer(spark, data_dir), f"{out}/layer_csv")


def layer_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layer written as standard CSV with a header, read back."""
    out = new_run_dir(spark, "layer_csv_export")
    return export_layer_csv(build_layer(spark, data_dir), f"{out}/layer_csv")


def tree_rain_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each map tree's hourly rain series and total after the rain update, written and read back."""
    out = new_run_dir(spark, "tree_rain_series_export")
    updated = updated_trees(spark, data_dir, out, read_table(spark, data_dir, "rain_readings"))
    inside = T.trees_in_extent(updated, grid_extent(read_table(spark, data_dir, "grid_cells")))
    total = F.coalesce(F.col("radolan_sum"), F.lit(0)).cast("double").alias("radolan_sum")
    return write_table(inside.select("id", "lat", "lng", total, "radolan_days"), f"{out}/tree_rain_series")


def daily_tree_map_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole nightly run; returns the published layer.

    In this order: load new archives into the readings and move the
    checkpoint, write the next tree table and its species summary, write the
    layer as CSV, and only then the watering table with its inclusion flags.
    Every step writes to the run's own folder, so a run repeated after a stop
    ends in the same tables.  With the session setting ``raincanopy.stateDir``
    the readings, checkpoint and trees are published there together at the
    end, and the next run starts from them.
    """
    out = new_run_dir(spark, "daily_tree_map_run")
    _, cells, waterings, adoptions = _inputs(spark, data_dir)
    as_of = run_time(spark)
    trees = refresh_tree_rain(spark, data_dir, out)
    T.tree_species_summary(trees).write.parquet(f"{out}/tree_species_summary")
    layer = export_layer_csv(T.tree_water_layer(trees, cells, waterings, adoptions, as_of), f"{out}/layer_csv")
    stage(W.flag_included_waterings(waterings, as_of), f"{out}/tree_waterings")
    state = spark.conf.get("raincanopy.stateDir", None)
    if state:
        publish(spark, state, {name: f"{out}/{name}" for name in STATE_TABLES})
    return layer


def consecutive_map_runs(spark: SparkSession, data_dir: str, nights: int = 2) -> DataFrame:
    """Nightly map runs in a row, a day apart; each starts from the state that the one before it published.

    Returns every run's layer totals, with the run's date.  The runs publish to
    a folder of their own and leave any other state alone.
    """
    state, first = f"{new_run_dir(spark, 'consecutive_map_runs')}/state", run_time(spark)
    layers = []
    for night in range(nights):
        as_of = first + dt.timedelta(days=night)
        with settings(spark, stateDir=state, asOf=as_of.isoformat(" ", "minutes")):
            layer = daily_tree_map_run(spark, data_dir)
        totals = layer.select("id", "radolan_sum", "watering_sum", "total_water_sum_liters")
        layers.append(totals.select(date_lit(as_of.date()).alias("run_day"), "*"))
    return reduce(DataFrame.unionByName, layers)


def watering_flags_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the layer, then, only if that succeeded, write the watering table
    with the inclusion flag set for exactly the last 30 complete days."""
    out = new_run_dir(spark, "watering_flags_update")
    export_layer_csv(build_layer(spark, data_dir), f"{out}/layer_csv")
    waterings = read_table(spark, data_dir, "tree_waterings")
    return write_table(W.flag_included_waterings(waterings, run_time(spark)), f"{out}/tree_waterings")


def _true_water_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    trees, cells, waterings, adoptions = _inputs(spark, data_dir)
    return T.tree_water_layer(trees, cells, waterings, adoptions, run_time(spark), adoption_fanout=False)


def true_water_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layer with true watering litres: each watering counted once, however
    many adoption rows the tree has."""
    return _true_water_layer(spark, data_dir)


def district_water_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district key: layer trees, watered trees, true litres, mean rain, adopted."""
    layer = _true_water_layer(spark, data_dir)
    return layer.groupBy(T.district_key("district").alias("district")).agg(
        F.count("*").alias("n_trees"),
        F.count(F.when(F.col("watering_sum") > 0, 1)).alias("n_watered"),
        F.sum("watering_sum").alias("liters_watered"),
        F.avg(F.col("radolan_sum") / 10.0).alias("mean_rain_liters"),
        F.count(F.when(F.col("is_adopted_by_users"), 1)).alias("n_adopted"),
    )


def driest_young_trees(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per district key, the ``k`` young trees (age 0..15) with the least water.

    The rank filter lets Spark keep only ``k`` rows per district in each map
    task before the shuffle, so a large district never lands whole in a task.
    """
    layer = _true_water_layer(spark, data_dir)
    young = layer.where(F.col("age").between(0, 15)).select(
        T.district_key("district").alias("district"), "id", "age",
        (F.col("radolan_sum") / 10.0 + F.col("watering_sum")).alias("total_liters"),
    )
    w = Window.partitionBy("district").orderBy(F.asc("total_liters"), F.asc("id"))
    ranked = young.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("district", F.col("rank").cast("int"), "id", "age", "total_liters")


def hot_tree_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer trees with two or more adoption rows and watering: true vs layer litres."""
    as_of = run_time(spark)
    trees, cells, waterings, adoptions = _inputs(spark, data_dir)
    layer = T.tree_water_layer(trees, cells, waterings, adoptions, as_of)
    counts = T.adoption_counts(adoptions).where(F.col("_an") >= 2)
    sums = T.watering_totals(waterings, as_of).where(F.col("_wsum") > 0)
    j = layer.join(counts, F.col("id") == F.col("tree_id"), "inner").drop("tree_id")
    j = j.join(sums, F.col("id") == F.col("tree_id"), "inner")
    return j.select(
        "id", F.col("_an").cast("bigint").alias("n_adoption_rows"),
        F.col("_wsum").alias("true_liters"), F.col("watering_sum").alias("layer_liters"),
    )
