"""Rain jobs: radar archives to the stored readings, readings to cell series,
cell series to trees.

Every job reads a folder of Parquet tables and returns a DataFrame.  Jobs
that publish a table write it to a fresh folder under the session's shared
work folder (``spark.checkpoint.dir``) and return it read back, so a failed
run never leaves a half-written table in place of the old one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincanopy.functions.timecols import date_lit, day_span
from raincanopy.operators import ingest as I
from raincanopy.operators import readings as R
from raincanopy.operators import trees as T
from raincanopy.operators.rasters import clip_to_cells, lattice_block, raster_pixels, stamp_members
from raincanopy.session import current_path, new_run_dir, rain_days, read_table, run_time, stage
from raincanopy.sources.archives import archive_tile, choose_usable_archives, chosen_members, expand_archives
from raincanopy.sources.sinks import export_geojson_features

TREE_RAIN_COLUMNS = ["id", "radolan_sum", "radolan_days"]


def _expanded(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame, str]:
    """Members of every successfully fetched archive, staged once so the tar
    files are read once; and the failed fetches."""
    archives = read_table(spark, data_dir, "radar_archives")
    out = new_run_dir(spark, job)
    fetched = stage(expand_archives(archives.where(F.col("http_status") == 200)), f"{out}/expanded")
    failed = archives.where(F.col("http_status") != 200).select(
        F.col("id").alias("archive_id"), F.format_string("http status %d", F.col("http_status")).alias("error")
    )
    return fetched, failed, out


def readable_members(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, str]:
    """Member rows of readable archives; every archive that gives no members
    (failed fetch, no content, corrupt gzip or tar) goes to a report table."""
    expanded, failed, out = _expanded(spark, data_dir, job)
    report = expanded.where(~F.col("readable")).select("archive_id", "error").unionByName(failed)
    report.write.parquet(f"{out}/unreadable_archives")
    members = expanded.where(F.col("readable") & F.col("member").isNotNull())
    return members, out


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per regular file of every readable archive, at any folder depth.

    Unreadable archives (truncated gzip, failed fetch) are written to an
    ``unreadable_archives`` report table and give no rows.
    """
    members, _ = readable_members(spark, data_dir, "archive_members")
    return members.select(
        "archive_id", "member", F.regexp_extract("member", r"[^/]*$", 0).alias("name"), "size", "text"
    )


def raster_member_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raster member names validated and stamped; invalid names are quarantined."""
    members, out = readable_members(spark, data_dir, "raster_member_times")
    stamped = stamp_members(members).select("archive_id", "member", "valid", "measured_at")
    staged = stage(stamped, f"{out}/member_times")
    staged.where(~F.col("valid")).write.parquet(f"{out}/quarantine")
    return staged


def _pixels(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    members, _ = readable_members(spark, data_dir, job)
    return raster_pixels(members)


def raster_pixels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pixel of every valid raster member of the readable archives."""
    return _pixels(spark, data_dir, "raster_pixels").select(
        "archive_id", "measured_at", "grid_row", "grid_col", "x", "y", "value"
    )


def wet_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raster pixels with rain: value above 0; NODATA and dry pixels drop out."""
    return R.filter_wet(_pixels(spark, data_dir, "wet_pixels")).select(
        "archive_id", "measured_at", "grid_row", "grid_col", "value"
    )


def clipped_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raster pixels on the stored radar cells, with the cell id; values as parsed."""
    cells = read_table(spark, data_dir, "grid_cells")
    members, _ = readable_members(spark, data_dir, "clipped_pixels")
    return clip_to_cells(raster_pixels(members, lattice_block(cells)), cells).select(
        "archive_id", "measured_at", "geom_id", "value"
    )


def load_end(as_of: dt.datetime) -> dt.date:
    """The last day that a load at ``as_of`` takes in: the day before."""
    return as_of.date() - dt.timedelta(days=1)


def archive_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per radar tile and day of the load range: the archive to use or the failure.

    The range runs from the checkpoint's end day through yesterday.  ``status``
    is ``ok`` with the chosen archive, ``failed`` when fetches exist but none is
    usable, ``missing`` when the day was never fetched.
    """
    as_of = run_time(spark)
    archives = read_table(spark, data_dir, "radar_archives")
    start = I.load_range_start(read_table(spark, data_dir, "harvest_checkpoint"))
    end = load_end(as_of)
    chosen = choose_usable_archives(I.archives_in_range(archives, start, end))
    days = archives.select(archive_tile().alias("tile")).distinct().select(
        "tile", F.explode(day_span(start, date_lit(end))).alias("day")
    )
    status = chosen.select("tile", F.col("archive_day").alias("day"), "archive_id", F.lit(True).alias("_seen"))
    j = days.join(status, ["tile", "day"], "left")
    return j.select(
        "tile",
        "day",
        "archive_id",
        F.when(F.col("archive_id").isNotNull(), "ok").when(F.col("_seen"), "failed").otherwise("missing").alias("status"),
    )


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings; with their ``day`` if an earlier merge wrote the table by day."""
    as_written = spark.read.parquet(current_path(spark, data_dir, "rain_readings"))
    return as_written if "day" in as_written.columns else read_table(spark, data_dir, "rain_readings")


def incremental_ingest(spark: SparkSession, data_dir: str, out: str, as_of: dt.datetime, days: int) -> DataFrame:
    """Bring the reading store forward; write readings, report, then checkpoint."""
    archives = read_table(spark, data_dir, "radar_archives")
    checkpoint = read_table(spark, data_dir, "harvest_checkpoint")
    cells = read_table(spark, data_dir, "grid_cells")
    start = I.load_range_start(checkpoint)
    end = load_end(as_of)
    choice = stage(choose_usable_archives(I.archives_in_range(archives, start, end)), f"{out}/archive_choice")
    load_days = archives.select(archive_tile().alias("tile")).distinct().select(
        "tile", F.explode(day_span(start, date_lit(end))).alias("archive_day")
    )
    usable = choice.where(F.col("archive_id").isNotNull())
    load_days.join(usable, ["tile", "archive_day"], "left_anti").write.parquet(f"{out}/days_without_archive")
    new = stage(I.wet_cell_readings(chosen_members(archives, choice), cells), f"{out}/new_readings")
    merged = I.merge_readings(stored_readings(spark, data_dir), new, as_of, days)
    readings = stage(merged, f"{out}/rain_readings", ["day"]).select(*R.READING_COLUMNS)
    I.next_checkpoint(checkpoint, start, end, as_of).write.parquet(f"{out}/harvest_checkpoint")
    return readings


def radar_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rain load: new radar archives merged into the stored readings.

    Loads from the checkpoint's end day through yesterday, keeps wet pixels on
    stored cells, merges (latest load wins), expires rows older than the rain
    window, writes the readings partitioned by day, reports days without a
    usable archive, and moves the checkpoint last.
    """
    as_of = run_time(spark)
    out = new_run_dir(spark, "radar_archive_ingest")
    return incremental_ingest(spark, data_dir, out, as_of, rain_days(spark))


def rebuild_readings_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold start: the reading store rebuilt from the radar archives alone.

    Every archived day, latest usable fetch per tile; wet pixels on stored
    cells; within the window.  Writes the store and a checkpoint ending on
    the last loaded day.
    """
    as_of = run_time(spark)
    out = new_run_dir(spark, "rebuild_readings_from_archives")
    archives = read_table(spark, data_dir, "radar_archives")
    cells = read_table(spark, data_dir, "grid_cells")
    choice = stage(choose_usable_archives(archives), f"{out}/archive_choice")
    new = I.number_new_readings(None, I.wet_cell_readings(chosen_members(archives, choice), cells))
    kept = R.expire_readings(new, as_of, rain_days(spark))
    readings = stage(I.by_day(kept.withColumn("day", F.to_date("measured_at"))), f"{out}/rain_readings", ["day"])
    loaded = choice.where(F.col("archive_id").isNotNull())
    loaded.agg(
        F.lit(1).alias("id"),
        F.lit(as_of.date()).alias("collection_date"),
        F.min("archive_day").cast("timestamp_ntz").alias("start_date"),
        F.max("archive_day").cast("timestamp_ntz").alias("end_date"),
    ).write.parquet(f"{out}/harvest_checkpoint")
    return readings.select("geom_id", "measured_at", "value")


def window_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings measured strictly after run time minus the rain window; no upper bound."""
    return R.window_readings(read_table(spark, data_dir, "rain_readings"), run_time(spark), rain_days(spark))


def expire_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of the reading store, written as the next store.

    Repeated rows of a cell and hour stay.  A ``day`` column promises the next
    load that there are none, so only a store that had it keeps it; others are
    partitioned by ``measured_day``.
    """
    stored = stored_readings(spark, data_dir)
    day = "day" if "day" in stored.columns else "measured_day"
    kept = R.expire_readings(stored.select(*R.READING_COLUMNS), run_time(spark), rain_days(spark))
    out = new_run_dir(spark, "expire_readings")
    by_day = kept.withColumn(day, F.to_date("measured_at")).hint("rebalance", day)
    return stage(by_day, f"{out}/rain_readings", [day]).select(*R.READING_COLUMNS)


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading store cleaned to the highest id per cell and hour, written back."""
    clean = R.dedup_readings(read_table(spark, data_dir, "rain_readings"))
    out = new_run_dir(spark, "dedup_readings")
    return stage(I.by_day(clean.withColumn("day", F.to_date("measured_at"))), f"{out}/rain_readings", ["day"]).select(
        *R.READING_COLUMNS
    )


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "rain_readings")
    return R.cell_series(readings, run_time(spark), rain_days(spark))


def cell_rain_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 720-slot hourly rain series and total per cell with window readings."""
    return _series(spark, data_dir)


def cell_rain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: 30-day rain total in 0.1 mm and litres per square metre, and wet hours."""
    return R.cell_rain_totals(_series(spark, data_dir))


def cell_series_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored readings per cell as time-ordered aligned arrays, no window."""
    return R.collect_cell_series(read_table(spark, data_dir, "rain_readings"))


def daily_cell_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain per cell and calendar day over the de-duplicated positive readings."""
    return R.daily_cell_rain(read_table(spark, data_dir, "rain_readings"))


def lattice_hourly_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areal rain per hourly slot over all cells: mean, wet cells and maximum."""
    return R.lattice_hourly_rain(
        read_table(spark, data_dir, "rain_readings"), read_table(spark, data_dir, "grid_cells"), run_time(spark), rain_days(spark)
    )


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain events per cell: wet hours split where the gap exceeds three hours."""
    return R.rain_events(read_table(spark, data_dir, "rain_readings"))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell, the longest run of dry hourly slots in the window and its start."""
    cells = read_table(spark, data_dir, "grid_cells")
    return R.dry_spells(_series(spark, data_dir), cells, run_time(spark), rain_days(spark))


def readings_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of reading rows failing each validation check."""
    return R.readings_integrity_report(
        read_table(spark, data_dir, "rain_readings"), read_table(spark, data_dir, "grid_cells"), run_time(spark), rain_days(spark)
    )


def cell_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell series joined to the cell polygons, written as GeoJSON features."""
    cells = read_table(spark, data_dir, "grid_cells")
    series = _series(spark, data_dir)
    joined = series.join(cells.select(F.col("id").alias("geom_id"), "geometry"), "geom_id", "inner")
    out = new_run_dir(spark, "cell_geojson_export")
    staged = stage(joined, f"{out}/cells")
    export_geojson_features(staged, f"{out}/features", "geometry", ["geom_id", "radolan_sum", "radolan_days"])
    return staged.select(F.col("geom_id").alias("id"), "geometry", "radolan_days", "radolan_sum")


def tree_rain_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tree with the series and total of its radar cell, or its stored values.

    Writes the next tree table with all other columns unchanged.
    """
    out = new_run_dir(spark, "tree_rain_update")
    updated = updated_trees(spark, data_dir, out, read_table(spark, data_dir, "rain_readings"))
    return stage(updated.drop("_source"), f"{out}/street_trees").select(*TREE_RAIN_COLUMNS)


def updated_trees(spark: SparkSession, data_dir: str, out: str, readings: DataFrame, **options: bool) -> DataFrame:
    """The tree table with the rain of ``readings``; the cell series are written once, as they are needed twice."""
    days = rain_days(spark)
    series = stage(R.cell_series(readings, run_time(spark), days), f"{out}/cell_series")
    trees, cells = read_table(spark, data_dir, "street_trees"), read_table(spark, data_dir, "grid_cells")
    return T.update_tree_rain(trees, cells, series, days=days, **options)


def dry_cell_rain_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree rain update in which every cell takes part: a tree whose cell had
    no wet hour in the window drops to an all-zero series instead of keeping its
    stored values."""
    out = new_run_dir(spark, "dry_cell_rain_update")
    readings = read_table(spark, data_dir, "rain_readings")
    return updated_trees(spark, data_dir, out, readings, include_dry_cells=True).select(*TREE_RAIN_COLUMNS)


def tree_rain_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees whose rain total changes in the refresh, with the rule that set it."""
    trees = read_table(spark, data_dir, "street_trees")
    updated = updated_trees(spark, data_dir, new_run_dir(spark, "tree_rain_changes"), read_table(spark, data_dir, "rain_readings"))
    old = trees.select("id", F.col("radolan_sum").alias("old_sum"))
    new = updated.select("id", F.col("radolan_sum").alias("new_sum"), F.col("_source").alias("source"))
    j = old.join(new, "id", "inner")
    return j.where(~F.col("old_sum").eqNullSafe(F.col("new_sum"))).select("id", "old_sum", "new_sum", "source")


def tree_rainfall_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole rain job: archives merged into the readings, cell series, trees.

    The readings are written first, then the checkpoint, then the next tree
    table; each step reads the previous step's written output, so a restart
    after a stop recomputes the same tables.
    """
    return refresh_tree_rain(spark, data_dir, new_run_dir(spark, "tree_rainfall_refresh")).select(*TREE_RAIN_COLUMNS)


def refresh_tree_rain(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Load new archives, then write the next tree table to ``out`` and return it."""
    readings = incremental_ingest(spark, data_dir, out, run_time(spark), rain_days(spark))
    return stage(updated_trees(spark, data_dir, out, readings).drop("_source"), f"{out}/street_trees")
