"""Daily weather jobs: hourly responses rolled up to days, and the store kept
three years deep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincanopy.config import WEATHER_HORIZON_DAYS, WEATHER_URL
from raincanopy.operators import trees as T
from raincanopy.operators import weather as Wx
from raincanopy.operators.readings import daily_cell_rain
from raincanopy.session import new_run_dir, read_table, run_time, stage

UPSERT_COLUMNS = ["location_id", "measure_day", "day_finished", "sum_precipitation_mm_per_sqm", "avg_temperature_celsius"]


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_days")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses")


def weather_hourly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hourly record of every response, with the requested date."""
    return Wx.hourly_records(_responses(spark, data_dir))


def daily_weather_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily precipitation and sunshine sums per location and requested date."""
    rows = Wx.daily_weather(_responses(spark, data_dir))
    return rows.select("location_id", "measure_day", *[name for name, _ in Wx.SUM_COLUMNS])


def daily_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of ten measures: sum of non-NULL values over all records."""
    rows = Wx.daily_weather(_responses(spark, data_dir))
    return rows.select("location_id", "measure_day", *[name for name, _ in Wx.MEAN_COLUMNS])


def daily_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and day, the station ids of the latest response's sources."""
    return Wx.daily_station_ids(_responses(spark, data_dir))


def weather_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon dates to fetch per location: missing, or stored unfinished."""
    today = run_time(spark).date()
    return Wx.backfill_plan(_days(spark, data_dir), _responses(spark, data_dir), today)


def weather_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backfill plan as requests for the fetcher.

    Planned dates of locations without known coordinates can't be requested;
    they are written to a report table.
    """
    requests = Wx.fetch_requests(weather_backfill_plan(spark, data_dir), _responses(spark, data_dir), WEATHER_URL)
    out = new_run_dir(spark, "weather_fetch_requests")
    staged = stage(requests, f"{out}/requests")
    unplaced = staged.where(F.col("address").isNull())
    unplaced.groupBy("location_id").agg(F.count("*").alias("n_dates")).write.parquet(f"{out}/locations_without_coordinates")
    return staged.where(F.col("address").isNotNull())


def expire_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of the daily store, written as the next store."""
    today = run_time(spark).date()
    kept = Wx.expire_weather_days(_days(spark, data_dir), today)
    out = new_run_dir(spark, "expire_weather_days")
    return stage(kept, f"{out}/weather_days").select("id", "location_id", "measure_day", "day_finished")


def _upsert(spark: SparkSession, data_dir: str, expire: bool) -> DataFrame:
    today = run_time(spark).date()
    stored = _days(spark, data_dir)
    responses = _responses(spark, data_dir)
    if expire:
        stored = Wx.expire_weather_days(stored, today, WEATHER_HORIZON_DAYS)
    plan = Wx.backfill_plan(stored, responses, today)
    fresh = Wx.fresh_days(responses, plan, today)
    return Wx.upsert_weather_days(stored, fresh, plan)


def weather_days_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh days merged into the store: missing inserted, unfinished replaced.

    The next store is written to a new folder, so the old one stays readable
    if the run fails.
    """
    out = new_run_dir(spark, "weather_days_upsert")
    return stage(_upsert(spark, data_dir, expire=False), f"{out}/weather_days").select(*UPSERT_COLUMNS)


def daily_weather_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily weather job: expire, plan, aggregate, upsert, write.

    Finished days are never planned, so a second run on the same day
    refetches only the unfinished dates.
    """
    out = new_run_dir(spark, "daily_weather_refresh")
    return stage(_upsert(spark, data_dir, expire=True), f"{out}/weather_days").select(*Wx.DAY_COLUMNS)


def weather_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate figures per location from the stored daily weather."""
    return Wx.monthly_summary(_days(spark, data_dir))


def weather_rolling_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and day, precipitation over that day and the six before it."""
    return Wx.rolling_precipitation(_days(spark, data_dir))


def weather_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: horizon dates finished, unfinished, missing; expired rows."""
    today = run_time(spark).date()
    return Wx.coverage_report(_days(spark, data_dir), _responses(spark, data_dir), today)


def station_vs_radar_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily station precipitation beside the radar rain of the cell under the station."""
    responses = _responses(spark, data_dir)
    readings = read_table(spark, data_dir, "rain_readings")
    cells = read_table(spark, data_dir, "grid_cells")
    points = responses.groupBy("location_id").agg(F.min("lat").alias("lat"), F.min("lon").alias("lng"))
    located = T.trees_covered_by_cells(points.select(F.col("location_id").alias("id"), "lng", "lat"), cells)
    cell_of = located.select(F.col("tree_id").alias("location_id"), F.col("cell_id").alias("geom_id"))
    span = readings.agg(
        F.struct(F.min(F.to_date("measured_at")).alias("lo"), F.max(F.to_date("measured_at")).alias("hi"))
    ).scalar()
    days = Wx.chosen_days(_days(spark, data_dir)).where(
        (F.col("measure_day") >= span["lo"]) & (F.col("measure_day") <= span["hi"])
    )
    rain = daily_cell_rain(readings).select("geom_id", F.col("day"), F.col("rain"))
    j = days.select("location_id", F.col("measure_day").alias("day"), "sum_precipitation_mm_per_sqm").join(
        cell_of, "location_id", "inner"
    ).join(rain, ["geom_id", "day"], "left")
    return j.select(
        "location_id",
        "day",
        "geom_id",
        F.col("sum_precipitation_mm_per_sqm").alias("station_mm"),
        (F.coalesce(F.col("rain"), F.lit(0)) / 10.0).alias("radar_mm"),
    )
