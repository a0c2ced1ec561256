"""Declared schemas of the input tables.

Reading with a declared schema skips schema inference (one small Spark job
per table read) and makes a table with unexpected types fail at the scan
instead of deep inside a job.  Timestamps are zoneless.
"""

from __future__ import annotations

WEATHER_DAY_MEASURES = ", ".join(
    f"{name} double"
    for name in [
        "sum_precipitation_mm_per_sqm",
        "avg_temperature_celsius",
        "avg_pressure_msl",
        "sum_sunshine_minutes",
        "avg_wind_direction_deg",
        "avg_wind_speed_kmh",
        "avg_cloud_cover_percentage",
        "avg_dew_point_celcius",
        "avg_relative_humidity_percentage",
        "avg_visibility_m",
        "avg_wind_gust_direction_deg",
        "avg_wind_gust_speed_kmh",
    ]
)

TABLE_SCHEMAS = {
    "grid_cells": "id bigint, grid_row int, grid_col int, geometry string",
    "district_bounds": "id bigint, name string, geometry string",
    "street_trees": (
        "id string, lng double, lat double, pflanzjahr int, bezirk string, species string, "
        "radolan_sum bigint, radolan_days array<int>"
    ),
    "tree_waterings": (
        "id bigint, tree_id string, uuid string, username string, amount double, "
        "timestamp timestamp_ntz, included_in_map_layer boolean"
    ),
    "tree_adoptions": "id bigint, uuid string, tree_id string, adopted_at timestamp_ntz",
    "rain_readings": "id bigint, geom_id bigint, value int, measured_at timestamp_ntz",
    "radar_archives": (
        "id bigint, path string, archive_day date, fetched_at timestamp_ntz, http_status int, content binary"
    ),
    "radar_redeliveries": (
        "id bigint, path string, archive_day date, fetched_at timestamp_ntz, http_status int, content binary"
    ),
    "harvest_checkpoint": "id int, collection_date date, start_date timestamp_ntz, end_date timestamp_ntz",
    "weather_responses": (
        "id bigint, location_id bigint, lat double, lon double, request_date date, fetched_at timestamp_ntz, body string"
    ),
    "weather_days": (
        f"id bigint, location_id bigint, measure_day date, day_finished boolean, {WEATHER_DAY_MEASURES}, "
        "source_dwd_station_ids array<string>"
    ),
}
