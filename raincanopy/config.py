"""Run parameters shared by the jobs."""

from __future__ import annotations

import datetime as _dt

# Run time used when a job is called without one: 00:01 on 2024-01-31, the
# clock at which the stored tables were left by the previous daily run.
DEFAULT_AS_OF = _dt.datetime(2024, 1, 31, 0, 1)

# Length of the rolling rain window and of the watering window, in days.
RAIN_DAYS = 30
WATERING_DAYS = 30

# Where the daily radar archives and the hourly weather are published.
ARCHIVE_URL = "https://opendata.dwd.de/climate_environment/CDC/grids_germany/hourly/radolan/recent/asc"
WEATHER_URL = "https://api.brightsky.dev/weather"

# Days of daily weather kept before today (three years plus a month).
WEATHER_HORIZON_DAYS = 1126

# Planar tolerance in degrees of the near-miss rain fallback for trees.
NEARBY_TOLERANCE_DEG = 0.0002

# Distance, in EPSG:3857 units, around the district boundaries that still
# belongs to the area of interest.
AREA_BUFFER_M = 2000.0

# Radar lattice: 900 x 900 cells of 1 km, north-west corner in polar
# stereographic metres.
LATTICE_COLS = 900
LATTICE_ORIGIN_X = -523462.2
LATTICE_ORIGIN_Y = -3758644.7
LATTICE_CELL_M = 1000.0

# Polar stereographic sphere of the radar product: radius in metres, latitude
# of true scale and central meridian in degrees.
STEREO_RADIUS_M = 6370040.0
STEREO_TRUE_LAT = 60.0
STEREO_MERIDIAN = 10.0

# Web Mercator (EPSG:3857) sphere radius in metres.
MERCATOR_RADIUS_M = 6378137.0
