"""Fetching archives and weather documents from file:// locations."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from raincanopy.sources.archives import expand_archives
from raincanopy.sources.fetch import day_range, fetch_daily_archives


def test_fetch_daily_archives_reports_missing_days(spark, data_root, scratch):
    path = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{path}/radar_archives.parquet").where("content IS NOT NULL AND id = 2").collect()
    os.makedirs(f"{scratch}/radar", exist_ok=True)
    with open(f"{scratch}/radar/RW-20240125.tar.gz", "wb") as handle:
        handle.write(rows[0].content)
    days = day_range(spark, F.lit(dt.date(2024, 1, 24)), F.lit(dt.date(2024, 1, 26)))
    fetched = fetch_daily_archives(days, f"file://{scratch}/radar").collect()
    by_day = {r.archive_day: r for r in fetched}
    assert set(by_day) == {dt.date(2024, 1, 24), dt.date(2024, 1, 25), dt.date(2024, 1, 26)}
    assert by_day[dt.date(2024, 1, 25)].content == rows[0].content
    assert by_day[dt.date(2024, 1, 24)].content is None
    got = fetch_daily_archives(days, f"file://{scratch}/radar").where("content IS NOT NULL").withColumn("id", F.lit(2))
    members = expand_archives(got).where("member IS NOT NULL").count()
    assert members == 24


def test_empty_day_range(spark):
    assert day_range(spark, F.lit(dt.date(2024, 1, 26)), F.lit(dt.date(2024, 1, 24))).count() == 0
