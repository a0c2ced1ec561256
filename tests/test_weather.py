"""Daily weather store jobs against a plain-Python version of the same rules."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest

from raincanopy.plans import weather

TODAY = dt.date(2024, 1, 31)
FIRST = TODAY - dt.timedelta(days=1126)
MEANS = ["temperature", "pressure_msl", "wind_direction", "wind_speed", "cloud_cover", "dew_point",
         "relative_humidity", "visibility", "wind_gust_direction", "wind_gust_speed"]


def _load(path):
    con = duckdb.connect()
    responses = con.execute(
        f"SELECT id, location_id, request_date, fetched_at, body FROM '{path}/weather_responses.parquet'"
    ).fetchall()
    days = con.execute(
        f"SELECT id, location_id, measure_day, day_finished, sum_precipitation_mm_per_sqm, avg_temperature_celsius "
        f"FROM '{path}/weather_days.parquet'"
    ).fetchall()
    return responses, days


def _daily(body):
    doc = json.loads(body)
    recs = doc.get("weather") or []
    if not recs:
        return None
    n = len(recs)

    def total(key):
        return float(sum(r.get(key) for r in recs if r.get(key) is not None))

    stations = [s.get("dwd_station_id") for s in doc.get("sources") or []]
    return {
        "precip": total("precipitation"),
        "temp": total("temperature") / n,
        "stations": tuple(s for s in stations if s is not None),
    }


def _latest(responses):
    best = {}
    for rid, loc, day, fetched, body in responses:
        key = (loc, day)
        if key not in best or (fetched, rid) > best[key][0]:
            best[key] = ((fetched, rid), body)
    return {k: b for k, (_, b) in best.items()}


def _plan(days, responses):
    locs = {d[1] for d in days} | {r[1] for r in responses}
    rows = {}
    for _, loc, day, finished, *_ in days:
        rows.setdefault((loc, day), []).append(True if finished is None else finished)
    planned = set()
    for loc in locs:
        for k in range(1127):
            day = FIRST + dt.timedelta(days=k)
            flags = rows.get((loc, day))
            if flags is None or not all(flags):
                planned.add((loc, day))
    return planned


def _refresh(path, expire):
    responses, days = _load(path)
    if expire:
        days = [d for d in days if d[2] >= FIRST]
    planned = _plan(days, responses)
    latest = _latest(responses)
    out = [(loc, day, fin, p, t) for _, loc, day, fin, p, t in days if (loc, day) not in planned]
    for key in planned:
        if key in latest:
            agg = _daily(latest[key])
            if agg is not None:
                out.append((key[0], key[1], key[1] < TODAY, agg["precip"], agg["temp"]))
    return sorted(out, key=repr)


def _rows(df):
    return sorted(
        ((r.location_id, r.measure_day, r.day_finished,
          None if r.sum_precipitation_mm_per_sqm is None else round(r.sum_precipitation_mm_per_sqm, 9),
          None if r.avg_temperature_celsius is None else round(r.avg_temperature_celsius, 9)) for r in df.collect()),
        key=repr,
    )


def _rounded(rows):
    return sorted(
        ((a, b, c, None if d is None else round(d, 9), None if e is None else round(e, 9)) for a, b, c, d, e in rows),
        key=repr,
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weather_days_upsert(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert _rows(weather.weather_days_upsert(spark, path)) == _rounded(_refresh(path, expire=False))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_weather_refresh(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert _rows(weather.daily_weather_refresh(spark, path)) == _rounded(_refresh(path, expire=True))


def test_second_refresh_plans_only_unfinished(spark, data_root, scratch):
    path = f"{data_root}/sf0.01"
    first = weather.daily_weather_refresh(spark, path)
    import shutil

    for name in ("weather_responses",):
        shutil.copy(f"{path}/{name}.parquet", f"{scratch}/{name}.parquet")
    from pyspark.sql import functions as F

    first.withColumn("id", F.monotonically_increasing_id() + 1).write.parquet(f"{scratch}/weather_days.parquet")
    plan = weather.weather_backfill_plan(spark, scratch).collect()
    unfinished = {(r.location_id, r.measure_day) for r in first.where("NOT day_finished").collect()}
    stored = {(r.location_id, r.measure_day) for r in first.collect()}
    planned = {(r.location_id, r.measure_day) for r in plan}
    assert unfinished <= planned
    assert not (planned & (stored - unfinished))
