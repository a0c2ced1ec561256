"""Fetching remote documents on the executors.

Daily radar archives and weather responses are fetched per row with the
standard library, inside pandas batches, so many fetches run in parallel
across tasks.  A failed fetch becomes a row with its status and error rather
than an exception, so a day that fails is reported and can be retried.
``file://`` locations work the same way as ``https://`` ones.

A fetch is not repeatable (the remote side and ``fetched_at`` change), so
write the fetched rows to a table before using them more than once; a
partition recomputed after a lost executor then re-reads the written rows
instead of fetching again.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincanopy.functions.timecols import day_span

FETCH_COLUMNS = ["fetched_at", "http_status", "content", "error"]


def fetch_one(url: str, timeout: float) -> tuple[dt.datetime, int | None, bytes | None, str | None]:
    """Fetch one document: time, status, content and error; a failure is returned, not raised."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return now, int(status), response.read(), None
    except urllib.error.HTTPError as exc:
        return now, int(exc.code), None, str(exc)
    except Exception as exc:  # network, file and decoding failures are reported as rows
        return now, None, None, f"{type(exc).__name__}: {exc}"


def fetch_urls(requests: DataFrame, url: str = "url", timeout: float = 60.0, tasks: int | None = None) -> DataFrame:
    """Add ``fetched_at, http_status, content, error`` by fetching column ``url``.

    ``requests`` keeps its other columns.  They are dealt out over as many
    tasks as the session runs at once, or over ``tasks``, so downloads run in
    parallel; each document leaves its task before the next one is fetched.
    """
    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    schema = requests.schema.simpleString()[len("struct<"):-1]
    out_schema = f"{schema}, fetched_at timestamp_ntz, http_status int, content binary, error string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(len(pdf)):
                row = pdf.iloc[at : at + 1].copy()
                for name, found in zip(FETCH_COLUMNS, fetch_one(row[url].iloc[0], timeout)):
                    row[name] = [found]
                row["http_status"] = row["http_status"].astype("Int32")
                yield row

    return requests.repartition(tasks).mapInPandas(run, out_schema)


def daily_archive_requests(days: DataFrame, base_uri: str, tile: str | Column | None = None) -> DataFrame:
    """One archive request per day row (column ``archive_day``).

    The path is ``[<tile>/]RW-YYYYMMDD.tar.gz`` under ``base_uri``; ``tile`` is
    one folder for all days, or a column that gives each row's.
    """
    name = F.concat(F.lit("RW-"), F.date_format("archive_day", "yyyyMMdd"), F.lit(".tar.gz"))
    path = name if tile is None else F.concat(tile if isinstance(tile, Column) else F.lit(tile), F.lit("/"), name)
    return days.select("archive_day", path.alias("path")).withColumn(
        "url", F.concat(F.lit(base_uri.rstrip("/") + "/"), F.col("path"))
    )


def day_range(spark, start: Column, end: Column) -> DataFrame:
    """Days ``start`` .. ``end`` inclusive as rows; empty when ``start > end``."""
    return spark.range(1).select(F.explode(day_span(start, end)).alias("archive_day"))


def fetch_daily_archives(days: DataFrame, base_uri: str, tile: str | None = None) -> DataFrame:
    """Fetch one daily archive per day, in the shape of the archive table.

    Returns ``path, archive_day, fetched_at, http_status, content``; the
    content of a failed fetch is NULL.
    """
    fetched = fetch_urls(daily_archive_requests(days, base_uri, tile))
    return fetched.select("path", "archive_day", "fetched_at", "http_status", "content")


def fetch_weather_responses(plan: DataFrame, url: Column) -> DataFrame:
    """Fetch the JSON document of each planned (location, date).

    ``plan`` carries ``location_id, lat, lon, request_date``; ``url`` builds
    each request's address from them.  Returns rows in the shape of the
    response table (``body`` as text).
    """
    requests = plan.withColumn("url", url)
    fetched = fetch_urls(requests)
    return fetched.select(
        "location_id", "lat", "lon", "request_date", "fetched_at", "http_status",
        F.col("content").cast("string").alias("body"),
    )
