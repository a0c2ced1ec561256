"""The folder of landed radar archives: downloads into it, and the folder as a table.

An archive lands under its path as a whole or not at all.  Failed downloads
stay in a table of attempts with the time to ask again.  Executors read and
write the files themselves, so the folder must lie where all of them reach it.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import datasource as D

from raincanopy.functions.timecols import ntz
from raincanopy.published import publish, published
from raincanopy.session import stage
from raincanopy.sources.archives import read_tar_members
from raincanopy.sources.fetch import fetch_one

ATTEMPTS_SCHEMA = (
    "path string, day date, url string, attempts bigint, tried_at timestamp_ntz, landed boolean, error string, next_try timestamp_ntz"
)
#: Hours until a failed archive is asked for again: 1 after the first failure, then twice as many each time, up to the most.
MOST_WAIT_HOURS = 12

ARCHIVE_NAME = re.compile(r"RW-([0-9]{8})\.tar\.gz")


def save_file(folder: str, path: str, content: bytes) -> None:
    """Write ``content`` to ``path`` under ``folder``; the name appears once the file is whole."""
    store, root = fs.FileSystem.from_uri(folder)
    target = posixpath.normpath(f"{root}/{path}")
    if not target.startswith(root.rstrip("/") + "/"):
        raise ValueError(f"{path} leads out of the folder")
    parent = posixpath.dirname(target)
    store.create_dir(parent, recursive=True)
    partial = f"{parent}/_partial-{uuid.uuid4().hex}"
    try:
        with store.open_output_stream(partial, compression=None) as out:
            out.write(content)
        store.move(partial, target)
    except BaseException:
        if store.get_file_info(partial).type == fs.FileType.File:
            store.delete_file(partial)
        raise


def _land(path: str, url: str, folder: str, timeout: float) -> str | None:
    """Land one archive; what went wrong, or None."""
    store, root = fs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{root}/{path}").type == fs.FileType.File:
        return None  # landed by a run or task that was stopped before it could say so
    _, status, content, error = fetch_one(url, timeout)
    if status != 200 or content is None:
        return error or f"http status {status}"
    try:
        read_tar_members(content)
        save_file(folder, path, content)
    except Exception as exc:  # a broken archive or path is one more failed attempt
        return f"{type(exc).__name__}: {exc}"
    return None


def read_attempts(spark: SparkSession, state: str) -> DataFrame:
    """The table of attempts that the last run published under ``state``; empty before the first."""
    folder = published(spark, f"{state}/log")[1].get("attempts")
    return spark.read.schema(ATTEMPTS_SCHEMA).parquet(folder) if folder else spark.createDataFrame([], ATTEMPTS_SCHEMA)


def land_archives(requests: DataFrame, folder: str, state: str, now: dt.datetime, timeout: float = 60.0) -> DataFrame:
    """One run of downloads: land every requested archive that is due, and return the new table of attempts.

    ``requests`` carries ``path, day, url``; repeated paths and rows without a
    path or address do no harm.  An archive that has landed is never asked for
    again, one that failed only from its ``next_try`` on.  Whatever happens to
    one request, the others go on.  The table is published under ``state`` at
    the end; after a stop before that, the next run finds the landed files.
    """
    spark = requests.sparkSession
    before = read_attempts(spark, state)
    waiting = before.where(F.col("landed") | (F.col("next_try") > ntz(now)))
    wanted = requests.where("path is not null and url is not null").groupBy("path").agg(F.min(F.struct("day", "url")).alias("of"))
    due = wanted.select("path", "of.day", "of.url").join(waiting, "path", "left_anti")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(error=[_land(path, url, folder, timeout) for path, url in zip(pdf["path"], pdf["url"])])

    tasks = spark.sparkContext.defaultParallelism
    out = f"{state}/attempts/{uuid.uuid4().hex}"
    # Written first: a download isn't repeatable.
    tried = stage(due.repartition(tasks).mapInPandas(run, "path string, day date, url string, error string"), f"{out}/tried")
    attempts = F.coalesce("attempts", F.lit(0)) + 1
    landed = F.col("error").isNull()
    wait = F.least(F.lit(MOST_WAIT_HOURS), F.pow(F.lit(2), F.least("attempts", F.lit(10)) - 1)).cast("int")
    counted = tried.join(before.select("path", "attempts"), "path", "left").withColumn("attempts", attempts)
    new = counted.select(
        "path", "day", "url", "attempts", ntz(now).alias("tried_at"), landed.alias("landed"), "error",
        F.when(~landed, ntz(now) + F.make_dt_interval(hours=wait)).alias("next_try"),
    )
    kept = before.join(tried.select("path"), "path", "left_anti")
    stage(kept.unionByName(new), f"{out}/all")
    publish(spark, f"{state}/log", {"attempts": f"{out}/all"})
    return read_attempts(spark, state)


class ArchiveFolder(D.DataSource):
    """Landed archives as a table: ``id, path, day, landed_at, content``.

    One row for each file ``RW-YYYYMMDD.tar.gz`` at any depth.  ``id`` numbers
    the files by the time they landed (ties: by path).  Filters on ``day``
    choose files by name; no other file is opened.
    """

    @classmethod
    def name(cls) -> str:
        return "archive_folder"

    def schema(self) -> str:
        return "id bigint, path string, day date, landed_at timestamp_ntz, content binary"

    def reader(self, schema) -> D.DataSourceReader:
        return _ArchiveReader(self.options["path"])


class _ArchiveReader(D.DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder
        self.day_filters: list[D.Filter] = []

    def pushFilters(self, filters: list[D.Filter]) -> Iterable[D.Filter]:
        for one in filters:
            if getattr(one, "attribute", None) == ("day",) and _day_test(one, dt.date.min) is not None:
                self.day_filters.append(one)
            else:
                yield one

    def partitions(self) -> list[D.InputPartition]:
        store, root = fs.FileSystem.from_uri(self.folder)
        found = []
        for info in store.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
            day = _archive_day(info.base_name) if info.type == fs.FileType.File else None
            if day:
                found.append((info.mtime.astimezone(dt.timezone.utc).replace(tzinfo=None), info.path[len(root.rstrip("/")) + 1 :], day))
        files = [(number, path, day, landed) for number, (landed, path, day) in enumerate(sorted(found))]
        return [D.InputPartition(file) for file in files if all(_day_test(one, file[2]) for one in self.day_filters)]

    def read(self, partition: D.InputPartition | None) -> Iterator[tuple]:
        if partition is None:  # no file was chosen
            return
        store, root = fs.FileSystem.from_uri(self.folder)
        with store.open_input_stream(f"{root}/{partition.value[1]}", compression=None) as file:
            yield (*partition.value, file.read())


def _archive_day(name: str) -> dt.date | None:
    match = ARCHIVE_NAME.fullmatch(name)
    try:
        return dt.datetime.strptime(match[1], "%Y%m%d").date() if match else None
    except ValueError:
        return None


def _day_test(one: D.Filter, day: dt.date) -> bool | None:
    """Whether ``day`` passes a filter; None for kinds of filters that Spark must apply."""
    match one:
        case D.EqualTo(value=value) | D.EqualNullSafe(value=value):
            return day == value
        case D.In(value=values):
            return day in values
        case D.GreaterThan(value=value):
            return day > value
        case D.GreaterThanOrEqual(value=value):
            return day >= value
        case D.LessThan(value=value):
            return day < value
        case D.LessThanOrEqual(value=value):
            return day <= value
        case D.IsNotNull():
            return True
    return None


def landed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The table of :class:`ArchiveFolder` over ``folder``.

    Switches on the session's filter push-down for Python data sources, which
    day filters need.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveFolder)
    return spark.read.format(ArchiveFolder.name()).load(folder)


def path_day(path: str = "path") -> Column:
    """The day in an archive's file name; null if there is none."""
    return F.try_to_date(F.regexp_extract(path, r"RW-([0-9]{8})\.tar\.gz$", 1), "yyyyMMdd")
