"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from raincanopy.config import ARCHIVE_URL, DEFAULT_AS_OF, RAIN_DAYS
from raincanopy.published import published
from raincanopy.schemas import TABLE_SCHEMAS


#: Tables that a nightly run replaces and the next one starts from.
STATE_TABLES = ("rain_readings", "harvest_checkpoint", "street_trees")


def build_session(
    master: str = "local[*]", app_name: str = "raincanopy", conf: dict[str, str] | None = None, **settings: str
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution.

    ``conf`` entries (``{"spark.sql.shuffle.partitions": "64"}``) and keyword
    settings with ``__`` for dots (``spark__sql__shuffle__partitions="64"``)
    override the defaults.  On a cluster, pass the cluster's master and leave
    partition counts to the cluster configuration.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    merged = dict(conf or {})
    merged.update({key.replace("__", "."): value for key, value in settings.items()})
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def current_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where table ``name`` lies now: the folder that the last nightly run published, else its place in ``data_dir``.

    Runs publish under the session setting ``raincanopy.stateDir``; without it
    every run starts from the tables in ``data_dir``.
    """
    state = spark.conf.get("raincanopy.stateDir", None)
    folders = published(spark, state)[1] if state and name in STATE_TABLES else {}
    return folders.get(name) or table_path(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table ``<data_dir>/<name>.parquet`` (a file or a folder), or its published successor.

    Known input tables are read with their declared schema.
    """
    path = current_path(spark, data_dir, name)
    if name not in TABLE_SCHEMAS:
        return spark.read.parquet(path)
    table = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    # A published table can be partitioned by a column of its own.
    return table.drop("day") if name == "rain_readings" else table


@contextmanager
def settings(spark: SparkSession, **values: str | None) -> Iterator[None]:
    """Session settings ``raincanopy.<name>`` that hold within a ``with`` block."""
    names = {f"raincanopy.{name}": value for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        _set(spark, names)
        yield
    finally:
        _set(spark, before)


def _set(spark: SparkSession, values: dict[str, str | None]) -> None:
    for name, value in values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def stream_path(data_dir: str, name: str) -> str:
    """A path a file stream can watch for table ``name``.

    A table stored as a folder is watched as such; a table stored as one
    file is matched by a glob that names exactly that file, because a file
    stream needs a folder or a pattern.
    """
    path = table_path(data_dir, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, _, base = path.rpartition("/")
        return f"{folder}/{{{base}}}"
    return path


def run_time(spark: SparkSession) -> _dt.datetime:
    """The zoneless run time of a job.

    Taken from the session setting ``raincanopy.asOf`` (``YYYY-MM-DD HH:MM``)
    when present, else :data:`raincanopy.config.DEFAULT_AS_OF`, the clock at
    which the stored tables were left.  One explicit time drives every
    window, slot and retention cut of a run.
    """
    value = spark.conf.get("raincanopy.asOf", None)
    if value:
        return _dt.datetime.fromisoformat(value)
    return DEFAULT_AS_OF


def rain_days(spark: SparkSession) -> int:
    """Length of the rolling rain window: the session setting ``raincanopy.rainDays``, else 30 days."""
    return int(spark.conf.get("raincanopy.rainDays", None) or RAIN_DAYS)


def archive_url(spark: SparkSession) -> str:
    """Base address of the radar archives: the session setting ``raincanopy.archiveUrl``, else the public one."""
    return spark.conf.get("raincanopy.archiveUrl", None) or ARCHIVE_URL


def stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh ``path`` and return a scan of it.

    Used to cut lineage at a durable, shared location: a lost executor then
    re-reads the written files instead of recomputing the whole plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without one gets a folder of its own, under the system temporary folder,
    registered as the session's checkpoint folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="raincanopy-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``; Spark makes it on the first write."""
    return f"{work_root(spark)}/raincanopy/{job}/{uuid.uuid4().hex}"


def stream_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The lasting folder of a stream job over ``data_dir``: its checkpoint and logs.

    It lies under the session setting ``raincanopy.streamDir``, else under the
    work root, and is the same for every run over the same tables, so a job
    goes on where its last run stopped.

    Input files must only be added, never rewritten: a stream takes a file
    under a known path as seen and doesn't read it again.  A run that must read
    everything anew, to be timed or compared, needs a ``raincanopy.streamDir``
    of its own.
    """
    root = spark.conf.get("raincanopy.streamDir", None) or f"{work_root(spark)}/raincanopy/streams"
    return f"{root.rstrip('/')}/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip('/')).hex}"
