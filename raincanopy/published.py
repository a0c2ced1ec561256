"""The current version of tables that runs replace.

A run writes each table to a fresh folder.  Only when all of them are whole
does it add one row to a small log that names their folders.  Readers follow
the newest row, so a run that stops earlier leaves the former state readable,
and tables that belong together change together.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version bigint, turn bigint, folders map<string, string>"


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A scan of the Parquet table at ``path``, or an empty table while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish(spark: SparkSession, log: str, folders: dict[str, str], version: int | None = None) -> None:
    """Make ``folders`` (table name to folder) the current ones in ``log``.

    Call it after the tables are written.  Spark moves the one file of the row
    into place as a whole.  Tables not named keep their folder of before; the
    version is the next one unless given; of rows with the same version the
    later one counts.
    """
    last, before = published(spark, log)
    turn = read_if_written(spark, log, LOG_SCHEMA).count()
    row = (last + 1 if version is None else version, turn, before | folders)
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def published(spark: SparkSession, log: str) -> tuple[int, dict[str, str]]:
    """The newest version in ``log`` and its folders; -1 and none before the first."""
    newest = read_if_written(spark, log, LOG_SCHEMA).agg(F.max_by(F.struct("version", "folders"), F.struct("version", "turn"))).first()[0]
    return (newest.version, dict(newest.folders)) if newest else (-1, {})
