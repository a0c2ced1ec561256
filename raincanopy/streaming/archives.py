"""Radar archives merged into the reading store as they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from raincanopy.config import RAIN_DAYS
from raincanopy.functions.timecols import ntz, window_start
from raincanopy.operators.rasters import clip_to_cells, lattice_block, raster_pixels, stamp_members
from raincanopy.operators.readings import filter_wet
from raincanopy.sources.archives import expand_archives, one_member_an_hour
from raincanopy.streaming.log import latest_rows

LOG_SCHEMA = "geom_id bigint, measured_at timestamp_ntz, value int, fetched_at timestamp_ntz, archive_id bigint, member string"


def _write_batch(
    batch: DataFrame, batch_id: int, cells: DataFrame, log_path: str, report_path: str, last_of_hour: bool
) -> None:
    archives = batch.where(F.col("http_status") == 200).select("id", "content", "fetched_at")
    expanded = expand_archives(archives)
    staged_path = f"{log_path}/_expanded/batch_id={batch_id}"
    expanded.write.mode("overwrite").parquet(staged_path)
    staged = batch.sparkSession.read.parquet(staged_path)
    staged.where(~F.col("readable")).select("archive_id", "error").write.mode("overwrite").parquet(
        f"{report_path}/batch_id={batch_id}"
    )
    members = staged.where(F.col("readable") & F.col("member").isNotNull())
    if last_of_hour:
        members = one_member_an_hour(stamp_members(members).where("valid"))
    pixels = clip_to_cells(filter_wet(raster_pixels(members, lattice_block(cells))), cells)
    fetched = archives.select(F.col("id").alias("archive_id"), "fetched_at")
    tagged = pixels.join(fetched, "archive_id", "inner")
    tagged.select("geom_id", "measured_at", "value", "fetched_at", "archive_id", "member").write.mode("overwrite").parquet(
        f"{log_path}/batches/batch_id={batch_id}"
    )


def start_archive_stream(
    archives: DataFrame, cells: DataFrame, log_path: str, report_path: str, checkpoint: str, last_of_hour: bool = False
) -> StreamingQuery:
    """Merge each arriving archive's wet pixels on the stored cells into a log.

    ``archives`` is a streaming DataFrame of radar archive rows.  Unreadable
    archives are skipped and written to ``report_path``.  With ``last_of_hour``
    an archive that has an hour several times counts with the last raster in
    path order alone, even where that one is dry.  Runs until the source has no
    new files.
    """
    return (
        archives.writeStream.foreachBatch(
            lambda df, batch_id: _write_batch(df, batch_id, cells, log_path, report_path, last_of_hour)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def reading_state(
    spark: SparkSession, stored: DataFrame, log_path: str, as_of: dt.datetime, days: int = RAIN_DAYS
) -> DataFrame:
    """Current readings: per (cell, hour) the value of the latest fetched archive
    that held it, else the stored row with the highest id; then retention.

    Streamed rows outrank stored ones; among streamed rows the order is
    (fetched_at, archive id, member path).  Without any streamed archive the
    stored rows are the state.
    """
    latest = latest_rows(spark, log_path, LOG_SCHEMA, ["geom_id", "measured_at"], F.struct("fetched_at", "archive_id", "member"))
    streamed = latest.select(
        "geom_id", "measured_at", "value",
        F.struct(F.lit(1).alias("s"), "fetched_at", "archive_id", "member", F.lit(0).cast("bigint").alias("id")).alias("_rank"),
    )
    floor_ts = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    kept = stored.select(
        "geom_id", "measured_at", "value",
        F.struct(
            F.lit(0).alias("s"), floor_ts.alias("fetched_at"), F.lit(-1).cast("bigint").alias("archive_id"),
            F.lit("").alias("member"), F.col("id"),
        ).alias("_rank"),
    )
    both = streamed.unionByName(kept).where(F.col("geom_id").isNotNull() & F.col("measured_at").isNotNull())
    state = both.groupBy("geom_id", "measured_at").agg(F.max_by("value", "_rank").alias("value"))
    return state.where(F.col("measured_at") >= ntz(window_start(as_of, days)))
