"""Running per-tree watering totals from the watering table read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from raincanopy.operators.waterings import mark_doubles
from raincanopy.published import read_if_written
from raincanopy.streaming.log import latest_rows

ROW_SCHEMA = "id bigint, tree_id string, uuid string, amount double, timestamp timestamp_ntz"
DAILY_SCHEMA = "tree_id string, day date, n_waterings bigint, liters double, last_at timestamp_ntz, batch bigint"
TOTALS_SCHEMA = "tree_id string, n_waterings bigint, liters double, last_at timestamp_ntz, batch bigint"


def start_watering_totals(waterings: DataFrame, sink_path: str, checkpoint: str) -> StreamingQuery:
    """Keep per-tree totals over a stream of watering rows.

    A row that arrives twice (same id) counts once: ``dropDuplicates`` keeps
    the seen ids in the state store (use the RocksDB provider for large
    histories).  Each micro-batch writes the totals of the trees it changed.
    """
    totals = (
        waterings.select("id", "tree_id", "amount", "timestamp")
        .dropDuplicates(["id"])
        .groupBy("tree_id")
        .agg(
            F.count("*").alias("n_waterings"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("liters"),
            F.max("timestamp").alias("last_at"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{sink_path}/batches/batch_id={batch_id}"
        )

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def watering_totals_state(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current totals: the row of the latest batch per tree."""
    return latest_rows(spark, sink_path, TOTALS_SCHEMA, ["tree_id"], F.col("batch")).drop("batch")


def start_daily_waterings(waterings: DataFrame, folder: str, checkpoint: str, drop_doubles: bool = True) -> StreamingQuery:
    """Keep litres per tree and day over a stream of watering rows.

    The stream holds no state.  Each batch adds its rows to a table kept by
    day, without those whose id is there already, and counts the days of the
    trees that it touches anew from that table.  So a row that comes again
    counts once, however late, and with ``drop_doubles`` a double submission
    doesn't count, whichever of its rows comes first.  A batch done again after
    a stop replaces what it wrote.
    """
    gap = F.expr("INTERVAL 10 SECONDS")
    key = ["tree_id", "day"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_if_written(spark, f"{folder}/waterings", f"{ROW_SCHEMA}, batch_id bigint, day date")
        earlier = stored.where(F.col("batch_id") < batch_id)
        first = earlier.isEmpty()
        rows = batch.select("id", "tree_id", "uuid", "amount", "timestamp", F.to_date("timestamp").alias("day"))
        if not first:
            rows = rows.join(earlier.select("id"), "id", "left_anti")
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{folder}/waterings/batch_id={batch_id}")
        new = spark.read.schema(f"{ROW_SCHEMA}, day date").parquet(f"{folder}/waterings/batch_id={batch_id}")
        if new.isEmpty():
            return
        if first:
            # Only ids are shuffled to see whether any comes twice; mostly none does.
            twice = not new.groupBy("id").count().where("count > 1").isEmpty()
            known = new.dropDuplicates(["id"]) if twice else new
        else:
            # A row can make one shortly after midnight a double submission.
            days = F.array_distinct(F.array("day", F.to_date(F.col("timestamp") + gap)))
            touched = new.select("tree_id", F.explode(days).alias("day")).distinct()
            touched.write.mode("overwrite").parquet(f"{folder}/touched/batch_id={batch_id}")
            touched = spark.read.schema("tree_id string, day date").parquet(f"{folder}/touched/batch_id={batch_id}")
            around = touched.select("tree_id", F.explode(F.array("day", F.date_sub("day", 1))).alias("day")).distinct()
            known = earlier.drop("batch_id").unionByName(new).join(around, key, "left_semi").dropDuplicates(["id"])
        if drop_doubles:
            known = mark_doubles(known).where(F.col("repeat_of").isNull())
        counted = known if first else touched.join(known, key, "left")
        totals = counted.groupBy(*key).agg(
            F.count("id").alias("n_waterings"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("liters"), F.max("timestamp").alias("last_at")
        )
        totals.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{folder}/batches/batch_id={batch_id}")

    return waterings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def daily_waterings_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current totals per tree and day: ``tree_id, day, n_waterings, liters, last_at``."""
    latest = latest_rows(spark, folder, DAILY_SCHEMA, ["tree_id", "day"], F.col("batch"))
    return latest.where("n_waterings > 0").drop("batch")
