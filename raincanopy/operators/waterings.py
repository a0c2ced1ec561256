"""Reported waterings: flags, quality checks, double submissions, reports.

One tree can hold a tenth of all waterings and one user account several
percent, so every per-tree or per-user figure is an aggregation with map-side
partial aggregation, and the only window (double submissions) is partitioned
by tree, user, amount and hour so no hot key lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincanopy.config import WATERING_DAYS
from raincanopy.functions.timecols import epoch_micros, ntz
from raincanopy.operators.trees import district_key

MICROS = 1_000_000

# What two rows of a double submission have in common.
LIKE = ("tree_id", "uuid", "amount")

# Waterings of one tree that are checked in one task; those of busier trees are split.
WATERINGS_PER_PART = 100_000


def _midnight(as_of: dt.datetime) -> dt.datetime:
    return dt.datetime.combine(as_of.date(), dt.time())


def flag_included_waterings(waterings: DataFrame, as_of: dt.datetime, days: int = WATERING_DAYS) -> DataFrame:
    """Reset every flag, then set it for the waterings of the last complete days.

    No tree or extent filter: waterings of trees outside the layer count too.
    """
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time())
    end = _midnight(as_of)
    ts = F.col("timestamp")
    flag = F.coalesce((ts >= ntz(start)) & (ts < ntz(end)), F.lit(False))
    return waterings.withColumn("included_in_map_layer", flag)


def duplicate_waterings(waterings: DataFrame, gap_seconds: float = 10.0) -> DataFrame:
    """Double submissions: the previous row of the same tree, user and amount
    at most ``gap_seconds`` earlier, in (timestamp, id) order.

    Returns ``id, repeat_of, gap_seconds``.
    """
    narrow = waterings.where(_comparable()).select("id", *LIKE, "timestamp")
    return mark_doubles(narrow, gap_seconds).where(F.col("repeat_of").isNotNull()).select("id", "repeat_of", "gap_seconds")


def _comparable() -> Column:
    return F.col("tree_id").isNotNull() & F.col("uuid").isNotNull() & F.col("amount").isNotNull()


def mark_doubles(waterings: DataFrame, gap_seconds: float = 10.0) -> DataFrame:
    """Every row with ``repeat_of, gap_seconds``, which are NULL unless it is a double submission.

    Rows are windowed per (tree, user, amount, hour), so even one account
    flooding one tree is spread over many tasks.  A row in the last
    ``gap_seconds`` of its hour is also carried into the next hour's
    partition, so the first row of an hour still sees a predecessor close
    enough to matter; one shuffle and one window pass, no join.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    # Hours since 1970 on the zoneless clock: no session time zone is involved.
    hour = F.floor(epoch_micros("timestamp") / F.lit(3_600 * MICROS))
    base = waterings.select("*", hour.alias("_h"), F.lit(False).alias("_carry"))
    next_hour = F.col("_h") + 1
    tail_start = F.timestamp_add(
        "MICROSECOND", next_hour * F.lit(3_600 * MICROS) - F.lit(int(gap_seconds * MICROS)), epoch
    )
    carried = base.where(_comparable() & (F.col("timestamp") >= tail_start)).withColumns({"_h": next_hour, "_carry": F.lit(True)})
    w = Window.partitionBy(*LIKE, "_h").orderBy("timestamp", "id")
    win = base.unionByName(carried).select(
        *waterings.columns, "_carry", F.lag("id").over(w).alias("_pid"), F.lag("timestamp").over(w).alias("_pts")
    ).where(~F.col("_carry"))
    gap = (epoch_micros("timestamp") - epoch_micros("_pts")) / F.lit(float(MICROS))
    double = _comparable() & (gap <= gap_seconds)
    return win.select(*waterings.columns, F.when(double, F.col("_pid")).alias("repeat_of"), F.when(double, gap).alias("gap_seconds"))


def checked_trees(waterings: DataFrame, trees: DataFrame) -> DataFrame:
    """What :func:`watering_quality_check` has to know of the watered trees: ``tree_id, parts, unknown``.

    Lists the ids that are missing from the register, and the trees with more
    waterings than one part takes.  Write it to storage first: by its size Spark
    then sees whether the waterings can stay where they are.
    """
    counts = waterings.groupBy("tree_id").agg(F.ceil(F.count("*") / WATERINGS_PER_PART).alias("parts"))
    known = trees.select(F.col("id").alias("tree_id"), F.lit(True).alias("_known")).distinct()
    return counts.join(known, "tree_id", "left").select("tree_id", "parts", F.col("_known").isNull().alias("unknown")).where(
        F.col("unknown") | (F.col("parts") > 1)
    )


def watering_quality_check(waterings: DataFrame, checked: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All waterings with the first failing rule as ``reason`` (NULL when clean).

    Order: unknown_tree, null_amount, nonpositive_amount, excessive_amount, future.
    ``checked`` comes from :func:`checked_trees`.  The waterings of a busy tree
    meet the unknown ids in parts, so no task holds them all.
    """
    busy = F.broadcast(checked.where("parts > 1").select("tree_id", "parts"))
    unknown = checked.where("unknown").select(
        "tree_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("_part"), F.lit(True).alias("_unknown")
    )
    parts = F.when(F.col("tree_id").isNull(), 1 << 30).otherwise(F.coalesce("parts", F.lit(1)))
    placed = waterings.join(busy, "tree_id", "left").withColumn("_part", F.pmod(F.xxhash64("id"), parts))
    j = placed.join(unknown, ["tree_id", "_part"], "left")
    reason = (
        F.when(F.col("_unknown") | F.col("tree_id").isNull(), "unknown_tree")
        .when(F.col("amount").isNull(), "null_amount")
        .when(F.col("amount") <= 0, "nonpositive_amount")
        .when(F.col("amount") > 1000, "excessive_amount")
        .when(F.col("timestamp") >= ntz(as_of), "future")
    )
    return j.select(*waterings.columns, reason.alias("reason"))


def user_watering_activity(waterings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per user over the whole history before today: count, litres, trees, days, span."""
    w = waterings.where(F.col("uuid").isNotNull() & (F.col("timestamp") < ntz(_midnight(as_of))))
    return w.groupBy("uuid").agg(
        F.count("*").alias("n_waterings"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("liters"),
        F.count_distinct("tree_id").alias("n_trees"),
        F.count_distinct(F.to_date("timestamp")).alias("n_days"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def _valid_waterings(waterings: DataFrame, as_of: dt.datetime) -> DataFrame:
    return waterings.where(
        (F.col("timestamp") < ntz(_midnight(as_of))) & F.col("amount").isNotNull() & (F.col("amount") > 0)
    )


def _tree_districts(trees: DataFrame) -> DataFrame:
    return trees.select(F.col("id").alias("tree_id"), district_key("bezirk").alias("district"))


def watering_daily_by_district(waterings: DataFrame, trees: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Litres, waterings and distinct trees per district key and day.

    Waterings are first reduced to one row per (tree, day), so the tree that
    holds a tenth of all rows meets the tree table as a few hundred rows; a
    (tree, day) row then stands for exactly one distinct tree.
    """
    per_tree_day = _valid_waterings(waterings, as_of).groupBy("tree_id", F.to_date("timestamp").alias("day")).agg(
        F.sum("amount").alias("_l"), F.count("*").alias("_n")
    )
    j = per_tree_day.join(_tree_districts(trees), "tree_id", "inner")
    return j.groupBy("district", "day").agg(
        F.sum("_l").alias("liters"),
        F.sum("_n").cast("bigint").alias("n_waterings"),
        F.count("*").cast("bigint").alias("n_trees"),
    )


def approx_distinct_waterers(waterings: DataFrame, trees: DataFrame, as_of: dt.datetime, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users (HyperLogLog++) per district key and month.

    Waterings are reduced to (tree, month, user) rows with their count before
    the join; the sketch then merges per district and month.
    """
    month = F.trunc(F.to_date("timestamp"), "month").alias("month")
    per_tree = _valid_waterings(waterings, as_of).groupBy("tree_id", month, "uuid").agg(F.count("*").alias("_n"))
    j = per_tree.join(_tree_districts(trees), "tree_id", "inner")
    return j.groupBy("district", "month").agg(
        F.approx_count_distinct("uuid", rsd).alias("n_users"),
        F.sum("_n").cast("bigint").alias("n_waterings"),
    )


def watering_amount_quantiles(waterings: DataFrame, as_of: dt.datetime, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per month."""
    w = waterings.where(F.col("amount").isNotNull() & (F.col("timestamp") < ntz(_midnight(as_of))))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return w.groupBy(F.trunc(F.to_date("timestamp"), "month").alias("month")).agg(
        F.count("*").alias("n"), q.alias("_q")
    ).select("month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def most_watered_trees(waterings: DataFrame, trees: DataFrame, as_of: dt.datetime, k: int = 100) -> DataFrame:
    """The ``k`` tree ids with the most litres before today, ranked.

    A per-tree aggregation, then a top-k; the ``k`` winners are broadcast to
    look up whether each tree is in the register.
    """
    w = waterings.where(
        F.col("amount").isNotNull() & (F.col("amount") > 0) & (F.col("timestamp") < ntz(_midnight(as_of)))
    )
    per_tree = w.groupBy("tree_id").agg(F.sum("amount").alias("liters"), F.count("*").alias("n_waterings"))
    top = per_tree.orderBy(F.desc("liters"), F.asc("tree_id")).limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("liters"), F.asc("tree_id"))).alias("rank"),
        "tree_id", "liters", "n_waterings",
    )
    known = trees.select(F.col("id").alias("tree_id")).join(F.broadcast(top.select("tree_id")), "tree_id", "left_semi")
    return ranked.join(known.withColumn("known", F.lit(True)), "tree_id", "left").select(
        "rank", "tree_id", "liters", "n_waterings", F.coalesce("known", F.lit(False)).alias("known")
    )


def adopted_unwatered_trees(
    trees: DataFrame, adoptions: DataFrame, waterings: DataFrame, as_of: dt.datetime, days: int = WATERING_DAYS
) -> DataFrame:
    """Adopted trees with no watering in the window, their adopters and last watering."""
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time())
    end = _midnight(as_of)
    ts = F.col("timestamp")
    per_tree = waterings.groupBy("tree_id").agg(
        F.count(F.when((ts >= ntz(start)) & (ts < ntz(end)), 1)).alias("_in"),
        F.max(F.when(ts < ntz(start), ts)).alias("last_watered_at"),
    )
    adopters = adoptions.where(F.col("uuid").isNotNull()).groupBy("tree_id").agg(
        F.count_distinct("uuid").alias("n_adopters")
    )
    t = trees.select(F.col("id").alias("tree_id"))
    j = t.join(adopters, "tree_id", "inner").join(per_tree, "tree_id", "left")
    return j.where(F.coalesce(F.col("_in"), F.lit(0)) == 0).select(
        F.col("tree_id").alias("id"), "n_adopters", "last_watered_at"
    )
