"""Spatial joins as bucketed equi-joins followed by exact tests.

A bare geometric predicate in a join condition is a nested loop.  Instead,
each polygon is exploded into the square buckets its (padded) bounding box
overlaps, each point gets the one bucket it falls in, and the two sides are
equi-joined on the bucket.  A point has exactly one bucket, so a candidate
pair is produced at most once and needs no de-duplication.  Points cluster
(one bucket may hold a large share of all trees), so each point also gets a
salt from a hash of its coordinates and the polygon buckets, the small side,
are repeated once per salt: a hot bucket is spread over that many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincanopy.functions.geometry import bbox_columns


def with_bbox(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Add ``xmin, ymin, xmax, ymax`` of a nested-array geometry column."""
    return df.select("*", *[c.alias(n) for n, c in bbox_columns(F.col(geom)).items()])


def polygon_buckets(polys: DataFrame, size: float, pad: float = 0.0) -> DataFrame:
    """One row per (polygon, bucket) its box, widened by ``pad``, overlaps."""
    s = F.lit(size)
    bx = F.explode(
        F.sequence(F.floor((F.col("xmin") - pad) / s), F.floor((F.col("xmax") + pad) / s))
    )
    by = F.explode(
        F.sequence(F.floor((F.col("ymin") - pad) / s), F.floor((F.col("ymax") + pad) / s))
    )
    return polys.withColumn("_bx", bx).withColumn("_by", by)


def point_candidates(
    points: DataFrame,
    polys: DataFrame,
    x: str,
    y: str,
    size: float,
    pad: float = 0.0,
    spread: int = 8,
) -> DataFrame:
    """Pairs of point and polygon whose padded box holds the point.

    ``points`` carries the coordinate columns ``x`` and ``y``; ``polys``
    carries ``xmin .. ymax`` and its own columns, which must not clash with
    the point columns.  ``spread`` is the number of salts a bucket is split
    into.  Callers apply the exact predicate.
    """
    s = F.lit(size)
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        "*",
        F.floor(F.col(x) / s).alias("_bx"),
        F.floor(F.col(y) / s).alias("_by"),
        F.pmod(F.xxhash64(F.col(x), F.col(y)), F.lit(spread)).alias("_salt"),
    )
    boxes = polygon_buckets(polys, size, pad).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(spread - 1).cast("bigint")))
    )
    joined = pts.join(boxes, ["_bx", "_by", "_salt"], "inner")
    return joined.where(
        (F.col(x) >= F.col("xmin") - pad)
        & (F.col(x) <= F.col("xmax") + pad)
        & (F.col(y) >= F.col("ymin") - pad)
        & (F.col(y) <= F.col("ymax") + pad)
    ).drop("_bx", "_by", "_salt")
